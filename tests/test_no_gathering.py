"""Rows that multiply inside a job are not gathered in the driver, however small the stored table."""

from lapse.operators.readings import name_words
from lapse.operators.typos import typo_edges
from lapse.schema import conform_domains


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def stored(df, path):
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_domains(spark, scratch):
    return stored(conform_domains(spark.createDataFrame([(1, "abcd.com"), (2, "abce.com"), (3, "abcde.com")], "id long, name string")), f"{scratch}/domains")


def test_typo_keys_are_not_broadcast(spark, scratch, capsys):
    edges = typo_edges(small_domains(spark, scratch))
    assert "Broadcast" not in plan(edges, capsys)
    assert {(r.a, r.b) for r in edges.collect()} == {("abcd.com", "abcde.com"), ("abcd.com", "abce.com"), ("abcde.com", "abce.com")}


def test_name_parts_are_not_broadcast(spark, scratch, capsys):
    words = stored(spark.createDataFrame([("bc",)], "word string"), f"{scratch}/words")
    texts = stored(spark.createDataFrame([("a bc d ab cd",)], "text string"), f"{scratch}/texts")
    found = name_words(small_domains(spark, scratch), words, texts)
    assert "Broadcast" not in plan(found, capsys)
    assert found.count() == 3

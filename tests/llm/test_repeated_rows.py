"""Rows delivered twice, ids that repeat and batches that run again. All texts are made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from lapse.llm import exact, repeats


def _passage(word, n=20):
    return " ".join(f"{word}{k}" for k in range(n))


def test_a_batch_that_runs_again_gets_the_same_result(spark, docs):
    index = exact.create_index(spark)
    first = sorted(map(tuple, exact.deduplicate(docs, index).collect()))
    assert sorted(map(tuple, exact.deduplicate(docs, index).collect())) == first


def test_an_index_can_be_attached_from_its_folder(spark, docs):
    index = exact.create_index(spark)
    exact.deduplicate(docs, index).collect()
    path = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {index}").collect() if r.col_name == "Location")
    later = docs.where("doc_id = 7").withColumn("doc_id", F.lit(900).cast("long"))
    assert [(r.keep_id, r.kept) for r in exact.deduplicate(later, exact.attach_index(spark, path)).collect()] == [(7, False)]


def test_a_text_keeps_its_own_words_when_its_id_repeats(spark):
    rows = [(1, _passage("a")), (2, _passage("a")), (2, _passage("b")), (2, "short"), (3, _passage("b"))]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_removed, r.kept) for r in found.collect()) == [(1, 0, _passage("a")), (2, 0, _passage("b")), (2, 0, "short"), (2, 20, ""), (3, 20, "")]


def test_stages_keep_one_row_of_copies_whatever_their_ids(spark, scratch):
    a, b, c = _passage("a", 60), _passage("b", 60), _passage("c", 60)
    rows = [(1, a), (1, a), (1, b), (2, a), (3, c), (None, c), (None, b + " more"), (None, "x y")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stored = spark.read.parquet(f"{scratch}/documents.parquet")

    def left(found):
        assert found.columns == stored.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    once = corpus_pipeline.drop_exact_copies(spark, stored, scratch)
    assert left(once) == sorted([(1, a), (1, b), (3, c), (None, b + " more"), (None, "x y")], key=str)
    assert {t for _, t in left(corpus_pipeline.drop_near_copies(spark, stored, scratch))} >= {a, c, "x y"}
    assert len(left(corpus_pipeline.drop_near_copies(spark, stored, scratch))) in (4, 5)
    assert left(corpus_pipeline.drop_contaminated(spark, stored, scratch)) == sorted([r for r in rows if r[1] != a], key=str)
    assert left(corpus_pipeline.drop_unreadable(spark, stored, scratch)) == sorted(rows, key=str)


def test_pipeline_over_no_documents(spark, docs, scratch):
    empty = docs.limit(0).select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.lit(0).alias("n_chars"))
    empty.write.parquet(f"{scratch}/documents.parquet")
    empty.select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

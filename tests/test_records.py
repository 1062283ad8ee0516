"""Records, keys, upserts and keyed updates."""

import pytest
from pyspark.sql import functions as F

from lapse.operators.merge import latest_per_key, update_domains, upsert_domains
from lapse.operators.records import check_names, check_unique, make_domains, require_clean_names, snapshot
from lapse.operators.screen import list_valid_domains
from lapse.schema import DOMAINS, conform_domains, empty_domains, to_prod


def names(spark, *ns):
    return spark.createDataFrame([(n,) for n in ns], "name string")


def test_id_of_test_com(spark):
    row = make_domains(names(spark, "test.com")).first()
    assert row.id == 14518509219390353925
    assert row.available is True and row.valid is None and row.censored is None and row.page_rank is None


def test_insert_one(spark):
    out = upsert_domains(empty_domains(spark), make_domains(names(spark, "test.com")))
    assert [r.name for r in out.collect()] == ["test.com"]


def test_insert_twice_keeps_one_row(spark):
    t = empty_domains(spark)
    for _ in range(2):
        t = upsert_domains(t, make_domains(names(spark, "test.com")))
    assert t.where(F.col("name") == "test.com").count() == 1


def test_name_with_space_is_refused(spark):
    with pytest.raises(ValueError):
        require_clean_names(names(spark, "test com"))


def test_space_check_edges(spark):
    ok, bad = check_names(names(spark, "", "a\tb.com", "A.COM", "x y.com", None))
    assert sorted(r.name for r in ok.collect()) == ["", "A.COM", "a\tb.com"]
    assert sorted((r.name, r.reason) for r in bad.collect() if r.name) == [("x y.com", "space")]
    assert [r.reason for r in bad.collect() if r.name is None] == ["null"]


def test_conform_defaults_only_absent_columns(spark):
    absent = conform_domains(spark.createDataFrame([(1, "a.com")], "id long, name string")).first()
    assert absent.page_rank == 0 and absent.valid is None
    present = conform_domains(
        spark.createDataFrame([(1, "a.com", None)], "id long, name string, page_rank double")
    ).first()
    assert present.page_rank is None
    got = conform_domains(spark.createDataFrame([(1, "a.com")], "id long, name string")).schema
    assert [(f.name, f.dataType, f.metadata) for f in got] == [(f.name, f.dataType, f.metadata) for f in DOMAINS]


def test_prod_shape(spark):
    d = conform_domains(
        spark.createDataFrame([("18446744073709551615", "a.com", True, "1.5")], "id string, name string, valid boolean, page_rank string")
    )
    row = to_prod(d).first()
    assert row.id == "18446744073709551615" and str(row.page_rank) == "1.500"


def domains_rows(spark, rows):
    return conform_domains(spark.createDataFrame(rows, "id long, name string, available boolean, valid boolean, page_rank double, censored boolean"))


def test_fresh_scan_resets_flags_and_higher_seq_wins(spark):
    target = domains_rows(spark, [(1, "a.com", True, True, 2.0, False)])
    scans = spark.createDataFrame(
        [(5, "a.com", False, 1.0), (9, "a.com", True, 3.0), (7, "A.com", True, None)],
        "seq long, name string, available boolean, page_rank double",
    )
    batch = make_domains(latest_per_key(scans, "name", ["seq"], ["available", "page_rank"]), "available", "page_rank")
    out = {r.name: r for r in upsert_domains(target, batch).collect()}
    assert set(out) == {"a.com", "A.com"}
    assert out["a.com"].valid is None and out["a.com"].censored is None
    assert float(out["a.com"].page_rank) == 3.0 and out["a.com"].available is True


def test_update_never_inserts_and_sets_null(spark):
    target = domains_rows(spark, [(1, "a.com", True, True, 2.0, False)])
    changes = spark.createDataFrame([("a.com", None, None), ("zz.com", True, 1.0)], "name string, valid boolean, page_rank double")
    out = update_domains(target, changes, ["valid", "page_rank"]).collect()
    assert len(out) == 1 and out[0].valid is None and out[0].page_rank is None and out[0].censored is False


def test_snapshot_keeps_greatest_id_and_drops_null_names(spark):
    d = domains_rows(spark, [(1, "a.com", True, None, 1.0, None), (2, "a.com", False, None, 2.0, None), (3, None, True, None, 1.0, None)])
    out = snapshot(d).collect()
    assert [(r.id, r.name, r.available) for r in out] == [(2, "a.com", False)]
    audit = {(r.kind, r.value): r.rows for r in check_unique(d).collect()}
    assert audit == {("name", "a.com"): 2, ("name_null", None): 1}


SHORTLIST_CASES = [
    ("a.com", True, True, 1.5, False, True),
    ("b.net", False, True, 0.001, False, True),
    ("c.com.net.org", True, True, 2.0, False, True),
    ("d.io", True, True, 2.0, False, False),
    ("e.COM", True, True, 2.0, False, False),
    ("f.com", True, True, 0.0, False, False),
    ("g.com", True, True, None, False, False),
    ("h.com", True, None, 2.0, False, False),
    ("i.com", True, True, 2.0, None, False),
    ("j.com", True, True, 2.0, True, False),
    ("k.com ", True, True, 2.0, False, False),
]


def test_shortlist_edges(spark):
    rows = [(i, n, a, v, r, c) for i, (n, a, v, r, c, _) in enumerate(SHORTLIST_CASES)]
    d = domains_rows(spark, rows)
    assert sorted(r.name for r in list_valid_domains(d).collect()) == sorted(n for n, *_, keep in SHORTLIST_CASES if keep)
    assert list_valid_domains(d, literal=True).count() == 0


def test_language_audit_and_single_lookup(spark, scratch):
    from lapse.operators.records import check_languages
    from lapse.operators.screen import load_blocklist, lookup_name
    from lapse.sources.dumps import import_parquet

    langs = spark.createDataFrame([("en",), ("se",), ("sv",), (None,)], "lang string")
    assert [r.lang for r in check_languages(langs, "lang").collect()] == ["sv"]
    d = domains_rows(spark, [(1, "a.com", True, None, 1.0, None), (2, "A.com", True, None, 1.0, None)])
    assert [r.id for r in lookup_name(d, "a.com").collect()] == [1]
    with open(f"{scratch}/words.txt", "w") as f:
        f.write(" Rod\nold\n\n")
    assert [r.word for r in load_blocklist(spark, f"{scratch}/words.txt").collect()] == [" Rod", "old", ""]
    spark.createDataFrame([(1, "x.com"), (2, "y z.com"), (None, "n.com")], "id long, name string").write.parquet(f"{scratch}/p")
    ok, bad = import_parquet(spark, f"{scratch}/p")
    assert [(r.name, float(r.page_rank)) for r in ok.collect()] == [("x.com", 0.0)]
    assert sorted(r.reason for r in bad.collect()) == ["null_id", "space"]

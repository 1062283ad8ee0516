"""Reports and jobs on small tables made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest

import compare
from lapse import jobs, store
from lapse.functions.pages import EXPECTED_TITLE, PAGER_ID, TABLE_WRAPPER_ID, TITLE_ID
from lapse.operators import listing, screen
from lapse.operators.merge import upsert_domains
from lapse.plans import current, ingest, upkeep
from lapse.plans.outcome import Outcome
from lapse.schema import DOMAINS, empty_domains


def page(names, title=EXPECTED_TITLE):
    rows = "".join(
        f'<tr><td><a class="exp-domain-link">{n}</a></td><td class="Field_PR">{pr}</td><td class="field_dropped"> {day}</td><td class="field_status">Free &amp; <i>new</i></td></tr>'
        for n, pr, day in names
    )
    return (
        f'<p id="{TITLE_ID}">{title}</p><div id="{TABLE_WRAPPER_ID}"><table>{rows}</table></div>'
        f'<div id="{PAGER_ID}"><ul><li>1</li><li>7</li></ul></div>'
    )


def at(day):
    return dt.datetime(2026, 3, day)


@pytest.fixture(scope="module")
def pages(spark):
    first = page([("a.com", "1.5", "2026-02-28"), ("b b.com", "2", "2026-02-30"), ("a.com", "+3", "")])
    second = page([("a.com", "4", "2026-03-01"), ("c.com", "0", "2026-03-01")])
    rows = [("k1", 1, first, at(1)), ("k2", 1, second, at(2)), ("k2", 1, second, at(2)), ("k3", 1, page([("z.com", "1", "")], "Other"), at(3)), ("k4", 1, "<p>down</p>", at(4))]
    return spark.createDataFrame(rows, "crawl_id string, page_no int, html string, captured_at timestamp_ntz")


@pytest.fixture(scope="module")
def parsed(pages):
    return listing.parsed_pages_written(pages)


def domains(spark, *rows):
    """Rows of (id, name, valid, page_rank, censored)."""
    return spark.createDataFrame([(i, n, True, v, r, c) for i, n, v, r, c in rows], "id long, name string, available boolean, valid boolean, page_rank double, censored boolean").transform(
        lambda df: df.select(*(df[f.name].cast(f.dataType) for f in DOMAINS.fields))
    )


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_listing_table(parsed):
    status = "Free & new"
    assert found(listing.listing_table(parsed)) == [
        ("k1", 1, 1, "a.com", 1.5, dt.date(2026, 2, 28), status),
        ("k1", 2, 1, "b b.com", 2.0, None, status),
        ("k1", 3, 1, "a.com", None, None, status),
        ("k2", 1, 1, "a.com", 4.0, dt.date(2026, 3, 1), status),
        ("k2", 2, 1, "c.com", 0.0, dt.date(2026, 3, 1), status),
    ]


def test_buy_list(spark, pages):
    checks = spark.createDataFrame([(1, "a.com", False, at(1)), (2, "a.com", True, at(5)), (3, "c.com", True, at(5))], "seq long, name string, available boolean, checked_at timestamp_ntz")
    words = spark.createDataFrame([("zz",)], "word string")
    assert found(upkeep.buy_list(pages, words, checks).result) == [("a.com", "k2", 4.0, dt.date(2026, 3, 1), at(5))]
    assert found(upkeep.buy_list(pages, words.selectExpr("'A' AS word"), checks).result) == []


def test_name_rejects(spark, parsed):
    rows = spark.createDataFrame([(5, None), (5, None), (6, "d.com")], "seq long, name string")
    edits = spark.createDataFrame([(1, "e e.com"), (2, "f.com")], "edit_seq long, name string")
    assert found(ingest.name_rejects(parsed, rows, edits)) == [("edits", "1", "e e.com", "space"), ("listing_rows", "5", None, "null"), ("page", "k1:1:2", "b b.com", "space")]


def test_new_names(spark, pages, parsed):
    assert found(listing.new_names(pages, parsed, domains(spark, (1, "c.com", None, None, None)))) == [("a.com", "k1", at(1), 3, 2)]


def test_crawl_overlap(pages, parsed):
    assert found(listing.crawl_overlap(pages, parsed)) == [("k1", None, 2, 0, 2, 0), ("k2", "k1", 2, 1, 1, 1)]


def test_page_errors(parsed):
    assert found(listing.page_errors(parsed)) == [("k4", 1, "no_pager"), ("k4", 1, "no_title"), ("k4", 1, "no_wrapper")]


def test_crawl_audit(pages, parsed):
    got = found(listing.crawl_audit(pages, parsed))
    assert got[0] == ("k1", 1, 1, 0, 1, 7, True, 3, 2, 1, at(1), at(1))
    assert got[1] == ("k2", 2, 1, 1, 1, 7, True, 2, 2, 0, at(2), at(2))
    assert got[3] == ("k4", 1, 1, 0, 1, None, False, 0, 0, 0, at(4), at(4))


def test_snapshot_diff(spark):
    before = domains(spark, (1, "a.com", None, 1.0, None), (2, "b.com", True, None, None), (3, "c.com", True, 3.0, None))
    after = domains(spark, (1, "a.com", True, 1.0, None), (3, "c.com", True, 3.0, None), (4, "d.com", None, None, None))
    assert found(upkeep.snapshot_diff(before, after)) == [("a.com", "changed", ["valid"], 1, 1), ("b.com", "removed", [], 2, None), ("d.com", "added", [], None, 4)]


def test_import_reconcile(spark):
    body = "id|name|available|valid|page_rank|censored\n1|a.com|true|true|1|false\n2|b.com|true||2|\n3|c.com|true|true|5|false\n4|cut\n"
    files = spark.createDataFrame([("f1", "csv", body, at(1))], "path string, format string, body string, written_at timestamp_ntz")
    now = domains(spark, (9, "a.com", True, 1.0, False), (8, "c.com", True, 4.0, False))
    assert found(ingest.import_reconcile(files, now)) == [("f1", 3, 1, 2, 1, 1)]


def test_current_snapshot_moves_with_whole_jobs_only(spark, scratch):
    current.begin(scratch, domains(spark, (1, "a.com", None, 1.0, False), (2, None, True, 1.0, False), (3, "b.com", True, 1.0, False)))
    screen.valid_domains_view(spark, current.VIEW, "valid_names")
    assert found(spark.table("valid_names")) == [("b.com",)]
    edits = spark.createDataFrame([(1, "a.com", True, 2.0, at(1))], "edit_seq long, name string, valid boolean, page_rank double, edited_at timestamp_ntz")
    current.extend(spark, scratch, lambda now: upkeep.apply_edits(edits, now, write=False, keyed=True))
    assert found(spark.table("valid_names")) == [("a.com",), ("b.com",)]

    def stopped(now) -> Outcome:
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        current.extend(spark, scratch, stopped)
    assert found(current.current(spark, scratch).select("name")) == [("a.com",), ("b.com",)]


def test_an_interrupted_version_record_is_never_read(spark, scratch):
    current.begin(scratch, domains(spark, (1, "a.com", None, 1.0, False)))
    store.write_text(spark, f"{scratch}/versions/000000001.tmp-0a1b2c3d", "half a pa")
    assert found(current.current(spark, scratch).select("name")) == [("a.com",)]
    edits = spark.createDataFrame([(1, "a.com", True, None)], "edit_seq long, name string, valid boolean, page_rank decimal(18,3)")
    current.extend(spark, scratch, lambda now: upkeep.apply_edits(edits, now, write=False, keyed=True))
    assert found(current.current(spark, scratch).select("name", "valid")) == [("a.com", True)]


def test_names_without_an_id_are_in_a_snapshot_too(spark):
    before = domains(spark, (None, "a.com", None, 1.0, False), (None, "b.com", None, 1.0, False))
    after = domains(spark, (None, "a.com", None, 1.0, False), (None, "c.com", None, 1.0, False))
    assert found(upkeep.snapshot_diff(before, after).select("name", "change")) == [("b.com", "removed"), ("c.com", "added")]


def test_keyed_writes_do_not_shuffle_a_snapshot_in_buckets(spark, sf001, scratch):
    table = lambda name: jobs.table(spark, sf001, name)
    now = current.begin(scratch, table("domains"))
    batch = ingest.ingest_scans(table("listing_rows"), empty_domains(spark), write=False).result
    loaded = upsert_domains(now, batch, keyed=True)
    assert compare.rows_of(loaded) == compare.rows_of(upsert_domains(table("domains"), batch))
    edited = upkeep.apply_edits(table("edits"), now, write=False, keyed=True).result
    for result in (loaded, edited):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[: plan.index("buckets_")], plan


def test_current_snapshot_equals_its_jobs_one_by_one(spark, sf001):
    table = lambda name: jobs.table(spark, sf001, name)
    now = ingest.merge_dumps(table("dump_files"), table("domains")).result
    now = ingest.ingest_listing(table("listing_pages"), now, strict=False).result
    now = upkeep.censor(upkeep.apply_edits(table("edits"), now).result, table("blocklist")).result
    assert compare.rows_of(jobs.current_snapshot(spark, sf001)) == compare.rows_of(upkeep.domain_pulse(now, table("checks")).result)

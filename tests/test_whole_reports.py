"""Nothing is cut from reports, and one bad value never stops a load. All inputs are made up."""

import datetime as dt
import re

import pytest

from lapse import jobs, schema
from lapse.operators import profile, screen, sightings
from lapse.plans.resume import ingest_resume, quarantine
from lapse.plans.ingest import ingest_listing
from lapse.plans.upkeep import publish_prod
from lapse.sources.dumps import import_files

import compare


def _domains(spark, rows):
    return spark.createDataFrame(rows, schema.DOMAINS)


def test_every_repeated_name_is_reported(spark):
    from decimal import Decimal

    rows = [(Decimal(i), f"n{i % 30}.com", True, True, None, None) for i in range(60)]
    with pytest.raises(ValueError) as refused:
        publish_prod(_domains(spark, rows))
    path = re.search(r"in (\S+)$", str(refused.value))[1]
    assert {(r.name, r.rows) for r in spark.read.parquet(path).collect()} == {(f"n{i}.com", 2) for i in range(30)}


def test_words_spread_over_several_patterns(spark, monkeypatch):
    monkeypatch.setattr(screen, "PATTERN_WORDS", 2)
    words = spark.createDataFrame([(w,) for w in ("bad", "evil", "rude", "vile", "mean")], "word string")
    names = spark.createDataFrame([("abad.com",), ("meaning.org",), ("fine.net",)], "name string")
    got = {r.name: r.censored for r in screen.censor_domains(names, words).collect()}
    assert got == {"abad.com": True, "meaning.org": True, "fine.net": False}


def _import(spark, fmt, body):
    files = spark.createDataFrame([("f", fmt, body, dt.datetime(2026, 1, 1))], "path string, format string, body string, written_at timestamp_ntz")
    good, bad = import_files(files)
    return {r.name: r for r in good.collect()}, {(r.line, r.reason) for r in bad.collect()}


def test_unusual_values_are_set_aside_and_long_fields_read(spark):
    long = "x" * 140_000
    ranks = ["Infinity", "1.5d", "1e20", "NaN", "0.0004999999999", "0.0005", ""]
    lines = ["id|name|valid|page_rank", *(f"{i}|r{i}|true|{r}" for i, r in enumerate(ranks)), f"{'9' * 40}|big|true|1", f"8|{long}|true|1"]
    good, bad = _import(spark, "csv", "\n".join(lines))
    assert bad == {(2, "bad_value"), (3, "bad_value"), (4, "bad_value"), (5, "bad_value"), (9, "bad_id")}
    assert {n: str(good[n].page_rank) for n in ("r4", "r5", "r6")} == {"r4": "0.000", "r5": "0.001", "r6": "None"}
    assert long in good


def test_json_keys_that_no_line_has_are_null(spark):
    good, bad = _import(spark, "json", '{"id": 1, "name": "a.com", "valid": true}\n{"id": 2, "name": "b.com", "page_rank": NaN}')
    assert good["a.com"].page_rank is None and bad == {(2, "parse")}


def test_crawl_of_null_names_is_counted(spark):
    rows = spark.createDataFrame([("a", None), ("b", "x.com")], "crawl_id string, name string")
    assert {(r.crawl_id, r.approx_names) for r in sightings.approx_distinct_names(rows).collect()} == {("a", 0.0), ("b", 1.0)}


def test_top_shortlist_holds_names_whose_newest_row_fails(spark):
    from decimal import Decimal

    rows = [(Decimal(1), "a.com", True, True, Decimal(5), False), (Decimal(2), "a.com", True, False, Decimal(3), False)]
    assert [(r.name, r.page_rank) for r in profile.top_shortlist(_domains(spark, rows)).collect()] == [("a.com", Decimal(3))]


def test_crawls_that_arrive_later_are_loaded(spark, sf001, scratch):
    pages, domains = jobs.table(spark, sf001, "listing_pages"), jobs.table(spark, sf001, "domains")
    first = pages.orderBy("captured_at").first().crawl_id
    ingest_resume(spark, pages.where(pages.crawl_id == first), domains, scratch)
    final = ingest_resume(spark, pages, domains, scratch)
    one = ingest_listing(pages, domains, strict=False, write=False)
    assert compare.rows_of(final)[1] == compare.rows_of(one.result)[1]
    assert compare.rows_of(quarantine(spark, scratch))[1] == compare.rows_of(one.sides["quarantine"])[1]

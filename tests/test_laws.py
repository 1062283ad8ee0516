"""Laws the jobs keep: idempotence, subsets and limits."""

import datetime as dt

from pyspark.sql import functions as F

import compare
from lapse import jobs
from lapse.operators.screen import censor_domains
from lapse.plans import ingest, upkeep


def rows(df):
    return compare.rows_of(df)[1]


def test_ingest_twice_changes_nothing(spark, sf001):
    pages = jobs.table(spark, sf001, "listing_pages")
    once = ingest.ingest_listing(pages, jobs.table(spark, sf001, "domains")).result
    twice = ingest.ingest_listing(pages, once).result
    assert rows(once) == rows(twice)


def test_trim_twice_is_trim_once(spark, sf001):
    once = upkeep.daily_trim(jobs.table(spark, sf001, "domains")).result
    assert rows(upkeep.daily_trim(once).result) == rows(once)


def test_token_flags_are_substring_flags(spark, sf001):
    d = jobs.table(spark, sf001, "domains")
    b = jobs.table(spark, sf001, "blocklist")
    tok = censor_domains(d, b, mode="token").where("censored").select("id")
    sub = censor_domains(d, b).where("censored").select("id")
    assert tok.subtract(sub).count() == 0 and tok.count() <= sub.count()


def test_edits_as_of_after_all_edits_is_apply_edits(spark, sf001):
    e, d = jobs.table(spark, sf001, "edits"), jobs.table(spark, sf001, "domains")
    late = upkeep.apply_edits(e, d, as_of=dt.datetime(2100, 1, 1), write=False).result
    assert rows(late) == rows(upkeep.apply_edits(e, d, write=False).result)


def test_daily_cycle_rerun_gives_same_snapshots(spark, sf001):
    args = [jobs.table(spark, sf001, t) for t in ("listing_pages", "domains", "blocklist", "checks")]
    a, b = upkeep.daily_cycle(*args), upkeep.daily_cycle(*args)
    for stage in ("ingested", "screened", "pulsed"):
        assert rows(a.sides[stage]) == rows(b.sides[stage])
    assert rows(a.result) == rows(b.result)


def test_upsert_does_not_depend_on_partitioning(spark, sf001):
    r = jobs.table(spark, sf001, "listing_rows")
    d = jobs.table(spark, sf001, "domains")
    base = ingest.ingest_scans(r, d, write=False).result
    shuffled = ingest.ingest_scans(r.repartition(7, F.rand(3)), d.repartition(5), write=False).result
    assert rows(base) == rows(shuffled)


def test_shortlist_changes_are_the_set_differences(spark, sf001):
    args = [jobs.table(spark, sf001, t) for t in ("listing_pages", "domains", "blocklist", "checks")]
    out = upkeep.daily_cycle(*args)
    before = {r.name for r in upkeep.list_valid_domains(args[1]).collect()}
    after = {r.name for r in out.result.collect()}
    got = {(r.name, r.change) for r in upkeep.shortlist_changes(args[1], out.sides["pulsed"]).collect()}
    assert got == {(n, "entered") for n in after - before} | {(n, "left") for n in before - after}

"""Streaming jobs equal their batch forms, across batches and a restart."""

import shutil
from pathlib import Path

from pyspark.sql import functions as F

import pytest

import compare
from lapse import jobs, store
from lapse.operators import checks as chk
from lapse.plans import ingest, upkeep
from lapse.schema import conform_domains
from lapse.streaming import common
from lapse.streaming import jobs as sj


def split_into_files(df, order, folder, parts=4):
    """Write ``df`` as ``parts`` files in ``order`` ranges, then move them into ``folder`` in two steps."""
    staged = Path(folder + "-staged")
    df.repartitionByRange(parts, order).write.parquet(str(staged))
    files = sorted(staged.glob("part-*.parquet"))
    Path(folder).mkdir()
    return files


def feed(files, folder, upto):
    for f in files[:upto]:
        target = Path(folder, f.name)
        if not target.exists():
            shutil.copy(f, target)


def test_checks_hourly_and_pulse_resume(spark, sf01, scratch):
    checks = jobs.table(spark, sf01, "checks")
    src = f"{scratch}/checks"
    files = split_into_files(checks, "seq", src)
    root_h, root_p = f"{scratch}/hourly", f"{scratch}/pulse"
    domains = jobs.table(spark, sf01, "domains")
    feed(files, src, 2)
    sj.checks_hourly(spark, src, checks.schema, root_h)
    sj.domain_pulse(spark, src, checks.schema, domains, root_p)
    feed(files, src, len(files))
    hourly = sj.checks_hourly(spark, src, checks.schema, root_h)
    pulse = sj.domain_pulse(spark, src, checks.schema, domains, root_p)

    c = chk.dedup_seq(checks)
    want = c.groupBy(F.date_trunc("hour", "checked_at").cast("timestamp_ntz").alias("window_start"), "checker").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("available").isNull(), 1)).alias("failed"),
        F.count(F.when(F.col("available"), 1)).alias("available_true"),
    )
    assert compare.rows_of(hourly)[1] == compare.rows_of(want)[1]
    batch = upkeep.domain_pulse(domains, checks, write=False).result
    assert compare.rows_of(pulse)[1] == compare.rows_of(batch)[1]


def test_scans_and_pages_streams(spark, sf01, scratch):
    rows = jobs.table(spark, sf01, "listing_rows")
    pages = jobs.table(spark, sf01, "listing_pages")
    domains = jobs.table(spark, sf01, "domains")
    rsrc, psrc = f"{scratch}/rows", f"{scratch}/pages"
    rfiles = split_into_files(rows, "seq", rsrc, 3)
    pfiles = split_into_files(pages, "captured_at", psrc, 3)
    feed(rfiles, rsrc, 1)
    feed(pfiles, psrc, 1)
    sj.ingest_scans(spark, rsrc, rows.schema, domains, f"{scratch}/rs", snapshot_every=2)
    sj.ingest_listing(spark, psrc, pages.schema, domains, f"{scratch}/ps", snapshot_every=2)
    feed(rfiles, rsrc, 3)
    feed(pfiles, psrc, 3)
    scans = sj.ingest_scans(spark, rsrc, rows.schema, domains, f"{scratch}/rs", snapshot_every=2)
    listed = sj.ingest_listing(spark, psrc, pages.schema, domains, f"{scratch}/ps", snapshot_every=2)
    batch = ingest.ingest_scans(rows, domains, write=False)
    assert compare.rows_of(scans)[1] == compare.rows_of(batch.result)[1]
    assert compare.rows_of(sj.quarantined_scans(spark, f"{scratch}/rs"))[1] == compare.rows_of(batch.sides["quarantine"])[1]
    lenient = ingest.ingest_listing(pages, domains, strict=False, write=False).result
    assert compare.rows_of(listed)[1] == compare.rows_of(lenient)[1]


def test_hourly_stream_counts_far_apart_copies_once(spark, scratch):
    import datetime as dt
    import os
    import time

    # Made-up checks: a late check, then a month-later check, then a copy of the first.
    schema = "seq long, name string, available boolean, checked_at timestamp_ntz, checker string, detail string"
    rows = [(1, 10, 3), (2, 7, 3), (3, 10, 4), (1, 10, 3)]
    flat = Path(scratch, "flat")
    flat.mkdir()
    for i, (seq, day, month) in enumerate(rows):
        part = f"{scratch}/f{i}"
        spark.createDataFrame(
            [(seq, "a.com", True, dt.datetime(2026, month, day, 12), "dns", None)], schema
        ).coalesce(1).write.parquet(part)
        target = flat / f"part-{i}.parquet"
        shutil.copy(next(Path(part).glob("part-*.parquet")), target)
        stamp = time.time() + 10 * i
        os.utime(target, (stamp, stamp))
    t = spark.read.schema(schema).parquet(str(flat)).schema
    got = sj.checks_hourly(spark, str(flat), t, f"{scratch}/h")
    assert sorted((r.window_start.month, r.window_start.day, r.checks) for r in got.collect()) == [(3, 7, 1), (3, 10, 1), (4, 10, 1)]


def test_batch_writes_only_its_own_changes(spark, scratch):
    import datetime as dt

    checks = spark.createDataFrame(
        [(i, f"n{i}.com", i % 2 == 0, dt.datetime(2026, 3, 1, i), "dns", None) for i in range(6)],
        "seq long, name string, available boolean, checked_at timestamp_ntz, checker string, detail string",
    )
    domains = conform_domains(spark.createDataFrame([(i, f"n{i}.com") for i in range(7)], "id long, name string"))
    src, root = f"{scratch}/in", f"{scratch}/out"
    files = split_into_files(checks, "seq", src, 3)
    feed(files, src, 3)
    schema = spark.read.parquet(src).schema
    got = sj.domain_pulse(spark, src, schema, domains, root)
    changes = [spark.read.parquet(store.committed_path(spark, str(p))).count() for p in Path(root, "changes").iterdir() if p.is_dir()]
    assert sorted(changes) == [2, 2, 2]
    assert len(list(Path(root, "state").glob("batch=*"))) == len(list(Path(root, "snapshots").glob("batch=*"))) == 1
    assert {r.name for r in got.collect()} == {"n0.com", "n2.com", "n4.com", "n6.com"}


@pytest.mark.parametrize(
    ("job", "source", "order"),
    [("checks_hourly", "checks", "seq"), ("domain_pulse", "checks", "seq"), ("ingest_scans", "listing_rows", "seq"), ("ingest_listing", "listing_pages", "captured_at")],
)
def test_backlog_of_many_files_takes_few_batches(spark, sf001, scratch, monkeypatch, job, source, order):
    monkeypatch.setattr(common, "BACKLOG_BATCHES", 2, raising=False)
    root, stream = f"{scratch}/out", getattr(jobs, f"{job}_stream")
    monkeypatch.setattr(jobs, "_stream_root", lambda spark, name: root)
    jobs.table(spark, sf001, source).repartitionByRange(5, order).write.parquet(f"{scratch}/{source}.parquet")
    jobs.table(spark, sf001, "domains").write.parquet(f"{scratch}/domains.parquet")
    many = compare.rows_of(stream(spark, scratch))[1]
    assert len(list(Path(root, "changes").glob("batch=*"))) == 2
    root = f"{scratch}/one"
    assert many == compare.rows_of(stream(spark, sf001))[1]

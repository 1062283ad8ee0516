"""Crawl-by-crawl ingest with a commit log, resumable after a stop.

Crawls are applied in order of their earliest capture (ties by crawl_id). A run
reads all crawls that are not committed yet together and writes, numbered by
commit, the names that each adds and the ones it sets aside. A crawl counts from
the moment its commit record exists, which an atomic rename creates; a restart
does only crawls without one. The snapshot after a commit is the last whole one
plus the names committed since, so a commit costs no more than its crawl, and a
run writes the whole snapshot once, at its end.

Under ``root``: ``runs/<run>`` holds what each run wrote, ``commits/<n>-<run>``
are the records (empty files, so one listing reads the log), ``snapshots/<n>``
the whole snapshots. Only one run may work on a ``root`` at a time.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse import store
from lapse.operators.listing import crawl_order, parsed_pages
from lapse.operators.merge import upsert_domains
from lapse.operators.records import snapshot
from lapse.plans.ingest import crawl_records, split_crawls


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """The run that wrote each commit, by commit number from 1."""
    found = (re.fullmatch(r"([0-9]+)-(run-[0-9a-f]+)", name) for name in store.list_dir(spark, f"{root}/commits"))
    return {int(m[1]): m[2] for m in found if m}


def _committed_rows(spark: SparkSession, root: str, log: dict[int, str], part: str) -> DataFrame:
    """What the commits in ``log``, at least one, hold of ``part``."""
    runs: dict[str, list[int]] = {}
    for n, run in log.items():
        runs.setdefault(run, []).append(n)
    rows = [
        spark.read.parquet(f"{root}/runs/{run}/{part}").where(F.col("commit").between(min(ns), max(ns)))
        for run, ns in runs.items()
    ]
    return reduce(DataFrame.unionByName, rows).drop("commit")


def current_snapshot(spark: SparkSession, domains: DataFrame, root: str) -> DataFrame:
    """The snapshot after the last commit, written whole; ``domains`` is what the first commit started from."""
    log = committed(spark, root)
    if not log:
        return snapshot(domains)
    whole, since = domains, 0
    for name in reversed(store.list_dir(spark, f"{root}/snapshots")):
        path = store.committed_path(spark, f"{root}/snapshots/{name}")
        if path is not None:
            whole, since = spark.read.parquet(path), int(name)
            break
    later = {n: run for n, run in log.items() if n > since}
    if not later:
        return whole
    names = _committed_rows(spark, root, later, "names")
    return store.write_once(upsert_domains(whole, crawl_records(names)), f"{root}/snapshots/{max(log):09d}")


def ingest_resume(
    spark: SparkSession,
    pages: DataFrame,
    domains: DataFrame,
    root: str,
    stop_after: int | None = None,
    crawls_per_commit: int = 1,
) -> DataFrame:
    """Apply uncommitted crawls in order; return the snapshot after the last commit.

    ``stop_after`` ends the run after that many crawls. ``crawls_per_commit``
    commits that many consecutive crawls together, for long backlogs.
    """
    log = committed(spark, root)
    crawls = crawl_order(pages).where(F.col("crawl_id").isNotNull())
    if log:
        crawls = crawls.join(_committed_rows(spark, root, log, "crawls"), "crawl_id", "left_anti")
    # One row per crawl, so one task can number them.
    place = F.row_number().over(Window.orderBy("first_captured", "crawl_id")) - 1
    todo = crawls.select("crawl_id", place.alias("place"))
    if stop_after is not None:
        todo = todo.where(F.col("place") < stop_after)
    commit = F.floor(F.col("place") / crawls_per_commit) + len(log) + 1

    run = f"run-{uuid.uuid4().hex[:12]}"
    out = f"{root}/runs/{run}"
    todo = store.write_version(todo.select("crawl_id", commit.cast("long").alias("commit")), f"{out}/crawls")
    last = todo.agg(F.max("commit")).first()[0]
    if last is not None:
        parsed = store.write_version(parsed_pages(pages.join(todo, "crawl_id", "left_semi")), f"{out}/parsed")
        load, rejected, _ = split_crawls(parsed, strict=False)
        store.write_version(load.join(todo, "crawl_id").select("commit", "name").distinct(), f"{out}/names")
        store.write_version(rejected.join(todo, "crawl_id"), f"{out}/quarantine")
        for n in range(len(log) + 1, last + 1):
            store.write_text(spark, f"{root}/commits/{n:09d}-{run}", "")
    return current_snapshot(spark, domains, root)


def quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Every name occurrence that the committed crawls set aside, or None before the first commit."""
    log = committed(spark, root)
    return _committed_rows(spark, root, log, "quarantine") if log else None

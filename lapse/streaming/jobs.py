"""Streaming jobs. Each runs until the available input is consumed and returns its final result.

All four are restartable: rerunning with the same ``root`` resumes from the
checkpoint and skips what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.functions.names import has_space, round_rank
from lapse.operators.listing import crawl_titles, latest_captures, page_names, parse_partitions
from lapse.operators.merge import trim_domains, update_domains, upsert_domains
from lapse.operators.records import check_names, make_domains, snapshot
from lapse.functions.pages import parse_page
from lapse import store
from lapse.streaming.common import SNAPSHOT_EVERY, all_committed, batch_path, last_committed, read_stream, run


def _first_by_seq(df: DataFrame) -> DataFrame:
    return df.groupBy("seq").agg(F.min("_c").alias("_c"))


def _count_hours(state: DataFrame) -> DataFrame:
    return state.groupBy("_c.window_start", "_c.checker").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("_c.available").isNull(), 1)).alias("failed"),
        F.count(F.when(F.col("_c.available"), 1)).alias("available_true"),
    )


def checks_hourly(
    spark: SparkSession, checks_path: str, schema: T.StructType, root: str,
    files_per_batch: int | None = 1, snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Hourly check counts per checker, late rows counted in their own hour.

    The state has the hour, checker and outcome of every seq, as first
    delivered, so copies count once whenever they arrive and no row is ever
    dropped for lateness. It lies in the work folder, not in memory. Every
    ``snapshot_every`` batches, and after the last one, the counts are written.
    """
    s = read_stream(spark, checks_path, schema, files_per_batch)

    def publish(state: DataFrame, batch_id: int) -> None:
        store.write_once(_count_hours(state), batch_path(root, "counts", batch_id))

    def changes(df: DataFrame, batch_id: int) -> DataFrame:
        hour = F.date_trunc("hour", "checked_at").cast("timestamp_ntz").alias("window_start")
        return _first_by_seq(df.select("seq", F.struct(F.lit(batch_id).cast("long").alias("batch"), hour, "checker", "available").alias("_c")))

    run(s.writeStream, root, changes, _first_by_seq, publish, snapshot_every)
    nothing = _count_hours(changes(spark.createDataFrame([], schema), 0))
    return last_committed(spark, root, "counts", nothing.schema) or nothing


def _latest_by_name(df: DataFrame) -> DataFrame:
    return df.groupBy("name").agg(F.max("_l").alias("_l"))


def last_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    return last_committed(spark, root, "snapshots", schema)


def domain_pulse(
    spark: SparkSession, checks_path: str, schema: T.StructType, domains: DataFrame, root: str,
    files_per_batch: int | None = 1, snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep valid current from streamed checks and trimmed of taken names.

    The per-name state is the latest successful check by (checked_at, seq): a
    late check wins only if it is later by that order, and copies change
    nothing, so no row is ever dropped for lateness. Every ``snapshot_every``
    batches, and after the last one, a snapshot version is written.
    """
    base = snapshot(domains)
    s = read_stream(spark, checks_path, schema, files_per_batch).where(F.col("available").isNotNull())

    def publish(state: DataFrame, batch_id: int) -> None:
        cur = state.select("name", F.col("_l.available").alias("valid"))
        snap = trim_domains(update_domains(base, cur, ["valid"]))
        store.write_once(snap, batch_path(root, "snapshots", batch_id))

    def changes(df: DataFrame, batch_id: int) -> DataFrame:
        return df.groupBy("name").agg(F.max(F.struct("checked_at", "seq", "available")).alias("_l"))

    run(s.writeStream, root, changes, _latest_by_name, publish, snapshot_every)
    return last_snapshot(spark, root, base.schema) or trim_domains(base)


def ingest_scans(
    spark: SparkSession, rows_path: str, schema: T.StructType, domains: DataFrame, root: str,
    files_per_batch: int | None = 1, snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Load streamed facet rows into the snapshot; per name the greatest seq wins.

    The per-name state keeps the row with the greatest seq, whatever its
    arrival. Each batch sets its rows with a space in the name aside (see
    :func:`quarantined_scans`). Every ``snapshot_every`` batches, and after the
    last one, a snapshot version is written.
    """
    base = snapshot(domains)
    s = read_stream(spark, rows_path, schema, files_per_batch).where(F.col("name").isNotNull())

    def publish(state: DataFrame, batch_id: int) -> None:
        recs = make_domains(
            state.select("name", F.col("_l.available").alias("available"), round_rank("_l.page_rank").alias("page_rank")),
            "available", "page_rank",
        )
        store.write_once(upsert_domains(base, recs), batch_path(root, "snapshots", batch_id))

    def changes(df: DataFrame, batch_id: int) -> DataFrame:
        ok, bad = check_names(df)
        store.write_once(bad.select("seq", "name", "reason"), batch_path(root, "quarantine", batch_id))
        return ok.groupBy("name").agg(F.max(F.struct("seq", "available", "page_rank")).alias("_l"))

    run(s.writeStream, root, changes, _latest_by_name, publish, snapshot_every)
    return last_snapshot(spark, root, base.schema) or base


def quarantined_scans(spark: SparkSession, root: str) -> DataFrame | None:
    """Every facet row that :func:`ingest_scans` refused under ``root``, each seq once."""
    found = all_committed(spark, root, "quarantine")
    return None if found is None else found.dropDuplicates(["seq"])


def ingest_listing(
    spark: SparkSession, pages_path: str, schema: T.StructType, domains: DataFrame, root: str,
    files_per_batch: int | None = 1, snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep the snapshot current from streamed page captures (lenient load).

    Each batch parses only its own pages. The state is the latest capture per
    page. A snapshot version is derived from that state
    every ``snapshot_every`` batches and after the last one: the title on each
    crawl's lowest page and the names of passing crawls, so a page arriving
    late or twice changes nothing it should not.
    """
    base = snapshot(domains)
    s = read_stream(spark, pages_path, schema, files_per_batch)

    def publish(state: DataFrame, batch_id: int) -> None:
        cur = state.select("crawl_id", "page_no", "captured_at", F.struct("title", "names").alias("p"))
        titles = crawl_titles(cur).where("title_ok")
        occ = page_names(cur).join(titles.select("crawl_id"), "crawl_id", "left_semi")
        rejected = occ.where(has_space("name")).select(
            "crawl_id", "page_no", "pos", "name", F.lit("space").alias("reason")
        )
        store.write_once(rejected, batch_path(root, "quarantine", batch_id))
        load = occ.where(~has_space("name")).select("name").distinct()
        recs = make_domains(load, available=True, page_rank=None)
        store.write_once(upsert_domains(base, recs), batch_path(root, "snapshots", batch_id))

    def changes(df: DataFrame, batch_id: int) -> DataFrame:
        # Spread the batch's pages over the cluster before the Python parse.
        pages = latest_captures(df, parse_partitions(spark)).withColumn("p", parse_page("html"))
        return pages.select("crawl_id", "page_no", "captured_at", "html", "p.title", "p.names")

    run(s.writeStream, root, changes, latest_captures, publish, snapshot_every)
    return last_snapshot(spark, root, base.schema) or base

"""Analytics over listing facet rows (``seq, crawl_id, name, available, page_rank, dropped_at, seen_at``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.operators.checks import dedup_seq
from lapse.schema import TLDS


def filter_listing(rows: DataFrame, as_of: dt.date | None = None, days: int = 31) -> DataFrame:
    """The listing's facets: dropped within ``days`` up to ``as_of``, available, ranked, allowed suffix.

    ``as_of`` defaults to the date of the latest ``seen_at``; it is a parameter,
    never the wall clock.
    """
    r = rows
    if as_of is None:
        as_of = rows.agg(F.to_date(F.max("seen_at")).alias("d")).first().d
    as_of_col = F.lit(as_of).cast("date")
    age = F.datediff(as_of_col, F.to_date("dropped_at"))
    suffix = F.col("name").endswith(TLDS[0])
    for s in TLDS[1:]:
        suffix = suffix | F.col("name").endswith(s)
    keep = (
        F.col("available").eqNullSafe(F.lit(True))
        & (F.col("page_rank") > 0)
        & ~F.isnan("page_rank")
        & suffix
        & age.between(0, days - 1)
    )
    # Copies of a seq are identical: filter first, then keep one copy.
    kept = r.where(keep).select("seq", "crawl_id", "name", "available", "page_rank", "dropped_at", "seen_at")
    return dedup_seq(kept)


def name_sightings(rows: DataFrame) -> DataFrame:
    """Per name: sightings, crawls, first and last seen, latest rank, ever unavailable."""
    r = dedup_seq(rows.where(F.col("name").isNotNull()))
    return r.groupBy("name").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("crawl_id").alias("crawls"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.max(F.struct("seq", "page_rank")).getField("page_rank").alias("last_rank"),
        F.coalesce(F.max(~F.col("available")), F.lit(False)).alias("ever_unavailable"),
    )


def relisted_names(rows: DataFrame) -> DataFrame:
    """Names reported as dropped on two or more distinct dates."""
    r = rows.where(F.col("name").isNotNull() & F.col("dropped_at").isNotNull())
    days = r.select("name", F.to_date("dropped_at").alias("d")).distinct()
    return days.groupBy("name").agg(
        F.count(F.lit(1)).alias("drops"), F.min("d").alias("first_drop"), F.max("d").alias("last_drop")
    ).where("drops >= 2")


def drop_window_counts(rows: DataFrame, days: int = 31) -> DataFrame:
    """Per drop date: distinct names dropped that day and over the trailing ``days`` days.

    Each name contributes one interval per drop date, cut short where its next
    drop date starts, so intervals never overlap and a day sweep (+1 at start,
    -1 after the end) counts distinct names without expanding every day.
    """
    r = rows.where(F.col("name").isNotNull() & F.col("dropped_at").isNotNull())
    nd = r.select("name", F.to_date("dropped_at").alias("d")).distinct()
    w = Window.partitionBy("name").orderBy("d")
    iv = nd.withColumn("nxt", F.lead("d").over(w)).withColumn(
        "end_excl",
        F.least(F.date_add("d", days), F.coalesce(F.col("nxt"), F.date_add("d", days))),
    )
    deltas = iv.select(F.col("d").alias("day"), F.lit(1).alias("delta")).unionByName(
        iv.select(F.col("end_excl").alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = deltas.groupBy("day").agg(F.sum("delta").alias("delta"))
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    window_counts = per_day.select("day", F.sum("delta").over(run).alias("names_31d"))
    daily = nd.groupBy(F.col("d").alias("day")).agg(F.count(F.lit(1)).alias("names"))
    return daily.join(window_counts, "day").select(
        "day", "names", F.col("names_31d").cast("long").alias("names_31d")
    )


def approx_distinct_names(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per crawl (relative error ``rsd``); 0 if all are NULL."""
    return rows.groupBy("crawl_id").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("approx_names")
    )


def approx_rank_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of page rank per crawl."""
    r = dedup_seq(rows.where(F.col("page_rank").isNotNull() & ~F.isnan("page_rank")))
    q = F.percentile_approx("page_rank", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("crawl_id").agg(q.alias("q")).select(
        "crawl_id",
        F.col("q")[0].alias("q50"),
        F.col("q")[1].alias("q90"),
        F.col("q")[2].alias("q99"),
    )


def rank_trend(rows: DataFrame) -> DataFrame:
    """How each name's reported rank moves across the crawls that rank it.

    A name's rank in a crawl is that of its row with the greatest seq there
    (NULL and NaN ranks ignored). Crawls are ordered by their earliest
    sighting, then crawl_id. Per name: crawls ranking it, first and last rank,
    the change between them, and how often the rank fell from one crawl to
    the next. Windows run per name over at most one row per crawl.
    """
    r = dedup_seq(rows.where(F.col("name").isNotNull() & F.col("page_rank").isNotNull() & ~F.isnan("page_rank")))
    order = rows.groupBy("crawl_id").agg(F.min("seen_at").alias("crawl_start"))
    per_crawl = r.groupBy("name", "crawl_id").agg(F.max(F.struct("seq", "page_rank")).getField("page_rank").alias("rank"))
    ranked = per_crawl.join(order, "crawl_id")
    w = Window.partitionBy("name").orderBy("crawl_start", "crawl_id")
    prev = F.lag("rank").over(w)
    steps = ranked.withColumn("fell", (prev.isNotNull() & (F.col("rank") < prev)).cast("long"))
    return steps.groupBy("name").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.min_by("rank", F.struct("crawl_start", "crawl_id")).alias("first_rank"),
        F.max_by("rank", F.struct("crawl_start", "crawl_id")).alias("last_rank"),
        F.sum("fell").alias("decreases"),
    ).withColumn("rank_change", F.col("last_rank") - F.col("first_rank")).select(
        "name", "crawls", "first_rank", "last_rank", "rank_change", "decreases"
    )

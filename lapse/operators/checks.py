"""Analytics over availability checks (``seq, name, available, checked_at, checker, detail``).

Check order is ``checked_at`` then ``seq``; a successful check has a non-NULL
``available``. Rows re-delivered with one ``seq`` are copies and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.operators.ordered import run_numbers, running_max_before, with_time_buckets


def dedup_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per sequence number (re-delivered rows are identical copies)."""
    return df.dropDuplicates([seq])


def latest_checks(checks: DataFrame) -> DataFrame:
    """Per name: its last successful check, with counts of all and failed checks.

    One aggregate per name: the greatest (checked_at, seq) struct among
    successful checks, and the two counts, all partially aggregated map-side.
    """
    c = dedup_seq(checks)
    ok = F.col("available").isNotNull()
    last = F.max(F.when(ok, F.struct("checked_at", "seq", "available", "checker")))
    agg = c.groupBy("name").agg(
        last.alias("_l"),
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(~ok, 1)).alias("failed"),
    )
    return agg.where(F.col("_l").isNotNull()).select(
        "name", "_l.seq", "_l.available", "_l.checked_at", "_l.checker", "checks", "failed"
    )


def _successful(checks: DataFrame) -> DataFrame:
    # Copies of a seq are identical, so filtering before de-duplicating is the
    # same and lets the test reach the scan.
    ok = checks.where(F.col("available").isNotNull()).select("name", "checked_at", "seq", "available")
    return dedup_seq(ok)


def availability_flips(checks: DataFrame) -> DataFrame:
    """Per name: successful checks, changes of result between consecutive ones, last change.

    Changes inside each (name, time bucket) come from one window; whether a
    bucket's first check changes the result is decided on the small table of
    buckets (its first check against the previous bucket's last), so the
    rows are never joined back.
    """
    ok = with_time_buckets(_successful(checks), "name", "checked_at", raw=checks)
    order = ["checked_at", "seq"]
    w_in = Window.partitionBy("name", "_b").orderBy(*order)
    lag = F.lag("available").over(w_in)
    rows = ok.withColumn("_flip", lag.isNotNull() & (lag != F.col("available")))
    per_b = rows.groupBy("name", "_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("_flip"), 1)).alias("inner"),
        F.max(F.when(F.col("_flip"), F.col("checked_at"))).alias("inner_last"),
        F.min(F.struct(*order, "available")).alias("_f"),
        F.max(F.struct(*order, "available")).alias("_l"),
    )
    carry = F.lag("_l.available").over(Window.partitionBy("name").orderBy("_b"))
    edge = carry.isNotNull() & (carry != F.col("_f.available"))
    per_b = per_b.withColumn("edge", edge)
    return per_b.groupBy("name").agg(
        F.sum("n").alias("checks"),
        (F.sum("inner") + F.count(F.when(F.col("edge"), 1))).alias("flips"),
        F.max(F.greatest("inner_last", F.when(F.col("edge"), F.col("_f.checked_at")))).alias("last_flip_at"),
    ).select("name", F.col("checks").cast("long"), F.col("flips").cast("long"), "last_flip_at")


def availability_spans(checks: DataFrame) -> DataFrame:
    """Per name, the maximal runs of consecutive successful checks with one result."""
    ok = with_time_buckets(_successful(checks), "name", "checked_at", raw=checks)
    order = ["checked_at", "seq"]
    numbered = run_numbers(ok, "name", order, "available", "span_no")
    return numbered.groupBy("name", "span_no").agg(
        F.first("available").alias("available"),
        F.min("checked_at").alias("first_at"),
        F.max("checked_at").alias("last_at"),
        F.count(F.lit(1)).alias("checks"),
    ).select(
        "name", F.col("span_no").cast("int").alias("span_no"), "available", "first_at", "last_at", "checks"
    )


def stale_names(
    domains: DataFrame,
    checks: DataFrame,
    as_of: dt.datetime = dt.datetime(2026, 7, 1),
    days: int = 7,
) -> DataFrame:
    """Snapshot rows without a successful check in [as_of - days, as_of].

    ``last_checked_at`` is the latest successful check up to ``as_of``. Checks are
    reduced to one row per name before the join.
    """
    lo = as_of - dt.timedelta(days=days)
    upto = checks.where(
        F.col("available").isNotNull() & (F.col("checked_at") <= F.lit(as_of).cast("timestamp_ntz"))
    )
    last = upto.groupBy("name").agg(F.max("checked_at").alias("last_checked_at"))
    rows = domains.where(F.col("name").isNotNull()).select("id", "name")
    joined = rows.join(last, "name", "left")
    recent = F.col("last_checked_at") >= F.lit(lo).cast("timestamp_ntz")
    return joined.where(~F.coalesce(recent, F.lit(False))).select("id", "name", "last_checked_at")


def checks_daily(checks: DataFrame) -> DataFrame:
    """Per calendar day and checker: checks, failures, results and distinct names."""
    c = dedup_seq(checks)
    return c.groupBy(F.to_date("checked_at").alias("day"), "checker").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("available").isNull(), 1)).alias("failed"),
        F.count(F.when(F.col("available"), 1)).alias("available_true"),
        F.count(F.when(~F.col("available"), 1)).alias("available_false"),
        F.countDistinct("name").alias("names"),
    )


def check_counts(checks: DataFrame) -> DataFrame:
    """Checks per exact name, copies counted once."""
    return dedup_seq(checks).groupBy("name").agg(F.count(F.lit(1)).alias("checks"))


def top_checked_names(checks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most checked names; ties by name in binary order."""
    counts = check_counts(checks)
    top = counts.orderBy(F.col("checks").desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("checks").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "name", "checks")


def late_checks(checks: DataFrame) -> DataFrame:
    """Checks timed before the latest check that had already arrived (lower seq).

    The watermark is a prefix maximum over ``seq`` computed range by range, so
    no single task sees the whole table.
    """
    c = dedup_seq(checks).select("seq", "name", "checked_at")
    wm = running_max_before(c, "seq", "checked_at", "watermark")
    late = wm.where(F.col("checked_at") < F.col("watermark"))
    lag_us = F.unix_micros(F.col("watermark").cast("timestamp")) - F.unix_micros(
        F.col("checked_at").cast("timestamp")
    )
    return late.select("seq", "name", "checked_at", lag_us.alias("lag_us"))


def check_failures(checks: DataFrame) -> DataFrame:
    """Failed checks grouped by checker and error text (NULL text is a group)."""
    c = dedup_seq(checks.where(F.col("available").isNull()))
    return c.groupBy("checker", "detail").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("name").alias("names"),
        F.min("checked_at").alias("first_at"),
        F.max("checked_at").alias("last_at"),
    )


def heavy_names(checks: DataFrame, share: float = 0.01) -> DataFrame:
    """Names holding at least ``share`` of all checks, with their check counts.

    Counts come from a partially aggregated group-by, so they are exact; the
    total is one number brought to the driver, and only the names passing the
    threshold leave the aggregation.
    """
    counts = check_counts(checks)
    total = counts.agg(F.sum("checks").alias("t")).first().t or 0
    return counts.where(F.col("checks") >= F.lit(total) * F.lit(share)).select(
        "name", F.col("checks").cast("double").alias("approx_checks")
    )


def duplicate_rows(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Sequence values held by several rows, per table, and whether the copies agree.

    Copies agree when the least and the greatest whole row per value are equal
    (NULL equals NULL, NaN equals NaN in Spark's ordering); both are partial
    aggregates.
    """
    parts = []
    for table, (df, seq) in tables.items():
        row = F.struct(*[F.col(c) for c in df.columns])
        g = df.groupBy(F.col(seq).alias("seq")).agg(
            F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
        )
        parts.append(
            g.where("copies > 1").select(
                F.lit(table).alias("table_name"),
                F.col("seq").cast("long").alias("seq"),
                "copies",
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checker_agreement(checks: DataFrame) -> DataFrame:
    """How often two checkers disagree about one name within one clock hour.

    Each checker's verdict for a (name, hour) is its latest successful check
    in that hour. Verdicts of one (name, hour) are paired inside that group,
    which holds at most one verdict per checker, so the pairing never grows
    past the number of checker pairs and needs no self-join.
    """
    ok = _successful_with_checker(checks).withColumn("hour", F.date_trunc("hour", "checked_at"))
    verdict = ok.groupBy("name", "hour", "checker").agg(
        F.max(F.struct("checked_at", "seq", "available")).getField("available").alias("v")
    )
    per_hour = verdict.groupBy("name", "hour").agg(
        F.sort_array(F.collect_list(F.struct("checker", "v"))).alias("vs")
    )
    pairs = per_hour.select(
        F.explode(
            F.flatten(
                F.transform(
                    "vs",
                    lambda x, i: F.transform(
                        F.filter("vs", lambda y, j: j > i),
                        lambda y: F.struct(
                            x["checker"].alias("checker_a"), y["checker"].alias("checker_b"),
                            (x["v"] != y["v"]).alias("differ"),
                        ),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    return pairs.groupBy("checker_a", "checker_b").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("differ"), 1)).alias("disagreements"),
    ).withColumn("disagreement_rate", F.col("disagreements") / F.col("pairs"))


def _successful_with_checker(checks: DataFrame) -> DataFrame:
    ok = checks.where(F.col("available").isNotNull()).select("seq", "name", "checked_at", "checker", "available")
    return dedup_seq(ok)

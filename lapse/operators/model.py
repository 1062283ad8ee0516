"""How likely a check of each snapshot name is to find it available.

The estimate is each name's share of available results among its successful
checks before a cut-off, shrunk toward the overall share (a Beta prior whose
mean is learned from the same checks): names with few checks lean on the
overall rate, names with many on their own. Counting is one partially
aggregated group-by, so a hot name costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.checks import dedup_seq

CUTOFF = dt.datetime(2026, 6, 1)


def availability_model(
    checks: DataFrame, domains: DataFrame, cutoff: dt.datetime = CUTOFF, strength: float = 2.0
) -> DataFrame:
    """Per snapshot row with a name: ``p_available`` in [0, 1] from checks before ``cutoff``."""
    train = dedup_seq(
        checks.where(F.col("available").isNotNull() & (F.col("checked_at") < F.lit(cutoff).cast("timestamp_ntz")))
    )
    per_name = train.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("available").cast("long")).alias("a")
    )
    m = per_name.agg((F.sum("a") / F.sum("n")).alias("m")).first().m
    prior = F.lit(0.5 if m is None else float(m))
    d = domains.where(F.col("name").isNotNull()).select("id", "name")
    j = d.join(per_name, "name", "left")
    k = F.lit(strength)
    p = (F.coalesce("a", F.lit(0)) + k * prior) / (F.coalesce("n", F.lit(0)) + k)
    return j.select("id", "name", p.cast("double").alias("p_available"))


def roc_auc(scored: DataFrame, label: str = "y", score: str = "p") -> float:
    """Area under the ROC curve by ranks (ties share their mean rank)."""
    from pyspark.sql import Window

    w = Window.orderBy(score)
    ranked = scored.groupBy(score).agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col(label).cast("long")).alias("pos")
    ).withColumn("end", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    r = ranked.select(((F.col("end") - F.col("c") + 1 + F.col("end")) / 2 * F.col("pos")).alias("rs"), "pos", "c")
    t = r.agg(F.sum("rs").alias("rs"), F.sum("pos").alias("p"), F.sum("c").alias("n")).first()
    neg = t.n - t.p
    if not t.p or not neg:
        return float("nan")
    return float((t.rs - t.p * (t.p + 1) / 2) / (t.p * neg))

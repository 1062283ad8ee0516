"""How often each checker errs, judged from names that several checkers looked at on one day.

Which verdict was right is not known, so error rates and the names' true states
are estimated in turn until they agree. A case's chance of being free follows
from who said what about it. So cases are counted by their combination of
verdicts first, and the estimate runs over those few combinations. Their number
depends on how many checkers there are, not on how much they checked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.plans.outcome import Outcome

#: The estimate ends when no rate moves by more than this.
SETTLED = 1e-9


def cases(checks: DataFrame) -> DataFrame:
    """``name, date, verdicts``: per name and date with two checkers or more, each one's last successful verdict, by checker."""
    last = checks.where(F.col("available").isNotNull()).groupBy("name", F.to_date("checked_at").alias("date"), "checker").agg(F.max(F.struct("checked_at", "seq", "available")).alias("last"))
    verdicts = F.sort_array(F.collect_list(F.struct("checker", F.col("last.available").alias("free"))))
    return last.groupBy("name", "date").agg(verdicts.alias("verdicts")).where(F.size("verdicts") > 1)


def estimate(free: np.ndarray, taken: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(chance of being free by combination, false_free by checker, false_taken by checker).

    ``free`` and ``taken`` say which checkers (columns) called the cases of
    each combination (rows) so; ``count`` is their number.
    """
    p = free.sum(1) / (free | taken).sum(1)
    rates = None
    while True:
        is_free, is_taken = count * p, count * (1 - p)
        seen = free | taken
        false_free = (1 + is_taken @ free) / (2 + is_taken @ seen)
        false_taken = (1 + is_free @ taken) / (2 + is_free @ seen)
        prior = (1 + is_free.sum()) / (2 + count.sum())
        # Logarithms, so that the chances of many checkers together don't vanish.
        if_free = np.log(prior) + free @ np.log(1 - false_taken) + taken @ np.log(false_taken)
        if_taken = np.log(1 - prior) + free @ np.log(false_free) + taken @ np.log(1 - false_free)
        p = 1 / (1 + np.exp(np.clip(if_taken - if_free, -700, 700)))
        before, rates = rates, np.concatenate([false_free, false_taken, [prior]])
        if before is not None and np.abs(rates - before).max() <= SETTLED:
            return p, false_free, false_taken


def checker_reliability(found: DataFrame) -> Outcome:
    """``checker, cases, false_free, false_taken`` from :func:`cases`, with the side table ``cases``: each one's chance of being free.

    ``false_free`` is how often a checker calls a taken name free,
    ``false_taken`` the reverse.
    """
    spark = found.sparkSession
    combined = found.groupBy("verdicts").agg(F.count(F.lit(1)).alias("n")).collect()
    checkers = sorted({v["checker"] for r in combined for v in r["verdicts"]})
    place = {c: k for k, c in enumerate(checkers)}
    said = np.zeros((2, len(combined), len(checkers)), bool)
    for k, r in enumerate(combined):
        for v in r["verdicts"]:
            said[int(v["free"]), k, place[v["checker"]]] = True
    count = np.array([r["n"] for r in combined], float)
    rates, chances = [], []
    if combined:
        p, false_free, false_taken = estimate(said[1], said[0], count)
        own = count @ (said[0] | said[1])
        rates = [(c, int(own[k]), float(false_free[k]), float(false_taken[k])) for c, k in place.items()]
        chances = [(r["verdicts"], float(x)) for r, x in zip(combined, p, strict=True)]
    chances = spark.createDataFrame(chances, f"verdicts {found.schema['verdicts'].dataType.simpleString()}, p_free double")
    result = spark.createDataFrame(rates, "checker string, cases long, false_free double, false_taken double")
    return Outcome(result, {"cases": found.join(chances, "verdicts").select("name", "date", "p_free")})

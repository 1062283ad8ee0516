"""How long dropped names stay free before someone registers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.names import name_suffix


def drop_lengths(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Per name and drop that was checked: ``name, dropped_on, day, taken``.

    A check belongs to its name's latest drop on or before its date. ``day`` is
    the number of days until the first check that found the name taken, or else
    until the last check. Only dates matter, so both inputs are reduced to one
    row per name and date before they meet; that bounds a name's rows by the
    number of days, however often it was checked.
    """
    drops = rows.where(F.col("name").isNotNull() & F.col("dropped_at").isNotNull()).select("name", F.to_date("dropped_at").alias("date")).distinct()
    days = checks.where(F.col("name").isNotNull() & F.col("available").isNotNull()).groupBy("name", F.to_date("checked_at").alias("date")).agg(F.bool_or(~F.col("available")).alias("taken"))
    both = drops.withColumns({"dropped_on": F.col("date"), "taken": F.lit(None).cast("boolean")}).unionByName(days.withColumn("dropped_on", F.lit(None).cast("date")))
    upto = Window.partitionBy("name").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)  # a drop of the same date counts
    owned = both.withColumn("dropped_on", F.max("dropped_on").over(upto)).where("taken is not null and dropped_on is not null")
    ends = owned.groupBy("name", "dropped_on").agg(F.min(F.when(F.col("taken"), F.col("date"))).alias("taken_on"), F.max("date").alias("last_on"))
    return ends.select("name", "dropped_on", F.datediff(F.coalesce("taken_on", "last_on"), "dropped_on").alias("day"), F.col("taken_on").isNotNull().alias("taken"))


def drop_survival(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Per suffix and day after the drop: names at risk, names taken, and the share still free afterwards.

    The share is the product-limit estimate: names that were last seen free
    count as long as they were watched. Days on which none was taken are left
    out.
    """
    lengths = drop_lengths(rows, checks).groupBy(name_suffix("name").alias("suffix"), "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("taken").alias("taken"))
    longer = Window.partitionBy("suffix").orderBy(F.col("day").desc())
    at_risk = lengths.withColumn("at_risk", F.sum("ended").over(longer)).where("taken > 0")
    upto = Window.partitionBy("suffix").orderBy("day")
    return at_risk.select("suffix", "day", "at_risk", "taken", F.product(1 - F.col("taken") / F.col("at_risk")).over(upto).alias("survival"))

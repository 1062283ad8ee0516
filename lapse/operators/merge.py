"""Keyed writes on the snapshot: upsert, keyed update, availability refresh, trim.

Each takes the current snapshot and returns the next one; nothing is changed in
place. The key is the exact, case-sensitive name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.names import domain_id
from lapse.functions.spelling import plain_name
from lapse.schema import DOMAIN_COLUMNS, conform_domains


def latest_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``key``, keeping ``cols``.

    A ``max`` over a struct is a plain aggregate with map-side partial
    aggregation: a key holding a third of all rows is reduced before the shuffle.
    Copies of one row collapse, since they give equal structs.
    """
    payload = [c for c in cols if c != key and c not in order]
    best = F.max(F.struct(*order, *payload)).alias("_w")
    agg = df.groupBy(key).agg(best)
    return agg.select(key, *[F.col(f"_w.{c}").alias(c) for c in order + payload])


def upsert_domains(target: DataFrame, batch: DataFrame, keyed: bool = False) -> DataFrame:
    """Insert batch rows, or replace the whole target row with the same name.

    ``batch`` must already hold one row per name (see :func:`latest_per_key`);
    replaced rows lose their earlier ``valid``, ``censored`` and rank. Of target
    rows with one name, the one with the greatest id counts, and those without a
    name are dropped, so ``target`` needs no preparation. One aggregate decides
    all of this, and both sides are shuffled once.

    ``keyed`` says that ``target`` is a snapshot already, with one row per name.
    It is then joined with the batch, and not shuffled at all if it is stored
    in buckets by name.
    """
    rest = [c for c in DOMAIN_COLUMNS if c not in ("id", "name")]
    if keyed:
        new = conform_domains(batch).select("name", F.struct("id", *rest).alias("_new"))
        both = target.join(new, "name", "full_outer")
        return conform_domains(both.select("name", *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in ("id", *rest)]))
    old = conform_domains(target.where(F.col("name").isNotNull())).withColumn("_new", F.lit(False))
    rows = old.unionByName(conform_domains(batch).withColumn("_new", F.lit(True)))
    best = rows.groupBy("name").agg(F.max(F.struct("_new", "id", *rest)).alias("r"))
    return conform_domains(best.select("r.id", "name", *[f"r.{c}" for c in rest]))


def update_domains(target: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of existing rows from ``changes``; never insert.

    ``changes`` holds one row per name. A NULL in a change sets the column to
    NULL: a match marker, not ``coalesce``, decides which value wins.
    """
    ch = changes.select(
        "name", *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit")
    )
    joined = target.join(ch, "name", "left")
    out = []
    for c in DOMAIN_COLUMNS:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return conform_domains(joined.select(*out))


def unmatched_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes whose name matches no target row (reported, not applied)."""
    return changes.join(target.select("name"), "name", "left_anti")


def latest_checks_by_name(checks: DataFrame) -> DataFrame:
    """Each name's latest successful check: greatest ``checked_at``, then ``seq``.

    Failed checks (``available`` NULL) are ignored. Copies of a check give the
    same struct, so they need no separate de-duplication.
    """
    ok = checks.where(F.col("available").isNotNull())
    return latest_per_key(ok, "name", ["checked_at", "seq"], ["available"])


def refresh_availability(target: DataFrame, checks: DataFrame) -> DataFrame:
    """Set ``valid`` from each name's latest successful check; others keep theirs."""
    latest = latest_checks_by_name(checks).select("name", F.col("available").alias("valid"))
    return update_domains(target, latest, ["valid"])


def trim_domains(target: DataFrame) -> DataFrame:
    """Remove names known to be taken (``valid`` false); keep true and unchecked."""
    return target.where(~F.col("valid").eqNullSafe(F.lit(False)))


def merge_spellings(domains: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per domain, however its name is spelled, with ``valid`` from its latest successful check under any spelling.

    Other columns, and ``valid`` without such a check, take the value that the
    domain's row with the greatest id has, of the rows where it is not NULL.
    Names without a row in ``domains`` are not added. Checks are reduced to one
    row per exact name before they are respelled.
    """
    rows = domains.where(F.col("name").isNotNull()).withColumn("plain", plain_name())
    columns = [c for c in DOMAIN_COLUMNS if c not in ("id", "name")]
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("id", c))).getField(c).alias(c) for c in columns]
    merged = rows.groupBy("plain").agg(*latest).withColumnRenamed("plain", "name").withColumn("id", domain_id())
    checked = latest_checks_by_name(checks).withColumn("plain", plain_name())
    checked = latest_per_key(checked, "plain", ["checked_at", "seq"], ["available"]).select(F.col("plain").alias("name"), F.col("available").alias("valid"))
    return update_domains(merged, checked, ["valid"])

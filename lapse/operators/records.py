"""Domain records: building them, keying them and auditing the snapshot's keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse import store
from lapse.functions.names import domain_id, has_space, name_suffix
from lapse.schema import DOMAIN_COLUMNS, LANGUAGES, TLDS, conform_domains


def snapshot(domains: DataFrame) -> DataFrame:
    """The keyed view of a domain table: one row per non-NULL name.

    A name held by several rows keeps its row with the greatest id. This is
    an aggregate with map-side partial aggregation, so one hot name cannot pile
    up in a single task.
    """
    rest = [c for c in DOMAIN_COLUMNS if c not in ("id", "name")]
    best = F.max(F.struct("id", *rest)).alias("r")
    out = domains.where(F.col("name").isNotNull()).groupBy("name").agg(best)
    return conform_domains(out.select("r.id", "name", *[f"r.{c}" for c in rest]))


def make_domains(
    names: DataFrame, available=True, page_rank=None, name_col: str = "name"
) -> DataFrame:
    """Records for scraped names: hashed id, given availability and rank, no checks yet.

    ``available`` and ``page_rank`` may be literals or column names of ``names``.
    ``valid`` and ``censored`` start NULL.
    """

    def val(v):
        return F.col(v) if isinstance(v, str) else F.lit(v)

    return names.select(
        domain_id(name_col).alias("id"),
        F.col(name_col).alias("name"),
        val(available).cast("boolean").alias("available"),
        F.lit(None).cast("boolean").alias("valid"),
        val(page_rank).cast("decimal(18,3)").alias("page_rank"),
        F.lit(None).cast("boolean").alias("censored"),
    ).transform(conform_domains)


def check_names(df: DataFrame, name_col: str = "name") -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted names and rejected ones (with a ``reason``).

    A name holding U+0020 is rejected as 'space' and a NULL name as 'null'.
    Tabs, upper case and the empty string pass.
    """
    n = F.col(name_col)
    reason = F.when(n.isNull(), F.lit("null")).when(has_space(n), F.lit("space"))
    tagged = df.withColumn("reason", reason)
    ok = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return ok, bad


def require_clean_names(df: DataFrame, name_col: str = "name") -> None:
    """Strict mode: when some name holds a space or is NULL, write all such names and raise."""
    _, bad = check_names(df.select(name_col), name_col)
    path = store.new_path(df.sparkSession, "rejected-names")
    if not store.write_version(bad, path).isEmpty():
        raise ValueError(f"names rejected; all are listed in {path}")


def check_enums(domains: DataFrame, allowed: list[str] = TLDS) -> DataFrame:
    """Rows whose suffix (last '.' on, exact case) is outside ``allowed``."""
    suffix = name_suffix("name")
    return domains.where(F.col("name").isNotNull()).select(
        "id", "name", suffix.alias("suffix")
    ).where(~F.coalesce(F.col("suffix").isin(*allowed), F.lit(False)))


def check_languages(df: DataFrame, col: str, allowed: list[str] = LANGUAGES) -> DataFrame:
    """Rows whose ``col`` is set but outside the allowed language codes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))


def check_unique(domains: DataFrame) -> DataFrame:
    """Key audit: names and ids held by several rows, and rows without a name.

    Columns ``kind`` ('name', 'id', 'name_null'), ``value`` and ``rows``.
    """
    by_name = (
        domains.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select(F.lit("name").alias("kind"), F.col("name").alias("value"), "rows")
    )
    by_id = (
        domains.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select(F.lit("id").alias("kind"), F.col("id").cast("string").alias("value"), "rows")
    )
    nulls = (
        domains.where(F.col("name").isNull())
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 0")
        .select(F.lit("name_null").alias("kind"), F.lit(None).cast("string").alias("value"), "rows")
    )
    return by_name.unionByName(by_id).unionByName(nulls)

"""Profiles and audits of the domain snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.names import name_stem, name_suffix
from lapse.operators.records import snapshot
from lapse.operators.screen import list_valid_domains


def suffix_counts(domains: DataFrame) -> DataFrame:
    """Rows, checks, screening and mean rank per exact suffix (NULL without a dot)."""
    d = domains.where(F.col("name").isNotNull())
    return d.groupBy(name_suffix("name").alias("suffix")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_true"),
        F.count(F.when(F.col("valid").isNull(), 1)).alias("valid_null"),
        F.count(F.when(F.col("censored"), 1)).alias("censored_true"),
        F.count(F.when(F.col("censored").isNull(), 1)).alias("censored_null"),
        F.count(F.when(F.col("page_rank") > 0, 1)).alias("ranked"),
        F.avg(F.col("page_rank").cast("double")).alias("mean_rank"),
    )


def rank_histogram(domains: DataFrame) -> DataFrame:
    """Rows per unit-wide rank bucket (floor of the rank; NULL ranks form bucket NULL)."""
    return domains.groupBy(F.floor("page_rank").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("available"), 1)).alias("available_rows"),
    )


def top_shortlist(domains: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` shortlisted names with the highest rank; ties by name in binary order.

    A name that several rows hold is ranked by the row with the greatest id.
    """
    s = snapshot(domains.join(list_valid_domains(domains), "name", "left_semi")).select("name", "page_rank")
    top = s.orderBy(F.col("page_rank").desc_nulls_last(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("page_rank").desc_nulls_last(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "name", "page_rank")


def case_collisions(domains: DataFrame) -> DataFrame:
    """Lower-cased forms held by two or more distinct exact names."""
    n = domains.where(F.col("name").isNotNull()).select("name").distinct()
    return n.groupBy(F.lower("name").alias("folded")).agg(
        F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("name")).alias("names")
    ).where("variants >= 2")


def unicode_names(domains: DataFrame) -> DataFrame:
    """One row per name and kind: 'non_ascii', 'punycode' or 'control'."""
    n = F.col("name")
    kinds = F.array(
        F.when(n.rlike("[^\\x00-\\x7F]"), F.lit("non_ascii")),
        F.when(F.lower(n).startswith("xn--") | F.lower(n).contains(".xn--"), F.lit("punycode")),
        F.when(n.rlike("[\\x00-\\x1F\\x7F]"), F.lit("control")),
    )
    d = domains.where(n.isNotNull())
    return d.select("id", "name", F.explode(kinds).alias("kind")).where(F.col("kind").isNotNull())


def stem_families(domains: DataFrame) -> DataFrame:
    """Stems held by two or more distinct names, with their suffixes."""
    n = domains.where(F.col("name").contains(".")).select("name").distinct()
    return n.groupBy(name_stem("name").alias("stem")).agg(
        F.count(F.lit(1)).alias("names"),
        F.sort_array(F.collect_set(name_suffix("name"))).alias("suffixes"),
    ).where("names >= 2")

"""Clusters of names that chain together by one-character typos under one suffix.

Candidate pairs come from deletion keys rather than comparing names pairwise:
two stems of equal length differ in exactly one place i iff deleting place i
from both gives the same string, and a stem one longer than another contains
it after one deletion. Every group sharing a key is a clique, so linking each
member to the group's least name keeps the edge count linear in the total
stem length. The clusters are the connected components of these links.

A name has as many keys as letters, which Spark's size estimates leave out. The
joins therefore ask for a sort-merge join: by its own estimate Spark would
gather the keys of all names in the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.names import name_stem, name_suffix
from lapse.operators.components import components


def _deletions(names: DataFrame) -> DataFrame:
    """(name, suffix, key, pos): the stem with the code point at ``pos`` removed."""
    idx = F.sequence(F.lit(0), F.length("stem") - 1)
    return (
        names.where(F.length("stem") > 0)
        .select("name", "suffix", "stem", F.explode(idx).alias("pos"))
        .select(
            "name",
            "suffix",
            F.concat(F.left("stem", F.col("pos")), F.expr("substring(stem, pos + 2)")).alias("key"),
            "pos",
        )
    )


def typo_edges(domains: DataFrame) -> DataFrame:
    """Undirected links (a, b), a < b, between names at stem edit distance 1."""
    names = (
        domains.where(F.col("name").contains("."))
        .select("name")
        .distinct()
        .select("name", name_suffix("name").alias("suffix"), name_stem("name").alias("stem"))
    )
    dels = _deletions(names)
    # Replacements: same key at the same place; star each group on its least name.
    heads = dels.groupBy("suffix", "key", "pos").agg(F.min("name").alias("head"))
    subs = dels.join(heads.hint("merge"), ["suffix", "key", "pos"]).where(F.col("name") != F.col("head")).select(
        F.col("head").alias("a"), F.col("name").alias("b")
    )
    # Insertions and deletions: the longer stem minus one place equals the shorter stem.
    shorter = names.select("suffix", F.col("stem").alias("key"), F.col("name").alias("short"))
    indels = dels.select("suffix", "key", "name").distinct().join(shorter.hint("merge"), ["suffix", "key"]).select(
        F.col("short").alias("a"), F.col("name").alias("b")
    )
    e = subs.unionByName(indels)
    return e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def typo_clusters(domains: DataFrame) -> DataFrame:
    """One row per clustered name: its cluster (least name) and the cluster's size."""
    labels = components(typo_edges(domains))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("name"), F.col("label").alias("cluster"), "size"
    )

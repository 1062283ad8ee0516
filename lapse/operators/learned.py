"""Names from pages whose layout is not known, by learning from known names where names stand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse import store
from lapse.functions.places import read_places
from lapse.operators.listing import latest_captures, parse_partitions


def score_places(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``place, texts, known, score`` for every place of the pages at which a known name stands.

    A good place has many of the known names and little else, so the score is
    their number times their share of the place's texts.
    """
    known = names.where(F.col("name").isNotNull()).select(F.col("name").alias("text"), F.lit(1).alias("known")).distinct()
    counts = texts.join(known, "text", "left").select(F.explode("places").alias("place"), "known").groupBy("place").agg(F.count(F.lit(1)).alias("texts"), F.count("known").alias("known"))
    return counts.where("known > 0").withColumn("score", F.col("known") ** 2 / F.col("texts"))


def learned_extraction(pages: DataFrame, names: DataFrame) -> DataFrame:
    """``crawl_id, page_no, name``: the distinct texts of each page at the place where known names stand.

    Nothing about the pages' ids and classes is given; ``names`` has some of the
    names on them. Of several captures of a page the latest counts. Without a
    known name on any page nothing is found.
    """
    latest = latest_captures(pages, parse_partitions(pages.sparkSession))
    texts = store.write_snapshot(read_places(latest), "page-texts")
    best = score_places(texts, names).orderBy(F.col("score").desc(), "texts", "place").first()
    at_best = F.array_contains("places", best["place"]) if best else F.lit(False)
    return texts.where(at_best).select("crawl_id", "page_no", F.col("text").alias("name")).distinct()

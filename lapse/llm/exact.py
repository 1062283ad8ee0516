"""Exact de-duplication against a persistent index of text digests.

Texts are equal when they are the same after every run of ASCII white space
is replaced by one space. The index is a table with one row per distinct
digest, bucketed and sorted by digest. A new batch is reduced to one row per
digest, anti-joined with the index bucket by bucket, and what is new is
appended, so later batches are compared with all earlier ones without reading
any earlier text. The index remembers which document stays for a digest, so a
batch that runs again, as after a failure, gets the same result as before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.store import new_path

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with its white space normalised; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def create_index(spark: SparkSession, id_type: str = "bigint", buckets: int = BUCKETS) -> str:
    """Create an empty digest index under the session's shared folder and return its table name."""
    return attach_index(spark, new_path(spark, "text-digests"), id_type, buckets)


def attach_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = BUCKETS) -> str:
    """Make the digest index in the folder ``path`` known to this session and return its table name.

    ``id_type`` and ``buckets`` are those it was created with.
    """
    name = f"text_digests_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE {name} (digest STRING, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row of a new batch; adds the batch to ``index``.

    ``keep_id`` is the id of the row that stays: the one already in the index,
    else the smallest id among the batch's equal texts. ``group_size`` counts
    the batch's rows with that text. Rows with a null text are equal to empty
    ones. Rows that repeat both text and smallest id are all kept. A row with a
    null id is kept only if its text is new and no row of its group has an id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")).checkpoint()
    groups = rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    known = groups.join(spark.table(index), "digest").select("digest", "keep_id", F.lit(True).alias("old")).checkpoint()
    fresh = groups.join(spark.table(index), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
    fresh.write.insertInto(index)
    kept = groups.join(known, "digest", "left").select(
        "digest", "group_size", "old", F.when(F.col("old"), F.col("keep_id")).otherwise(F.col("first_id")).alias("keep_id")
    )
    return rows.join(kept, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("old").isNull() | F.col("id").isNotNull())).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )

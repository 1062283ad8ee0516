"""Clean a table of documents and pack it into training sequences, stage by stage.

Each stage reads all documents that the one before it kept. ``run`` writes
every stage's result under the session's shared folder before the next begins,
so a lost executor costs a stage's tasks, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import contamination, exact, language, packing, simhash
from lapse.llm.jobs import is_contaminated
from lapse.store import write_snapshot


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, for operators that return what they are given as id.

    A verdict on a document then comes with it, and nothing has to be joined.
    """
    return docs.select(F.struct("*").alias("document"), "text")


def _numbered(docs: DataFrame) -> DataFrame:
    """The stored documents with a number for each row, which tells rows apart that share a doc_id."""
    return docs.withColumn("stored_row", F.monotonically_increasing_id())


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter."""
    model = language.train(docs)
    if not model:  # no document names its language, so none can be told apart
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_whole(docs), model, "document")
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts: that with the smallest doc_id, the first of them if rows repeat."""
    rows = _numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "stored_row").alias("place")
    ranked = rows.select(order, "text")
    found = exact.deduplicate(ranked, exact.create_index(spark, ranked.schema["place"].dataType.simpleString()), "place")
    return rows.join(found.where("kept").select("place.stored_row"), "stored_row", "left_semi").drop("stored_row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first stored document of each group of near-duplicates."""
    rows = _numbered(docs)
    found = simhash.near_duplicates(rows, id_col="stored_row")
    return rows.join(found.where("stored_row = component"), "stored_row", "left_semi").drop("stored_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages."""
    found = contamination.find_passages(_whole(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="document")
    return found.where(~is_contaminated()).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language identification", drop_unreadable),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, sf_dir), "corpus", name.replace(" ", "-"))
    return docs

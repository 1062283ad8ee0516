"""Ready-to-run corpus jobs: (spark, data_dir) -> DataFrame over ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import bpe, contamination, exact, language, ngrams, packing, personal, quality, repeats, simhash, suffixes, vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _part(parts: int) -> Column:
    """Fixed random share of the documents, from their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _joined_hash(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 1,024 to 8,192 bytes that hold every document whole: which pieces go where."""
    return packing.pack_sequences(_table(spark, data_dir, "documents"))


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each text under an n-gram model, beside an add-one word baseline.

    Both learn from six sevenths of the documents; ``held_out`` marks the rest.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_part(7) == 2, F.lit(False))
    model = ngrams.train(docs.where(~held_out))
    return ngrams.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in every text, and identifiers learned from their contexts."""
    found = personal.find_personal_data(_table(spark, data_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, k)) for k in personal.KINDS]
    return found.select("doc_id", *(n.cast("long").alias(f"n_{k}") for k, n in zip(personal.KINDS, counts, strict=True)), _joined_hash(listed("base")).alias("base_sha256"), F.array_join(listed("spans"), ",").alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates, named by the smallest doc_id."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each text, learned from three quarters of the documents; ``held_out`` marks the rest."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in passages of the benchmark, and in which items."""
    found = contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _joined_hash(F.col("items")).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, from a digest index built for this run."""
    return exact.deduplicate(_table(spark, data_dir, "documents"), exact.create_index(spark))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a text is of good quality, learned from two thirds of the labelled documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.coalesce(_part(3) == 1, F.lit(False))
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = quality.score(docs, quality.train(docs, known))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another."""
    return suffixes.shared_passages(_table(spark, data_dir, "documents")).withColumnRenamed("partner", "partner_id")


def encode_texts(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of each text's byte-level BPE tokens, and the digest of what they decode to.

    ``ranks_path`` names a .tiktoken file; by default, the one for many
    languages in the folder that TOKENIZER_DIR names.
    """
    tokens = bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), tokens), tokens)
    return found.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), _joined_hash(F.col("tokens")).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as a code of 16 codebook entries, with its error and that of all rows with its label."""
    coded, books = vectors.encode_vectors(_table(spark, data_dir, "embeddings"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return vectors.label_errors(coded).select("vec_id", code.alias("code"), "error", "label_error", F.lit(vectors.books_digest(books)).alias("codebooks_sha256"))

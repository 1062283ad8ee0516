"""Language-model scores from n-gram counts kept in a log-frequency Bloom filter.

Counts of single words and of word pairs are rounded to powers of two, and an
n-gram is entered in the filter once for each power up to its own. Its count
is read back by asking for the first power, the second and so on until the
filter says no. A word's probability is the pair's share of its first word's
count, smoothed with the word's own share:

    p(w | v) = (c(v w) + k(v) * p(w)) / (c(v) + k(v)),  k(v) = 2 c(v) ** 0.75

The more different words follow v, the less the pairs say. Their number grows
like a power of v's count (Heaps' law), which k(v) stands for. A pair counts with
the least number that rounds to its power, its first word with the greatest, so
that the chances of all words that can follow never add up to more than one.

All words that were never seen share the probability that a training word was
seen only once. The filter grows with the number of different n-grams, so its
counts are as exact for a large corpus as for a small one. It is broadcast in
parts of bounded size.

Beside the model, each text gets a baseline from exact word counts with
add-one smoothing. Counts of words that make up at least one in COMMON of all
tokens are broadcast (there can't be more than COMMON such words); all other
words are joined with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm import filters
from lapse.llm.words import BLOCK_BYTES, blocks, text_bytes, windows, word_hashes
from lapse.store import write_snapshot

COMMON = 2_000_000
#: Tokens counted together in a task before they are sent.
GATHER = 3_000_000


@dataclass
class Model:
    vocabulary: DataFrame  # (word, n): every training word's hash and exact count
    common: Broadcast  # (hashes, counts) of common words
    parts: list[Broadcast]  # the filter
    tokens: int
    words: int
    once: int
    mass: float  # sum of all words' rounded counts


def _tokens(text: bytes) -> list[bytes]:
    """Lower-cased words and one end of text, which no word can equal."""
    return [*text.lower().split(), b"\n"]


_END = word_hashes([b""], _tokens)[0]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the first follows an end of text."""
    tokens = np.concatenate([_END, tokens])
    return windows(tokens, np.zeros(len(tokens), np.int8), 2)[0]


def _level(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(counts)).astype(np.int64) + 1


def following(pair: np.ndarray, before: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Chance of words after others, from the levels of the pair and of the word before, and the words' own chances."""
    seen = 2**before - 1
    smooth = np.maximum(2 * seen**0.75, 1.0)
    return (np.minimum(np.where(pair > 0, 2 ** (pair - 1), 0.0), seen) + smooth * single) / (seen + smooth)


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all words and word pairs of all rows; null texts are empty."""
    texts = docs.select(F.col(text_col).alias("text"))
    spark = docs.sparkSession

    def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for b in blocks(batches):
            held.append(word_hashes(text_bytes(b["text"]), _tokens)[0])
            size += len(held[-1])
            if size >= GATHER:
                yield np.concatenate(held)
                held, size = [], 0
        if held:
            yield np.concatenate(held)

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in gathered(batches):
            word, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in gathered(batches):
            yield filters.counted_keys(filters.keys_of(np.concatenate([tokens, _pairs(tokens)])))

    counted = texts.mapInArrow(words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = write_snapshot(counted, "vocabulary")
    rounded = F.pow(F.lit(2.0), F.floor(F.log2("n"))) * 1.5 - 0.5
    tokens, kinds, once, mass = vocabulary.agg(F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1), F.sum(rounded)).first()
    common = vocabulary.where(F.col("n") * COMMON >= (tokens or 0)).orderBy("word").toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    parts = filters.build_parts(texts.mapInArrow(grams, filters.SENT), _level)
    share = spark.sparkContext.broadcast
    return Model(
        vocabulary, share((hashes[order], common["n"].to_numpy(np.int64)[order])), parts, tokens or 0, kinds, once, mass or 0.0
    )


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every row; scores are log10 probabilities of the whole text.

    A null or empty text has one token, its end. Repeated rows are scored each.
    """
    common, parts = model.common, model.parts
    total, unseen = model.tokens, (model.once + 1) / (model.tokens + 2)
    mass = max(model.mass, 1.0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, hot_n = common.value
        # Parts are loaded for every block; larger blocks need that less often.
        for b in blocks(batches, size=BLOCK_BYTES * min(len(parts), 4)):
            tokens, owner = word_hashes(text_bytes(b["text"]), _tokens)
            kind, back = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(hot, kind), max(len(hot) - 1, 0))
            is_hot = hot[at] == kind if len(hot) else np.zeros(len(kind), bool)
            exact = np.where(is_hot, hot_n[at], 0) if len(hot) else np.zeros(len(kind))
            level = filters.highest_levels(parts, filters.keys_of(np.concatenate([kind, _END, _pairs(tokens)]))).astype(np.float64)
            own, start, pair = np.split(level, [len(kind), len(kind) + 1])
            # A word's own count is the mean of those that round to its power.
            single = np.where(own > 0, (1 - unseen) * (1.5 * 2 ** (own - 1) - 0.5) / mass, unseen) if total else np.ones(len(kind))
            # What a common word's followers can share is known exactly; a greater number would leave chances unused.
            first = np.where(is_hot, np.log2(exact + 1), own)
            if len(hot) and (end := np.searchsorted(hot, _END)) < len(hot) and hot[end] == _END:
                start = np.log2(hot_n[end] + 1)
            p = np.log10(following(pair, np.concatenate([start, first[back][:-1]]), single[back]))
            rare = ~is_hot[back]
            per = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=b.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [
                    b["id"],
                    pa.array(np.bincount(owner, minlength=b.num_rows)),
                    pa.array(np.bincount(owner, is_hot[back], b.num_rows).astype(np.int64)),
                    pa.array(np.bincount(owner, np.log10(exact + 1)[back], b.num_rows)),
                    pa.array(np.bincount(owner, p, b.num_rows)),
                    pa.ListArray.from_arrays(pa.array(per, pa.int32()), pa.array(tokens[rare].view(np.int64))),
                ],
                ["id", "n_tokens", "n_hot", "hot_log", "score", "rare"],
            )

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(run, f"id {kind}, n_tokens long, n_hot long, hot_log double, score double, rare array<long>")
    # Rows are numbered once and written, so that the numbers hold for both uses below.
    rows = write_snapshot(found.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = rows.select("row", F.explode("rare").alias("word")).join(model.vocabulary, "word")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    none = F.lit(0)
    return rows.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_hot") + F.coalesce("n_rare", none)).alias("n_known"),
        (F.col("hot_log") + F.coalesce("rare_log", none) - F.col("n_tokens") * F.log10(F.lit(float(total + model.words + 1)))).alias("base_score"),
        "score",
    )

"""Long passages that several documents share, from a sparse suffix array.

Only suffixes that start at content-selected positions are kept: where the
hash of the next words is the least for some distance, so that equal passages
are cut at equal places. Suffixes are sorted and neighbours compared, which
tells how far to the right each group of them agrees. Inside such a group the
words before the starts are compared too, step by step to the left, until a
match has the wanted length. What a document's matches with the same partner
cover is joined.

A suffix is the 32-bit hashes of its next ``MIN_WORDS`` words, which sort and
compare like the words themselves. Suffixes whose start no other document has
are dropped before the sort, with a filter of fixed size. The same filter names
starts that occur very often; their matches are found by aggregation, so that no
task has to sort them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm import filters
from lapse.llm.repeats import shared_anchors
from lapse.llm.words import LARGEST, blocks, mix, sliding, text_bytes, window_anchors, windows, word_hashes
from lapse.store import write_snapshot

MIN_WORDS = 50
#: Words hashed at a position, and the longest way from one kept position to the next.
SEED, STEP = 8, 16
#: Starts that occur this often are matched by aggregation, not sorted in one task.
GROUP = 50_000
#: Suffixes of a text whose words are laid out together.
SLICE = 20_000


def _kept_positions(tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, hash, nearest, farthest) where the seed's hash is the least in some window of STEP seeds.

    Those windows begin ``nearest`` to ``farthest`` words before the position.
    A run of words is looked up only at the position that its own first STEP
    seeds choose, so all documents with the run meet there.
    """
    least, inside = window_anchors(tokens, owner, SEED + STEP - 1, SEED)
    seeds = windows(tokens, owner, SEED)[0]
    if not len(least):
        return np.empty(0, np.int64), seeds[:0], np.empty(0, np.int64), np.empty(0, np.int64)
    edge = np.zeros(STEP - 1, np.uint64)
    around = sliding(np.concatenate([edge, np.where(inside, least, np.uint64(0)), edge]), STEP, np.maximum)
    at = np.flatnonzero((around == seeds) & (seeds < LARGEST))
    after, before = np.ones(len(at), bool), np.ones(len(at), bool)
    nearest, farthest = np.full(len(at), STEP - 1), np.zeros(len(at), np.int64)
    for k in range(1, STEP):
        after &= seeds[np.minimum(at + k, len(seeds) - 1)] >= seeds[at]
        before &= seeds[np.maximum(at - k, 0)] > seeds[at]
        nearest -= after
        farthest += before
    return at, seeds[at], nearest, farthest


def _agreeing(suffix: np.ndarray) -> np.ndarray:
    """How many words each of the sorted suffixes has in common with the one before it; zeros stand for no word."""
    differ = np.ones((len(suffix), suffix.shape[1] + 1), bool)
    differ[1:, :-1] = (suffix[1:] != suffix[:-1]) | (suffix[1:] == 0)
    length = differ.argmax(1)
    length[:1] = 0
    return length


def _matches(suffix: np.ndarray, before: np.ndarray, nearest: np.ndarray, ids: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(suffix, longest, shortest, partner) of the matches: how many words before its suffix's start each begins.

    A match is ``min_words`` words that a suffix of another id has as well.
    Its ``partner`` is the smallest id with those words or, for the smallest
    itself, the largest. Matches that begin at each of the words from
    ``longest`` to ``shortest`` and have the same partner are given as one.
    """
    agree, n = _agreeing(suffix), len(suffix)
    partner = np.full((n, STEP), -1)
    left, inside = np.zeros(n, np.uint64), np.ones(n, bool)
    for lead in range(STEP):
        if lead:
            left = mix(left + before[:, lead - 1])
            inside &= before[:, lead - 1] != 0
        run = np.cumsum(agree < min_words - lead)
        order = np.lexsort((ids, left, run))
        new = np.ones(n, bool)
        new[1:] = (np.diff(run[order]) != 0) | (left[order][1:] != left[order][:-1])
        group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        least, most = ids[order][starts][group], ids[order][np.append(starts[1:], n) - 1][group]
        hit = (least != most) & (inside & (lead >= nearest))[order]
        at, own = order[hit], ids[order][hit]
        partner[at, lead] = np.where(own == least[hit], most[hit], least[hit])
    edge = np.full((n, 1), -1)
    change = np.diff(np.hstack([edge, partner, edge]), axis=1) != 0
    at, shortest = np.nonzero(change[:, :-1] & (partner >= 0))
    longest = np.nonzero(change[:, 1:] & (partner >= 0))[1]
    return at, longest, shortest, partner[at, shortest]


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, end, n_words, partner): passages of at least ``min_words`` words that another document has.

    ``start`` and ``end`` (exclusive) count words. Each run of ``min_words``
    words that several documents have links them all to the one with the
    smallest id, which is their ``partner``; its own partner is the one with
    the largest. A passage is a longest stretch covered by runs with the same
    partner, so passages of one document can overlap if their partners differ.
    Null ids and texts have no passages; rows that share an id are one document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    shared = docs.sparkSession.sparkContext.broadcast(shared_anchors(rows, SEED + STEP - 1, SEED, GROUP))
    needed = min_words - STEP + 1

    def kept(batches: Iterable[pa.RecordBatch], common: bool) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, starts, nearest, words from STEP - 1 before each start) of the kept suffixes; words out of reach are zero."""
        for b in blocks(batches):
            tokens, owner = word_hashes(text_bytes(b["text"]))
            at, seed, nearest, farthest = _kept_positions(tokens, owner)
            keys = filters.keys_of(seed)
            wanted = filters.holds(shared.value, keys) & (filters.holds(shared.value, keys, 2) == common)
            wanted &= np.searchsorted(owner, owner[at], "right") - at >= needed
            word = np.maximum(tokens >> np.uint64(32), np.uint64(1)).astype(np.uint32)
            wanted = np.flatnonzero(wanted)
            for own in (wanted[i : i + SLICE] for i in range(0, len(wanted), SLICE)):
                start, reach = at[own], farthest[own]
                first, ends = np.searchsorted(owner, owner[start]), np.searchsorted(owner, owner[start], "right")
                place = start[:, None] + np.arange(1 - STEP, min_words)
                inside = (place >= np.maximum(first, start - reach)[:, None]) & (place < ends[:, None])
                yield b["id"].take(pa.array(owner[start])), start - first, nearest[own], np.where(inside, word[np.clip(place, 0, len(word) - 1)], np.uint32(0))

    def packed(words: np.ndarray) -> pa.Array:
        flat = pa.py_buffer(words.astype(">u4").tobytes())
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * words.shape[1]), len(words), [None, flat]).cast(pa.binary())

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, start, nearest, words in kept(batches, common=False):
            columns = [packed(words[:, STEP - 1 :]), packed(words[:, STEP - 2 :: -1]), pa.array(nearest.astype(np.int8)), ids, pa.array(start)]
            yield pa.RecordBatch.from_arrays(columns, ["suffix", "before", "nearest", "id", "start"])

    def common_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, start, nearest, words in kept(batches, common=True):
            for lead in range(STEP):
                run = words[:, STEP - 1 - lead :][:, :min_words].astype(np.uint64)
                whole = np.flatnonzero((run != 0).all(1) & (lead >= nearest))
                key = windows(run[whole].ravel(), np.repeat(whole, min_words), min_words)[0][::min_words]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids.take(pa.array(whole)), pa.array(start[whole] - lead)], ["run", "id", "start"])

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # rows come sorted; the last group may go on in the next batch
        for b in batches:
            part = b["part"].to_numpy()
            if held and part[0] != held[-1]["part"][-1].as_py():
                yield from matches(pa.Table.from_batches(held))
                held = []
            ended = np.flatnonzero(part != part[-1])
            if len(ended):
                yield from matches(pa.Table.from_batches([*held, b.slice(0, ended[-1] + 1)]))
                held = []
                b = b.slice(ended[-1] + 1)
            held.append(b)
        if held:
            yield from matches(pa.Table.from_batches(held))

    def matches(t: pa.Table) -> Iterator[pa.RecordBatch]:
        if t.num_rows < 2:
            return
        suffix, before = (np.frombuffer(b"".join(t[c].to_pylist()), ">u4").reshape(t.num_rows, -1).astype(np.uint32) for c in ("suffix", "before"))
        values, ids = np.unique(t["id"].to_numpy(), return_inverse=True)
        i, longest, shortest, partner = _matches(suffix, before, t["nearest"].to_numpy(), ids, min_words)
        start, (own, other) = t["start"].to_numpy()[i], (pa.array(values[x], t.schema.field("id").type) for x in (ids[i], partner))
        yield pa.RecordBatch.from_arrays([own, pa.array(start - longest), pa.array(start - shortest + min_words), other], ["id", "start", "end", "partner"])

    kind = rows.schema["id"].dataType.simpleString()
    near = (
        rows.mapInArrow(suffixes, f"suffix binary, before binary, nearest byte, id {kind}, start long")
        .withColumn("part", F.xxhash64(F.substring("suffix", 1, 4 * needed)))
        .repartition("part")
        .sortWithinPartitions("part", "suffix")
        .mapInArrow(neighbours, f"id {kind}, start long, end long, partner {kind}")
    )
    runs = write_snapshot(rows.mapInArrow(common_runs, f"run long, id {kind}, start long"), "common-runs")
    owners = runs.groupBy("run").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    partner = F.when(F.col("id") == F.col("least"), F.col("most")).otherwise(F.col("least"))
    common = runs.join(owners, "run").select("id", "start", (F.col("start") + min_words).alias("end"), partner.alias("partner"))
    return _joined(near.unionByName(common)).withColumnRenamed("id", id_col)


def _joined(spans: DataFrame) -> DataFrame:
    """Overlapping and adjacent spans of each document and partner as one."""
    spans = spans.groupBy("id", "partner", "start").agg(F.max("end").alias("end"))
    order = Window.partitionBy("id", "partner").orderBy("start")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1)).withColumn("passage", F.sum("new").over(order))
    whole = spans.groupBy("id", "partner", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return whole.select("id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "partner")

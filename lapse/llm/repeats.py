"""Removal of passages that an earlier document already has.

Every window of ``window`` words has an anchor: the short run of words in it
whose hash is the least. Equal windows have equal anchors at equal places, and
neighbouring windows mostly share theirs, so a text has far fewer anchors than
windows. Documents are joined on their anchors. Each anchor brings the hashes of
the windows around it along, which tell how far a match extends to both sides.
What these windows cover together is the maximal repeat, and its words are
removed.

Anchors that only one document has are left out before, with a bit filter of
fixed size; it never misses one that repeats. The same filter names anchors that
occur very often. Their windows are compared by aggregation instead, so that no
task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm import filters
from lapse.llm.words import blocks, text_bytes, window_anchors, windows, word_hashes
from lapse.store import write_snapshot

WINDOW = 13
SEED = 5
#: Anchors counted together in a task before they are sent.
GATHER = 3_000_000
#: Anchors with so many occurrences are matched by aggregation.
COMMON = 50_000
#: Bits in each of the filter's slices; the filter takes 32 MB. Past its room it only lets more through.
SLICE_BITS = 1 << 16


def shared_anchors(docs: DataFrame, window: int, seed: int, common: int | None = None) -> np.ndarray:
    """Filter of the anchors that at least two of the rows (text) have.

    With ``common`` it counts occurrences instead, also those within one row,
    and anchors with so many are entered at level 2 as well.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in blocks(batches):
            tokens, owner = word_hashes(text_bytes(b["text"]))
            anchor, inside = window_anchors(tokens, owner, window, seed)
            keys, rows = filters.keys_of(anchor[inside]), owner[: len(anchor)][inside]
            if common is None:
                order = np.lexsort((keys, rows))
                keys, rows = keys[order], rows[order]
            new = np.ones(len(keys), bool)  # neighbouring windows with one anchor count once
            new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
            held.append(keys[new])
            size += len(held[-1])
            if size >= GATHER:
                yield filters.counted_keys(np.concatenate(held))
                held, size = [], 0
        if held:
            yield filters.counted_keys(np.concatenate(held))

    def levels(counts: np.ndarray) -> np.ndarray:
        high = (counts > 1).astype(np.int64)
        return high if common is None else high + (counts >= max(common, 2))

    return filters.build(docs.select("text").mapInArrow(run, filters.SENT), levels, SLICE_BITS)


def _mark(text: bytes) -> int:
    """Upper half of a position: tells the texts of rows that share an id apart."""
    return xxhash.xxh32_intdigest(text) >> 1 << 32


def _anchored(anchor: np.ndarray, tokens: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Position of each window's anchor, the first of equal ones."""
    seeds = windows(tokens, owner, SEED)[0]
    at = np.arange(len(anchor))
    place = at.copy()
    for k in range(window - SEED, -1, -1):
        place = np.where(seeds[k : k + len(anchor)] == anchor, at + k, place)
    return place


def _later(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same hash."""
    order = np.lexsort((ids, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    later = np.empty(len(order), bool)
    later[order] = ids[order] > ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return later


def repeated_words(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs): per row id, the (start, n) of n consecutive windows that a document with a smaller id has too.

    A start counts words and has the mark of its text in its upper half.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    kind = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(shared_anchors(rows, window, SEED, COMMON))

    def kept(batches: Iterable[pa.RecordBatch], common: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """(ids, starts, anchors, anchors' positions, hashes) of windows whose anchor repeats."""
        for b in blocks(batches):
            texts = text_bytes(b["text"])
            tokens, owner = word_hashes(texts)
            anchor, inside = window_anchors(tokens, owner, window, SEED)
            at = np.flatnonzero(inside)
            keys = filters.keys_of(anchor[at])
            at = at[filters.holds(shared.value, keys) & (filters.holds(shared.value, keys, 2) == common)]
            if len(at):
                marks = np.array([_mark(t) for t in texts], np.int64)
                start = at - np.searchsorted(owner, owner[at]) + marks[owner[at]]
                yield b["id"].take(pa.array(owner[at])), start, anchor[at], _anchored(anchor, tokens, owner, window)[at], windows(tokens, owner, window)[0][at]

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, start, anchor, place, whole in kept(batches, common=False):
            new = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 0) | (np.diff(start) != 1))))
            ends = pa.py_buffer((np.append(new, len(whole)) * 8).astype(np.int32))
            around = pa.Array.from_buffers(pa.binary(), len(new), [None, ends, pa.py_buffer(whole)])
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), ids.take(pa.array(new)), pa.array(start[new]), around], ["anchor", "id", "start", "around"])

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows come sorted; the last anchor may go on in the next batch
        for b in batches:
            anchor = b["anchor"].to_numpy()
            first = 0 if anchor[0] == anchor[-1] else int(np.searchsorted(anchor, anchor[-1]))
            if held and (first or held[-1]["anchor"][-1].as_py() != anchor[0]):
                yield matches([*held, b.slice(0, first)])
                held = []
            elif first:
                yield matches([b.slice(0, first)])
            held.append(b.slice(first))
        if held:
            yield matches(held)

    def matches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        t = pa.Table.from_batches(parts)
        around = t["around"].to_pylist()
        count = np.array([len(a) // 8 for a in around], np.int64)
        owner = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        number = np.unique(t["id"].to_numpy(), return_inverse=True)[1]
        hit = np.flatnonzero(_later(number[owner], np.frombuffer(b"".join(around), np.uint64)))
        new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owner[hit], prepend=-1) != 0))
        ids = t["id"].combine_chunks().take(pa.array(owner[hit[new]]))
        return pa.RecordBatch.from_arrays([ids, pa.array(t["start"].to_numpy()[owner[hit[new]]] + place[hit[new]]), pa.array(np.diff(np.append(new, len(hit))))], ["id", "start", "n"])

    def common_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, start, _, _, whole in kept(batches, common=True):
            yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), ids, pa.array(start)], ["hash", "id", "start"])

    near = rows.mapInArrow(anchors, f"anchor long, id {kind}, start long, around binary").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(extend, f"id {kind}, start long, n long")
    common = write_snapshot(rows.mapInArrow(common_windows, f"hash long, id {kind}, start long"), "common-windows")
    first = common.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("hash", "first")
    common = common.join(first, "hash").where("id > first").select("id", "start", F.lit(1).cast("long").alias("n"))
    return near.unionByName(common).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) of every row; ``kept`` is the remaining words joined by one space.

    A repeat inside one document stays. Null and empty texts have no words.
    Rows that share an id count as one document, each of which loses only what
    its own text repeats; rows with a null id lose nothing.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            kept, removed, counts = [], [], []
            for text, runs in zip(text_bytes(b["text"]), b["runs"], strict=True):
                words = text.split()
                counts.append(len(words))
                removed.append(0)
                if runs.is_valid:
                    at, n = (np.asarray(c) for c in runs.values.flatten())
                    at = at - _mark(text)
                    own = (at >= 0) & (at < 1 << 32)
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, at[own], 1)
                    np.add.at(change, (at + n)[own] + window - 1, -1)
                    covered = np.cumsum(change)[: len(words)] > 0
                    removed[-1] = int(covered.sum())
                    words = [w for w, out in zip(words, covered.tolist(), strict=True) if not out]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [b["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    marked = rows.join(repeated_words(docs, window, id_col, text_col), "id", "left").select("id", "text", "runs")
    return marked.mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)

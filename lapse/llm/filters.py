"""Bit filters over hashed keys, built in slices by many tasks.

A key is the upper 44 bits of a 64-bit hash: 12 bits name its slice, 32 its
place there. Tasks send each slice the keys they saw, counted; one task per
slice adds the counts and sets its bits. Only the finished slices come together
and are broadcast: SLICES * slice_bits / 8 bytes.

``build`` makes one filter of a given size, whatever the corpus. ``build_parts``
gives every entry the same room, however many there are, and broadcasts the
filter in parts of bounded size, which are asked one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import mix
from lapse.store import write_snapshot

SLICES = 4096
SENT = "slice int, keys binary, counts binary"
#: Bits for each entry of a filter in parts, at least: a key that is not entered is affirmed in one of 270 cases at most.
ROOM = 32
#: Size of a part (a power of two): what a worker holds of a filter at a time.
PART_BYTES = 1 << 25


def keys_of(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(20)


def counted_keys(keys: np.ndarray) -> pa.RecordBatch:
    """One row per slice with its distinct keys and how often each occurs (schema SENT)."""
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(SLICES + 1, dtype=np.uint64) << np.uint64(32))

    def cut(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), SLICES, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(values)])

    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(SLICES, dtype=np.int32)), cut(keys.astype(np.uint32)), cut(counts.astype(np.uint32))], ["slice", "keys", "counts"]
    )


def _places(keys: np.ndarray, level: int, slice_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each key at a level, within its slice."""
    h = mix(keys * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level))
    return h & np.uint64(slice_bits - 1), (h >> np.uint64(30)) & np.uint64(slice_bits - 1)


def _by_slice(sent: DataFrame, levels: Callable[[np.ndarray], np.ndarray], made: Callable[[np.ndarray, np.ndarray], list], schema: pa.Schema) -> DataFrame:
    """One row per slice that has keys: its number and what ``made`` gives for its distinct keys and their levels."""

    def row(number: int, parts: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        keys = np.concatenate([np.frombuffer(k, np.uint32) for k, _ in parts])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for _, c in parts])
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        high = levels(np.add.reduceat(counts[order].astype(np.int64), starts))
        values = [number, *made(keys[order][starts].astype(np.uint64) | np.uint64(number << 32), high)]
        return pa.RecordBatch.from_pydict({f.name: [v] for f, v in zip(schema, values, strict=True)}, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = None, []
        for b in batches:
            for k, keys, counts in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if k != number and parts:
                    yield row(number, parts)
                    parts = []
                number = k
                parts.append((keys, counts))
        if parts:
            yield row(number, parts)

    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    out = ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)
    return sent.where("length(keys) > 0").repartition("slice").sortWithinPartitions("slice").mapInArrow(run, out)


def _filled(keys: np.ndarray, high: np.ndarray, slice_bits: int) -> bytes:
    """A slice's bits with each key entered at levels 1 to ``high``."""
    bits = np.zeros(slice_bits, bool)
    for level in range(1, int(high.max(initial=0)) + 1):
        for place in _places(keys[high >= level], level, slice_bits):
            bits[place] = True
    return np.packbits(bits, bitorder="little").tobytes()


def build(sent: DataFrame, levels: Callable[[np.ndarray], np.ndarray], slice_bits: int) -> np.ndarray:
    """The filter as bytes, ``slice_bits`` (a power of two) to a slice.

    ``levels`` maps the keys' total counts to how many levels each is entered at.
    """
    out = pa.schema([("slice", pa.int32()), ("bits", pa.binary())])
    found = np.zeros((SLICES, slice_bits // 8), np.uint8)
    for row in _by_slice(sent, levels, lambda keys, high: [_filled(keys, high, slice_bits)], out).toLocalIterator():
        found[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def build_parts(sent: DataFrame, levels: Callable[[np.ndarray], np.ndarray]) -> list[Broadcast]:
    """A filter with ROOM bits or more for each entry, in equal parts of PART_BYTES at most.

    Distinct keys are written once with their levels, so that the entries are
    counted before the filter's size is chosen.
    """
    out = pa.schema([("slice", pa.int32()), ("keys", pa.binary()), ("levels", pa.binary()), ("entries", pa.int64())])
    entered = write_snapshot(
        _by_slice(sent, levels, lambda keys, high: [keys.astype(np.uint32).tobytes(), high.astype(np.uint8).tobytes(), int(high.sum())], out), "filter-keys"
    )
    entries = entered.agg(F.sum("entries")).first()[0] or 0
    slice_bits = 1 << max(10, (ROOM * entries // SLICES).bit_length())
    size = min(SLICES, max(1, PART_BYTES * 8 // slice_bits))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for number, keys, high in zip(*(c.to_pylist() for c in b.columns), strict=True):
                whole = np.frombuffer(keys, np.uint32).astype(np.uint64) | np.uint64(number << 32)
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "bits": [_filled(whole, np.frombuffer(high, np.uint8), slice_bits)]})

    parts = []
    for first in range(0, SLICES, size):
        found = np.zeros((size, slice_bits // 8), np.uint8)
        own = entered.where(F.col("slice").between(first, first + size - 1)).select("slice", "keys", "levels")
        for row in own.mapInArrow(fill, "slice int, bits binary").collect():
            found[row["slice"] - first] = np.frombuffer(row["bits"], np.uint8)
        parts.append(sent.sparkSession.sparkContext.broadcast(found.ravel()))
    return parts


def highest_levels(parts: list[Broadcast], keys: np.ndarray) -> np.ndarray:
    """Up to which level each key seems to be entered, 0 if it is not.

    Of several parts only one is in memory at a time, so ask for many keys at once.
    """
    high = np.zeros(len(keys), np.uint8)
    size = SLICES // len(parts)
    part_of = ((keys >> np.uint64(32)) // np.uint64(size)).astype(np.uint16)
    order = np.argsort(part_of, kind="stable")
    bounds = np.searchsorted(part_of[order], np.arange(len(parts) + 1))
    for part, start, stop in zip(parts, bounds[:-1], bounds[1:], strict=True):
        left, level = order[start:stop], 0
        while len(left):
            level += 1
            left = left[holds(part.value, keys[left], level, size)]
            high[left] = level
        if len(parts) > 1:
            vars(part).pop("_value", None)  # a broadcast keeps what it loaded; it is read again from its local file
    return high


def holds(bits: np.ndarray, keys: np.ndarray, level: int = 1, slices: int = SLICES) -> np.ndarray:
    """Whether each key seems to be entered at a level: never wrongly denied, rarely wrongly affirmed.

    ``bits`` are a whole filter or the part of it, ``slices`` long, that has the keys' slices.
    """
    slice_bits = len(bits) * 8 // slices
    base = (keys >> np.uint64(32)) % np.uint64(slices) * np.uint64(slice_bits)
    hit = np.ones(len(keys), bool)
    for place in _places(keys, level, slice_bits):
        at = base + place
        hit &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return hit

"""Best-fit packing of documents into training sequences of several permitted lengths.

A document longer than the longest sequence fills whole sequences of that
length; what remains is packed. Pieces go from long to short into the open
sequence with the least sufficient room. If none has room, a new one is
opened at the length that costs least for each token it will hold: the piece
itself, and those of the pieces left that fill the rest of it. At the end every
sequence shrinks to the shortest length that holds it.

Rows are packed where they lie, in blocks of bounded size, so nothing is
shuffled; each block leaves at most a few sequences partly empty.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (1024, 2048, 4096, 8192)
#: Documents packed together.
BLOCK_ROWS = 100_000
#: What a sequence costs whatever its length, in tokens. It makes a longer one worth opening while shorter pieces can fill it.
FIXED_COST = 512


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, linear layers, and attention, which grows with the square."""
    return FIXED_COST + length + length**2 / 32_768


def filling(smaller: list[int], before: list[int], at: int, room: int) -> int:
    """How much of ``room`` the pieces from ``at`` on fill if each that fits is put in, long ones first.

    ``smaller`` has the pieces' sizes, negated and ascending, ``before`` the sum of all sizes before each.
    """
    filled = 0
    while (at := bisect_left(smaller, filled - room, at)) < len(smaller):
        end = bisect_right(before, before[at] + room - filled) - 1
        filled += before[end] - before[at]
        at = end
    return filled


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as (length, [(item, start, end), ...]), covering every item from 0 to its size."""
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    done, rest = [], []
    for item, size in enumerate(sizes):
        cut = size // longest * longest
        done += [(longest, [(item, a, a + longest)]) for a in range(0, cut, longest)]
        if size > cut:
            rest.append((size - cut, item, cut))
    rest.sort(key=lambda x: (-x[0], x[1]))
    smaller, before = [-x[0] for x in rest], [0, *accumulate(x[0] for x in rest)]
    bins: list[list[tuple[int, int, int]]] = []
    rooms: list[int] = []  # rooms of open sequences, ascending and distinct
    by_room = defaultdict(list)
    for number, (size, item, start) in enumerate(rest, 1):
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            k = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: cost(n) / (size + filling(smaller, before, number, n - size)))
            k = len(bins)
            bins.append([])
        bins[k].append((item, start, start + size))
        if left := room - size:
            if not by_room[left]:
                insort(rooms, left)
            by_room[left].append(k)
    return done + [(lengths[bisect_left(lengths, sum(e - s for _, s, e in b))], b) for b in bins]


def byte_length(text: Column) -> Column:
    """Tokens of a byte-level model: the text's UTF-8 bytes and one end of document. Null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def pack_sequences(
    docs: DataFrame, tokens: Column | None = None, lengths: tuple[int, ...] = LENGTHS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per sequence: capacity, used, and its pieces (id, start, end) in token offsets of the documents.

    ``tokens`` gives a document's length in tokens (default: bytes). Every
    token of every row is in exactly one piece; repeated rows are packed as
    often as they occur, a row of no tokens (or null) is in no sequence.
    """
    size = byte_length(F.col(text_col)) if tokens is None else tokens
    docs = docs.select(F.col(id_col).alias("id"), size.cast("long").alias("size"))
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            held.append(b)
            if sum(x.num_rows for x in held) >= BLOCK_ROWS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        found = pack(table["size"].fill_null(0).to_pylist(), lengths)
        flat = np.array([p for _, b in found for p in b], np.int64).reshape(-1, 3)
        counts = [len(b) for _, b in found]
        ids = table["id"].combine_chunks().take(pa.array(flat[:, 0]))
        pieces = pa.StructArray.from_arrays([ids, pa.array(flat[:, 1]), pa.array(flat[:, 2])], [id_col, "start", "end"])
        used = [sum(e - s for _, s, e in b) for _, b in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in found], pa.int32()), pa.array(used, pa.int32()), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pieces)],
            ["capacity", "used", "pieces"],
        )

    return docs.mapInArrow(run, f"capacity int, used int, pieces array<struct<{id_col}: {kind}, start: long, end: long>>")

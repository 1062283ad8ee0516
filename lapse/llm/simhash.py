"""Near-duplicate texts by SimHash fingerprints, compared at covering-code anchors.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it. Texts whose fingerprints differ in few bits are linked, and
linked texts form groups.

Fingerprints are never compared all with all. Two that differ in at most
4 bits differ in at most 2 of their low 31 bits or in at most 1 of their high
33 bits. Each part has its own anchors: the words of the Hamming code of
length 31 (high part: with the 2 remaining bits as they are), whose covering
radius is 1. Two parts at distance 1 or 2 have a point between them no farther
than 1 from either, and that point's anchor lies within covering radius plus 1
of both. So a fingerprint is copied to all anchors within that distance, at
most 16 and 18, and only fingerprints at one anchor are compared.

Equal fingerprints are merged first. An anchor holding very many different
ones is cut into pieces, and every pair of pieces is compared in its own task.
Comparing returns one link for each further member of a group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import blocks, text_bytes
from lapse.operators.components import components

MAX_DISTANCE = 4
#: Different fingerprints compared in one group; a fuller anchor is cut into pieces.
PIECE = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, repeats counted; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    h = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.split(h, range(1 << 14, len(h), 1 << 14)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) of every row; null text counts as empty."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            h = np.array([fingerprint(t, shingle) for t in text_bytes(b["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(h.view(np.int64))], ["id", "fingerprint"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long")


def _code_anchors(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for all words of the length-31 Hamming code within distance 2 of each 31-bit value."""
    bit = np.arange(1, 32, dtype=np.uint64)
    syndrome = np.zeros_like(x)
    for p in range(5):
        mask = np.uint64(sum(1 << (int(i) - 1) for i in bit if int(i) >> p & 1))
        syndrome |= (np.bitwise_count(x & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(p)
    flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, np.uint64(1)) - np.uint64(1)), np.uint64(0))
    rows, anchors = [np.arange(len(x))], [x ^ flip]
    for i in bit:  # flipping bits i and j leads to a code word when i xor j is the syndrome
        j = syndrome ^ i
        at = np.flatnonzero(i < j)
        rows.append(at)
        anchors.append(x[at] ^ (np.uint64(1) << (i - np.uint64(1))) ^ (np.uint64(1) << (j[at] - np.uint64(1))))
    return np.concatenate(rows), np.concatenate(anchors)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor that each fingerprint is copied to."""
    low31 = np.uint64(2**31 - 1)
    rows, low = _code_anchors(prints & low31)
    high = prints >> np.uint64(31)
    more, code = _code_anchors(high & low31)
    rest, mark = (high >> np.uint64(31)) << np.uint64(31), np.uint64(1 << 40)
    near = code[: len(prints)]  # each value's own nearest code word comes first
    flipped = [near | rest ^ np.uint64(b << 31) | mark for b in (1, 2)]
    every = np.arange(len(prints))
    return np.concatenate([rows, more, every, every]), np.concatenate([low, code | rest[more] | mark, *flipped])


def _link(cell: np.ndarray, prints: np.ndarray, node: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join the members of each run of equal cells into its groups."""
    links = []
    cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
    edges = np.concatenate(([0], cuts, [len(cell)]))
    for k in np.flatnonzero(np.diff(edges) > 1):
        left = np.arange(edges[k], edges[k + 1])
        while len(left) > 1:
            first, queue, left = left[0], [left[0]], left[1:]
            while queue and len(left):
                near = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= most
                links += [(node[first], node[i]) for i in left[near]]
                queue += left[near].tolist()
                left = left[~near]
    return links


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) joining (node long, fingerprint) rows within ``max_distance`` bits into their groups."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors find distances up to {MAX_DISTANCE} bits")

    def copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 20_000):
                b = whole.slice(start, 20_000)
                rows, anchor = anchors(np.array(b["fingerprint"]).view(np.uint64))
                b = b.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), b["node"], b["fingerprint"]], ["anchor", "node", "fingerprint"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            found = _link(rows[0], np.ascontiguousarray(rows[2]).view(np.uint64), rows[1], max_distance)
            found = np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        held = np.empty((3, 0), np.int64)  # rows come sorted; the last cell may go on in the next batch
        for b in batches:
            held = np.concatenate([held, [np.array(b[c]) for c in ("cell", "node", "fingerprint")]], axis=1)
            ended = np.flatnonzero(held[0] != held[0, -1:])
            if len(ended):
                yield links(held[:, : ended[-1] + 1])
                held = held[:, ended[-1] + 1 :]
        yield links(held)

    copies = prints.select("node", "fingerprint").mapInArrow(copy, "anchor long, node long, fingerprint long")
    full = copies.groupBy("anchor").count().where(F.col("count") > PIECE)
    pieces = F.coalesce(F.ceil(F.col("count") / PIECE), F.lit(1)).cast("long")
    cells = (
        copies.join(full, "anchor", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), pieces))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
        .withColumn("cell", F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")))
        .select("cell", "node", "fingerprint")
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint long, component): each row's group, named by its smallest id.

    Ids are integers. Rows without words have fingerprint 0 and are linked
    like any other. Repeated rows are returned as often as they occur. A row
    with a null id joins its group but never names it; a group of such rows
    alone has a null name.
    """
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")).checkpoint()
    groups = components(near_links(nodes.where("node is not null"), max_distance)).withColumnRenamed("label", "found")
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("found", "node").alias("component"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component")

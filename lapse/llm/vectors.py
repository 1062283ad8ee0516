"""Vector codes: each part of a vector as the number of the nearest entry in that part's codebook.

Vectors are made whole numbers and cut into equal parts. Every part position has
its own codebook, which starts as the parts of the first vectors and follows the
parts assigned to its entries in a few rounds.

Nearest entries are found with pivots. How far each part lies from a few fixed
pivots is computed once and kept with it. In a round the distances of entries
from pivots are known too, and the difference of the two says how near an entry
can be at best. Entries are tried in that order until none left can be as near
as the best one found. Distances are compared as exact whole numbers.

Only sums and counts for each entry leave the tasks, so what the driver holds
has the size of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.store import write_snapshot

PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 4
#: A component counts as the whole number at or below this many times its value.
SCALE = 256
#: Largest whole number that keeps squared distances within 64 bits.
LARGEST = 1 << 28
#: Vectors compared together.
BLOCK_ROWS = 4096


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between vectors on the last axis."""
    return ((a - b) ** 2).sum(-1)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: the first one, then always the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(_squared(entries[:, None], entries[None, chosen]).min(1).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest entry, squared distance) of each part; of equally near entries the first.

    ``to_pivots`` has the parts' squared distances from the pivots.
    """
    apart = np.sqrt(_squared(entries[:, None], pivots[None]))
    bound = np.zeros((len(parts), len(entries)))
    for own, other in zip(np.sqrt(to_pivots).T, apart.T, strict=True):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    order = bound.argsort(1)
    best, least = order[:, 0].copy(), _squared(parts, entries[order[:, 0]])
    left = np.arange(len(parts))
    for k in range(1, len(entries)):
        entry = order[left, k]
        near = bound[left, entry] <= np.sqrt(least[left]) * (1 + 1e-9) + 1e-6  # room for rounding
        left, entry = left[near], entry[near]
        if not len(left):
            break
        distance = _squared(parts[left], entries[entry])
        better = (distance < least[left]) | ((distance == least[left]) & (entry < best[left]))
        best[left[better]], least[left[better]] = entry[better], distance[better]
    return best, least


def _whole(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), size, -1)


def encode_vectors(
    rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """((id, label, codes, error), codebooks by part, entry and place) of the rows with a whole vector.

    Rows whose vector is null, empty, or has a null, infinite or undefined
    component are left out. The others must have one length, a multiple of
    ``parts``. ``codes`` has an entry number for each part and ``error`` the sum
    of the squared distances. Codebooks start with the smallest ids, of rows
    that share one with the least vector; fewer ids give fewer entries. Rows
    with a null id start no entry, but are coded. Without rows there are no
    entries.
    """
    spark = rows.sparkSession
    vector = F.transform(F.col(vector_col), lambda x: F.floor(SCALE * x.cast("double")))
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(sound & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    ids = kept.select("id").where("id is not null").distinct().orderBy("id").limit(entries)
    first = kept.join(F.broadcast(ids), "id").groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    if first and any(len(r["vector"]) != len(first[0]["vector"]) or len(r["vector"]) % parts for r in first):
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1 if first else 1).swapaxes(0, 1)
    width = books.shape[2]
    pivots = np.stack([choose_pivots(b, PIVOTS) for b in books]) if first else books

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = np.diff(np.asarray(b["vector"].offsets))
            if (sizes != parts * width).any():
                raise ValueError(f"vectors must have one length, a multiple of {parts}")
            whole = _whole(b["vector"], parts)
            if np.abs(whole).max(initial=0) > LARGEST:
                raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
            apart = _squared(whole[:, :, None], pivots[None]).reshape(b.num_rows, -1)
            ends = pa.array(np.arange(b.num_rows + 1) * apart.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(ends, pa.array(apart.ravel()))], [*b.schema.names, "to_pivots"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    measured = write_snapshot(kept.mapInArrow(measure, f"{kinds}, to_pivots array<long>"), "vector-parts") if first else None

    def assigned(b: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(parts, entry numbers, squared distances), the part's position first."""
        whole, apart = _whole(b["vector"], parts).swapaxes(0, 1), _whole(b["to_pivots"], parts).swapaxes(0, 1)
        found = [nearest(*x) for x in zip(whole, apart, books, pivots, strict=True)]
        return whole, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS))

    for _ in range(rounds if first else 0):

        def sums(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for b in slices(batches):
                for k, (own, entry, _) in enumerate(zip(*assigned(b, books), strict=True)):
                    np.add.at(total[k], entry, own)
                    count[k] += np.bincount(entry, minlength=books.shape[1])
            place = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), width))], ["place", "total", "n"])

        found = measured.mapInArrow(sums, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toPandas()
        books = books.copy()
        books.ravel()[found["place"].to_numpy()] = found["total"].to_numpy() // found["n"].to_numpy()

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            _, entry, distance = assigned(b, books)
            codes = pa.ListArray.from_arrays(pa.array(np.arange(b.num_rows + 1) * parts, pa.int32()), pa.array(entry.T.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([b["id"], b["label"], codes, pa.array(distance.sum(0))], ["id", "label", "codes", "error"])

    if first:
        kinds = ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in ("id", "label"))
        coded = measured.mapInArrow(code, f"{kinds}, codes array<int>, error long")
    else:  # only rows without an id, if any: there is nothing to code them by
        coded = kept.limit(0).select("id", "label", F.expr("cast(array() as array<int>)").alias("codes"), F.lit(0).cast("long").alias("error"))
    return write_snapshot(coded, "vector-codes").withColumnsRenamed({"id": id_col, "label": label_col}), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 (lowercase hex) of the codebooks' decimal components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def label_errors(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """Every coded row with ``label_error``: the errors of all rows with its label together, null being a label too."""
    totals = coded.groupBy(F.col(label_col).alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, coded[label_col].eqNullSafe(totals["own"])).drop("own")

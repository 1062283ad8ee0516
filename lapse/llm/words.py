"""Words and word windows of batches of texts, as numpy arrays.

Words are separated by ASCII white space. A word is represented by the XXH64
hash of its UTF-8 bytes, a window of words by one hash of those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once inside a task; keeps temporaries small whatever the batch size.
BLOCK_BYTES = 4_000_000
LARGEST = np.uint64(2**64 - 1)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``size`` bytes of text, at least one row each."""
    for batch in batches:
        sizes = np.cumsum(np.array(pc.binary_length(batch[text]).fill_null(0), np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_hashes(texts: list[bytes], split: Callable[[bytes], list[bytes]] = bytes.split) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, index of the text each belongs to)."""
    each = [np.fromiter(map(xxhash.xxh64_intdigest, split(t)), np.uint64) for t in texts]
    return np.concatenate([*each, np.empty(0, np.uint64)]), np.repeat(np.arange(len(each)), [len(h) for h in each])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def windows(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``n`` consecutive words, whether it lies within one text)."""
    size = max(0, len(hashes) - n + 1)
    h = np.zeros(size, np.uint64)
    for j in range(n):
        h = h * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + size]
    return mix(h), owner[:size] == owner[n - 1 : n - 1 + size]


def sliding(values: np.ndarray, n: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) over every ``n`` consecutive values, by doubling."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = best(values[: len(values) - step], values[step:])
        width += step
    return values


def window_anchors(hashes: np.ndarray, owner: np.ndarray, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(least hash of the ``seed``-word runs in each ``n``-word window, window lies within one text).

    Equal windows have equal anchors wherever they stand, and neighbouring
    windows mostly share theirs, so a text has far fewer anchors than windows.
    """
    size = max(0, len(hashes) - n + 1)
    if not size:
        return np.empty(0, np.uint64), np.empty(0, bool)
    seeds, _ = windows(hashes, owner, seed)
    return sliding(seeds, n - seed + 1, np.minimum), owner[:size] == owner[n - 1 :]

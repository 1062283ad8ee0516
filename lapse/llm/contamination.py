"""Benchmark decontamination: passages of test items that occur in documents.

Texts are normalised byte by byte: ASCII letters to lower case, every other
ASCII character except digits to a space. An item's windows of ``window``
consecutive words (an item with fewer words is one window) go into one
Aho-Corasick automaton, which reads each document once and reports all
windows in it. Its symbols are the numbers of the items' words, which takes far
fewer steps and nodes than their letters, and stretches of words that never
follow one another in an item are left out. Byte offsets survive normalisation, so
hits are mapped back to the original text.

The items are broadcast. ``block_chars`` bounds how many at once, and with them
the automaton: a larger set of test items is cut into blocks, each with a pass of
its own over the documents, and their hits are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import blocks, text_bytes
from lapse.store import write_snapshot

WINDOW = 13
#: Characters of test items in one automaton, which takes up to 150 bytes of memory for each.
BLOCK_CHARS = 2_000_000

_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def build_automaton(items: list[tuple[object, str]], window: int) -> tuple[ahocorasick.Automaton | None, dict[bytes, int]]:
    """(automaton over the items' windows, number of each word); a window carries its word count and the positions of its items."""
    found: dict[tuple[int, ...], set[int]] = {}
    number: dict[bytes, int] = {}
    for k, (_, text) in enumerate(items):
        words = [number.setdefault(w, len(number) + 1) for w in normal_words((text or "").encode())]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[i : i + window]), set()).add(k)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for key, owners in found.items():
        automaton.add_word(key, (len(key), tuple(owners)))
    automaton.make_automaton()
    return automaton if found else None, number


@dataclass
class Windows:
    """What finds one block of items in texts."""

    automaton: ahocorasick.Automaton | None
    number: dict[bytes, int]
    neighbours: np.ndarray  # by a hash of two words' numbers: whether the second may follow the first in an item
    shortest: int  # words of the shortest window


def _pair_codes(numbers: np.ndarray) -> np.ndarray:
    return numbers[:-1] * 0x9E3779B1 + numbers[1:]


def _prepare(items: list[tuple[str, str]], window: int) -> Windows:
    automaton, number = build_automaton(items, window)
    texts = [np.array([number[w] for w in normal_words((text or "").encode())], np.int64) for _, text in items]
    codes = np.concatenate([_pair_codes(t) for t in texts] or [np.empty(0, np.int64)])
    neighbours = np.zeros(1 << max(16, (32 * len(codes)).bit_length()), bool)
    neighbours[codes & (len(neighbours) - 1)] = True
    return Windows(automaton, number, neighbours, min([window, *(len(t) for t in texts if len(t))]))


_built: dict[tuple[int, int], Windows] = {}


def _windows_of(items: list[tuple[str, str]], window: int) -> Windows:
    """The items' automaton, built once in a worker and kept until another one is asked for."""
    key = hash(tuple(items)), window
    if key not in _built:
        _built.clear()
        _built[key] = _prepare(items, window)
    return _built[key]


def _find(texts: list[bytes], known: Windows) -> tuple[list[int], dict[int, list[tuple[int, int, tuple[int, ...]]]]]:
    """(number of words of each text, by text the (first word, word after the last, items) of each window in it).

    A step of the automaton takes longer the more different words the items
    have. So it reads only stretches of text in which every word follows the
    one before it in some item, too; no window lies outside of them.
    """
    counts: list[int] = []

    def words() -> Iterator[list[bytes]]:
        for text in texts:
            found = normal_words(text)
            counts.append(len(found))
            yield found

    numbers = np.fromiter(map(known.number.get, chain.from_iterable(words()), repeat(0)), np.int64)
    hits: dict[int, list[tuple[int, int, tuple[int, ...]]]] = {}
    if known.automaton is None or not len(numbers):
        return counts, hits
    ends = np.cumsum(counts)
    joined = known.neighbours[_pair_codes(numbers) & (len(known.neighbours) - 1)]
    joined[ends[(ends > 0) & (ends < len(numbers))] - 1] = False
    cuts = np.flatnonzero(~joined) + 1
    starts, stops = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(numbers)]))
    long = stops - starts >= known.shortest
    rows = np.searchsorted(ends, starts[long], "right")
    for row, start, stop in zip(rows.tolist(), starts[long].tolist(), stops[long].tolist(), strict=True):
        first = start - int(ends[row]) + counts[row]
        for e, (n, owners) in known.automaton.iter(tuple(numbers[start:stop].tolist())):
            hits.setdefault(row, []).append((first + e + 1 - n, first + e + 1, owners))
    return counts, hits


def _merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or adjacent (first word, word after the last) runs joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _char_spans(text: bytes, runs: list[dict]) -> list[dict]:
    """Word runs as character spans of the original text."""
    if not runs:
        return []
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_NORMAL))]
    chars = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)))
    return [{"start": int(chars[places[r["first"]][0]]), "end": int(chars[places[r["stop"] - 1][1]])} for r in runs]


def _scan(rows: DataFrame, items: list[tuple[str, str]], window: int, id_col: str | None = None) -> DataFrame:
    """Add the hits of one block of items to rows (id, text, n_words, items, runs).

    With ``id_col`` the block is the last one, and the result is that of :func:`find_passages`.
    """
    shared = rows.sparkSession.sparkContext.broadcast(items)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _windows_of(shared.value, window)
        names = [name for name, _ in shared.value]
        for b in blocks(batches):
            found, runs, texts = b["items"].to_pylist(), b["runs"].to_pylist(), text_bytes(b["text"])
            counts, hits = _find(texts, known)
            for row, new in hits.items():
                runs[row] = [{"first": s, "stop": e} for s, e in _merge([(s, e) for s, e, _ in new] + [(r["first"], r["stop"]) for r in runs[row]])]
                found[row] = sorted({*found[row], *(names[k] for owners in {o for _, _, o in new} for k in owners)})
            n_words, listed = pa.array(counts, pa.int64()), pa.array(found, b["items"].type)
            if id_col is None:
                yield pa.RecordBatch.from_arrays([b["id"], b["text"], n_words, listed, pa.array(runs, b["runs"].type)], b.schema.names)
            else:
                n_hit = pa.array([sum(r["stop"] - r["first"] for r in x) for x in runs], pa.int64())
                spans = pa.array([_char_spans(t, x) for t, x in zip(texts, runs, strict=True)], span)
                yield pa.RecordBatch.from_arrays([b["id"], n_words, n_hit, listed, spans], [id_col, "n_words", "n_hit", "items", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    last = f"{id_col} {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
    return rows.mapInArrow(run, rows.schema if id_col is None else last)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """(id, n_words, n_hit, items, spans) of every row.

    ``n_hit`` counts the words inside an occurrence of any item's window,
    ``items`` are the sorted ids (as text) of items with such windows, and
    ``spans`` the hit passages as character offsets, end exclusive. A null
    text has no words; a null item text is no item; equal items all count.
    Repeated rows get equal results.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + total // block_chars
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<string>)").alias("items"),
        F.expr("cast(array() as array<struct<first: bigint, stop: bigint>>)").alias("runs"),
    )
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k)
        found = [tuple(r) for r in block.collect()]
        if k + 1 == passes:
            return _scan(rows, found, window, id_col)
        # Written, else the automata of all passes would be in memory together.
        rows = write_snapshot(_scan(rows, found, window), "contamination")

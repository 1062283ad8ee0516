"""Language identification by prediction by partial matching over bytes.

Each language has a tree of contexts: how often each byte followed the two bytes
before it, the last byte alone, and any. A byte that was never seen in its
longest known context escapes to the next shorter one, at the price of the escape
probability (method C: as likely as a new byte was in that context). The
statistics are frozen after training, so a text's code length in bits under a
language is a plain sum over its bytes, and the language with the shortest code
wins.

Bytes are folded first: ASCII letters to lower case, digits to one symbol, all
other ASCII to one symbol; bytes of non-ASCII letters stay as they are. Of the
longest contexts a tree holds only what was seen, well under a megabyte for a
language, so that very many languages fit into a worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import blocks, text_bytes

SYMBOLS = 156
UNDETERMINED = "und"
#: Distinct byte triples held for a language before they are added up.
GATHER = 1_000_000
#: Bytes of text looked at together.
BLOCK_BYTES = 1_000_000

_FOLD = np.zeros(256, np.uint8)
_FOLD[ord("0") : ord("9") + 1] = 1
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(2, 28)
_FOLD[128:] = np.arange(28, 156)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(code of every byte with the two before it, start and end of each text's part)."""
    data = np.frombuffer(b"\0\0" + b"\0\0".join(texts) + b"\0\0", np.uint8)
    s = _FOLD[data].astype(np.int32)
    codes = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 2) - sizes - 2
    return codes, np.stack([starts, starts + sizes], axis=1)


_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    """Whether the text has a letter of any script."""
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


@dataclass
class Tree:
    """What bytes cost in bits: known triples, and for all others the way through shorter contexts."""

    triples: np.ndarray  # codes of the triples seen, ascending
    cost: np.ndarray  # of the last byte of each
    escape: np.ndarray  # by the two bytes before: cost of a byte not seen there
    shorter: np.ndarray  # by the byte before and the byte itself: its cost there

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Cost of the last byte of each triple."""
        at = np.minimum(np.searchsorted(self.triples, codes), len(self.triples) - 1)
        unseen = self.escape[codes // SYMBOLS] + self.shorter[codes % SYMBOLS**2]
        return np.where(self.triples[at] == codes, self.cost[at], unseen)


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The (codes, counts) parts as one, each code once."""
    codes, back = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return [(codes, np.bincount(back, np.concatenate([n for _, n in parts])).astype(np.int64))]


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, Tree]:
    """A context tree for each language.

    Counts come from all rows with a text and a language, repeated ones as
    often as they occur. Only the counts of distinct byte triples are gathered:
    at most SYMBOLS ** 3 for a language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for b in blocks(batches, size=BLOCK_BYTES):
            langs, texts = np.array(b["lang"].to_pylist()), text_bytes(b["text"])
            for lang in np.unique(langs):
                codes, parts = _grams([texts[i] for i in np.flatnonzero(langs == lang)])
                codes[np.concatenate([parts[:, 1], parts[:, 1] + 1])] = SYMBOLS**3  # the padding between texts
                n = np.bincount(codes, minlength=SYMBOLS**3 + 1)[:-1]
                seen = np.flatnonzero(n)
                held = counts.setdefault(lang, [])
                held.append((seen, n[seen]))
                if sum(len(c) for c, _ in held) > GATHER:
                    counts[lang] = _added(held)
        for lang, held in counts.items():
            [(seen, n)] = _added(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(n)], ["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    found = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {lang: _tree(part["gram"].to_numpy(), part["n"].to_numpy()) for lang, part in sorted(found.groupby("lang"))}


def _tree(codes: np.ndarray, n: np.ndarray) -> Tree:
    order = codes.argsort()
    codes, n = codes[order], n[order].astype(float)
    pairs = np.bincount(codes % SYMBOLS**2, n, SYMBOLS**2).reshape(SYMBOLS, SYMBOLS)
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in (pairs.sum(0), pairs):
        kinds, total = (seen > 0).sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
        p = np.where(seen > 0, seen, np.maximum(kinds, total == 0) * p) / np.maximum(total + kinds, 1)
    before = codes // SYMBOLS
    kinds, total = np.bincount(before, minlength=SYMBOLS**2), np.bincount(before, n, SYMBOLS**2)
    escape = np.where(kinds > 0, kinds / np.maximum(total + kinds, 1), 1)
    return Tree(codes, *(-np.log2(x).astype(np.float32) for x in (n / (total + kinds)[before], escape, p.ravel())))


def identify(docs: DataFrame, model: dict[str, Tree], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, bits) of every row.

    ``score`` is the probability of the predicted language, all being equally
    likely beforehand; ``bits`` the code length per byte. A text that is null
    or has no letter is ``und`` with score 0, as is every text when the model
    has no language. Of languages with equal codes the first by name wins.
    Repeated rows get equal results.
    """
    trees = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, place = list(trees.value), np.zeros(SYMBOLS**3, np.int32)
        for b in blocks(batches, size=BLOCK_BYTES):
            texts = text_bytes(b["text"])
            codes, parts = _grams(texts)
            # Each language is asked once for every triple of the block.
            place[codes] = 1
            seen = np.flatnonzero(place)
            place[seen] = np.arange(len(seen))
            at = place[codes]
            place[seen] = 0
            bits = np.stack([np.add.reduceat(trees.value[x].costs(seen)[at], parts.ravel(), dtype=np.float64)[::2] for x in langs] or [np.zeros(len(texts))])
            best = bits.argmin(0)
            least = bits.min(0)
            score = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(0)
            known = np.array([bool(langs) and has_letter(t) for t in texts])
            yield pa.RecordBatch.from_arrays(
                [
                    b["id"],
                    pa.array([langs[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)]),
                    pa.array(np.where(known, score, 0.0)),
                    pa.array(np.where(known, least / np.maximum(parts[:, 1] - parts[:, 0], 1), 0.0)),
                ],
                ["id", "lang_pred", "score", "bits"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, lang_pred string, score double, bits double").withColumnRenamed("id", id_col)


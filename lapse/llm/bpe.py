"""Byte-level BPE: texts to token ids and back, exactly as repeated merging gives them.

A text is split into matches of a pattern, and each match is encoded alone. One
Aho-Corasick automaton over the tokens, their bytes read as Latin-1, gives the
longest token at every position of a match. Encoding takes that token, or a
shorter one where it does not fit its left neighbour, and steps back where none
does. Two tokens fit if merging their joined bytes ends in just these two; a
sequence is what merging gives exactly when all neighbours fit. That question
is asked once for a pair and remembered. No position is entered twice after it
failed, so the time grows with the length of the match, however long it is.

The ranks have a fixed size, so they are sent to all workers; texts are encoded
where they lie.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import blocks, text_bytes

#: How the .tiktoken vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs and short matches remembered by a task before it starts anew.
REMEMBERED = 300_000
#: Longer matches are rarely repeated, so they are not remembered.
SHORT = 64
#: Bytes of text encoded together.
BLOCK_BYTES = 1_000_000


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a .tiktoken file, a line for each with its bytes in Base64 and its rank, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return tuple(ranks[k] for k in range(len(ranks)))


class Coder(dict):
    """Encodes the matches of one vocabulary, whose tokens are listed by rank; holds the short ones met so far, as 32-bit ids."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = PATTERN):
        super().__init__()
        self.tokens = tokens
        self.ranks = {t: k for k, t in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for k, t in enumerate(tokens):
            self.automaton.add_word(t.decode("latin-1"), (k, len(t)))
        self.automaton.make_automaton()
        self.sizes = [len(t) for t in tokens]
        #: By token, the longest one that it begins with; -1 for a single byte.
        self.shorter = [next((self.ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ranks), -1) for t in tokens]
        self.fitting: dict[int, bool] = {}  # by left token * number of tokens + right token

    def merged(self, data: bytes) -> list[bytes]:
        """Merge neighbours whose joined bytes have the lowest rank, the first of equals, until none is a token."""
        rank, none = self.ranks.get, len(self.tokens)
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while joined and (least := min(joined)) < none:
            at = joined.index(least)
            parts[at : at + 2] = [self.tokens[least]]
            del joined[at]
            if at:
                joined[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = rank(parts[at] + parts[at + 1], none)
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side in an encoded match."""
        if len(self.fitting) >= REMEMBERED:
            self.fitting.clear()
        a, b = self.tokens[left], self.tokens[right]
        found = self.fitting[left * len(self.tokens) + right] = self.merged(a + b) == [a, b]
        return found

    def encode_match(self, data: bytes) -> array:
        if data in self.ranks:
            return array("i", [self.ranks[data]])
        longest = array("i", [-1]) * (len(data) + 1)
        for end, (token, size) in self.automaton.iter(data.decode("latin-1")):
            longest[end - size + 1] = token  # longer ones end later
        sizes, shorter, fitting, count = self.sizes, self.shorter, self.fitting, len(self.tokens)
        out, at, open_at = array("i"), 0, bytearray(b"\1") * (len(data) + 1)
        token, before = longest[0], -1
        while at < len(data):
            while token >= 0:
                if open_at[at + sizes[token]]:
                    fits = before < 0 or fitting.get(before * count + token)
                    if fits or fits is None and self.fits(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += sizes[token]
                before, token = token, longest[at]
            elif out:  # nothing fits here: shorten the token before
                open_at[at] = 0
                at -= sizes[out.pop()]
                before, token = out[-1] if out else -1, shorter[before]
            else:
                raise ValueError("the vocabulary lacks single bytes of the text")
        return out

    def __missing__(self, match: str) -> bytes:
        ids = self.encode_match(match.encode()).tobytes()
        if len(match) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a whole text; bytes that are no UTF-8 count as U+FFFD."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text.decode("utf-8", "replace")))), np.int32)


@lru_cache(maxsize=1)
def _coder(tokens: tuple[bytes, ...], pattern: str) -> Coder:
    """A worker's coder, kept from task to task."""
    return Coder(tokens, pattern)


def encode(docs: DataFrame, tokens: tuple[bytes, ...], pattern: str = PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens) of every row: the ids of the text's tokens in order, an empty array for a null or empty text.

    Repeated rows are encoded each. No special tokens are used: their names
    in a text are text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value, pattern)
        for b in blocks(batches, size=BLOCK_BYTES):
            ids = [coder.encode(t) for t in text_bytes(b["text"])]
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            yield pa.RecordBatch.from_arrays([b["id"], pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))], ["id", "tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokens: tuple[bytes, ...], tokens_col: str = "tokens", out_col: str = "text") -> DataFrame:
    """Every row with ``out_col`` added: the bytes that its token ids stand for, none for a null array."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(shared.value), np.uint8)
        size = np.array([len(t) for t in shared.value], np.int64)
        begin = np.cumsum(size) - size
        for b in batches:
            texts = []
            for ids in b[tokens_col]:
                ids = np.asarray(ids.values) if ids.is_valid else np.empty(0, np.int32)
                part = []
                for own in np.split(ids, range(1 << 20, len(ids), 1 << 20)):
                    n = size[own]
                    part.append(data[np.repeat(begin[own] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes())
                texts.append(b"".join(part))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.binary())], [*b.schema.names, out_col])

    return encoded.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + f", `{out_col}` binary")

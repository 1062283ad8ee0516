"""Spelling variants: words one edit apart, and the common word that each leads to.

Inserting or deleting a letter changes a word's letter counts by one in total,
replacing one by two at most. So words one edit apart lie close together as
points with a coordinate for each letter. K-d trees over the points of each
word length cut the space into cells. A word is looked up in the trees of its
own length and of the next, in the cells whose box lies within reach. Only words
that meet in a cell are compared, by letter counts first and then letter by
letter.

The upper splits of the trees come from a sample of the words and are the same
for all tasks; they deal the words out. Each task grows the trees further for
the cells it gets. Where the splits lie changes the work, never the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import blocks, text_bytes
from lapse.store import write_snapshot

MIN_LETTERS, MIN_COUNT = 6, 5
#: A word is a variant of a near one that occurs at least this many times as often.
RATIO = 5
#: Different words counted together in a task before they are sent.
GATHER = 500_000
#: Words of the sample that the upper splits come from, and how many words a cell should hold.
SAMPLE, CELL = 50_000, 4000
#: Words that a leaf holds in the end, and words looked up together.
LEAF, BLOCK_ROWS = 8, 1000
#: Coordinates: one for each letter from a to z, and a few that all other letters share.
PLACES = 32

#: Letters counted at a coordinate; further ones bring words closer together, never apart.
MANY = 60

_PLACE = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) of every run of at least ``min_letters`` letters up to U+00FF, A to Z in lower case. Null texts have none."""
    runs = re.compile(rf"[a-zÀ-ÿ]{{{min_letters},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        found: Counter[str] = Counter()
        for b in blocks(batches):
            for text in text_bytes(b["text"]):
                found.update(runs.findall(text.lower().decode("utf-8", "replace")))
            if len(found) >= GATHER:
                yield sent()
                found.clear()
        yield sent()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """A row of character codes for each word, zeros after its end."""
    width = max(map(len, words), default=1)
    return np.frombuffer(b"".join(w.encode("latin-1").ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)


def points(codes: np.ndarray) -> np.ndarray:
    """Letter counts of the words in ``codes``."""
    row, place = np.nonzero(codes)
    flat = np.bincount(row * PLACES + _PLACE[codes[row, place]], minlength=len(codes) * PLACES)
    return np.minimum(flat, MANY).astype(np.int8).reshape(-1, PLACES)


@dataclass
class Tree:
    """Nodes of a k-d tree: points with more than ``cut`` at ``place`` go to the node after ``child``, others to it. Leaves have no place (-1)."""

    place: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    def leaf_of(self, at: np.ndarray) -> np.ndarray:
        """The leaf that each point lies in."""
        node, rows = np.zeros(len(at), np.int64), np.arange(len(at))
        while len(rows := rows[self.place[node[rows]] >= 0]):
            own = node[rows]
            node[rows] = self.child[own] + (at[rows, self.place[own]] > self.cut[own])
        return node

    def within(self, at: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf whose box is at most ``reach`` from the point, all coordinates' distances added."""
        row, node, off = np.arange(len(at)), np.zeros(len(at), np.int64), np.zeros(at.shape, np.int8)
        rows, leaves = [], []
        while len(row):
            inner = self.place[node] >= 0
            rows.append(row[~inner])
            leaves.append(node[~inner])
            row, node, off = row[inner], node[inner], off[inner]
            place, cut, every = self.place[node], self.cut[node], np.arange(len(row))
            value, parts = at[row, place], []
            for side, apart in ((0, value - cut), (1, cut + 1 - value)):
                there = off.copy()
                there[every, place] = np.maximum(off[every, place], apart)
                near = there.sum(1, dtype=np.int16) <= reach
                parts.append((row[near], self.child[node[near]] + side, there[near]))
            row, node, off = map(np.concatenate, zip(*parts, strict=True))
        return np.concatenate([*rows, row]), np.concatenate([*leaves, node])


def grow(at: np.ndarray, most: int) -> Tree:
    """A tree that halves the points where they differ most until a leaf holds ``most`` of them, or equal ones."""
    place, cut, child, todo = [-1], [0], [0], [(0, np.arange(len(at)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= most:
            continue
        own = at[rows]
        by = int(own.var(0).argmax())
        least, greatest = int(own[:, by].min()), int(own[:, by].max())
        if least == greatest:
            continue
        place[node], cut[node], child[node] = by, min(int(np.median(own[:, by])), greatest - 1), len(place)
        right = own[:, by] > cut[node]
        todo += [(len(place), rows[~right]), (len(place) + 1, rows[right])]
        place += [-1, -1]
        cut += [0, 0]
        child += [0, 0]
    return Tree(np.array(place), np.array(cut), np.array(child))


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in each row of ``a`` and ``b`` are one edit apart; those in ``b`` are as long or one letter longer."""
    same = a == b[:, : a.shape[1]]
    if b.shape[1] == a.shape[1]:
        return (~same).sum(1) == 1
    after = (a == b[:, 1:])[:, ::-1]
    return np.logical_and.accumulate(same, 1).sum(1) + np.logical_and.accumulate(after, 1).sum(1) >= a.shape[1]


def near_pairs(members: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``asked``, row of ``members``) of the words one edit apart. Members have one length, the words asked for one length not greater."""
    at, looked = points(members), points(asked)
    reach = 2 if members.shape[1] == asked.shape[1] else 1
    tree = grow(at, LEAF)
    leaf = tree.leaf_of(at)
    order = leaf.argsort(kind="stable")
    begin = np.searchsorted(leaf[order], np.arange(len(tree.place) + 1))
    found = [np.empty((0, 2), np.int64)]
    for first in range(0, len(asked), BLOCK_ROWS):
        row, there = tree.within(looked[first : first + BLOCK_ROWS], reach)
        many = begin[there + 1] - begin[there]
        row = np.repeat(row + first, many)
        member = order[np.arange(len(row)) + np.repeat(begin[there] - np.cumsum(many) + many, many)]
        near = np.abs(looked[row] - at[member]).sum(1, dtype=np.int16) <= reach
        row, member = row[near], member[near]
        near = _one_edit(asked[row], members[member])
        found.append(np.stack([row[near], member[near]], 1))
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of different words in (word, n) that are one edit apart."""
    spark = words.sparkSession
    total = words.count()
    sample = [r["word"] for r in words.orderBy(F.xxhash64("word")).select("word").limit(SAMPLE).collect()]
    most = max(1, CELL * len(sample) // max(total, 1))
    trees = {n: grow(points(letters([w for w in sample if len(w) == n])), most) for n in {len(w) for w in sample}}
    whole = grow(np.zeros((0, PLACES), np.int8), 1)  # one leaf, for lengths that the sample lacks
    shared = spark.sparkContext.broadcast(trees)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (whole.slice(i, 10_000) for whole in batches for i in range(0, whole.num_rows, 10_000)):
            words, size = b["word"].to_pylist(), np.array([len(w) for w in b["word"].to_pylist()])
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                at = points(letters([words[i] for i in own]))
                tree = shared.value.get(n, whole)
                parts = [(own, tree.leaf_of(at), n, True)]
                for longer, reach in ((0, 2), (1, 1)):
                    row, leaf = shared.value.get(n + longer, whole).within(at, reach)
                    parts.append((own[row], leaf, n + longer, False))
                for row, leaf, length, member in parts:
                    pick = b.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), length, np.int32)), pa.array(leaf), pa.array(np.full(len(row), member)), pick["word"], pick["n"]],
                        ["length", "leaf", "member", "word", "n"],
                    )

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        words, n = np.array(cell["word"].to_pylist(), object), cell["n"].to_numpy()
        is_member, size, length = cell["member"].to_numpy(), np.array([len(w) for w in words]), cell["length"][0].as_py()
        own = np.flatnonzero(is_member)
        out = []
        for asked in (np.flatnonzero(~is_member & (size == length)), np.flatnonzero(~is_member & (size == length - 1))):
            if len(own) and len(asked):
                row, member = near_pairs(letters(words[own].tolist()), letters(words[asked].tolist()))
                out.append((asked[row], own[member]))
                if size[asked[0]] < length:
                    out.append((own[member], asked[row]))
        a, b = (np.concatenate([np.empty(0, np.int64), *(x[k] for x in out)]) for k in (0, 1))
        return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": pa.array(n[b], pa.int64())})

    dealt = words.select("word", "n").mapInArrow(deal, "length int, leaf long, member boolean, word string, n long")
    return dealt.groupBy("length", "leaf").applyInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms ends. Each round follows as many links as all rounds before."""
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = found.select(F.col("word").alias("root"), F.col("root").alias("far"))
        found = found.join(on, "root", "left").select("word", F.coalesce("far", "root").alias("root"), F.col("far").isNotNull().alias("moved")).checkpoint()
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with ``min_letters`` letters or more that occurs ``min_count`` times.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them (of equals the first by code points)
    if it occurs ``ratio`` times as often as the word, else null; ``root`` is
    where the forms of forms end, the word itself if it has none. Null and
    empty texts have no words; repeated rows count as often as they occur.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms never lead back")
    words = write_snapshot(count_words(docs, text_col, min_letters).where(F.col("n") >= min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = write_snapshot(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")
        ),
        "near-words",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

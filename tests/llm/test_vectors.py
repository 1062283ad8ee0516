"""Vector codes against comparing every part with every entry. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from lapse.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, codes string"


def _coded(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    first = {}
    for i, v, _ in sorted((r for r in kept if r[0] is not None), key=lambda r: r[:2]):
        first.setdefault(i, v)
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[k * width : (k + 1) * width] for k in range(parts)]
    books = [list(b) for b in zip(*(cut(v) for v in list(first.values())[:entries]), strict=True)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            own = {}
            for _, v, _ in kept:
                own.setdefault(nearest(cut(v)[k], book)[1], []).append(cut(v)[k])
            books[k] = [[sum(c) // len(own[e]) for c in zip(*own[e], strict=True)] if e in own else book[e] for e in range(len(book))]
    found = []
    for i, v, label in kept:
        best = [nearest(p, b) for p, b in zip(cut(v), books, strict=True)]
        found.append((i, label, [k for _, k in best], sum(d for d, _ in best)))
    return found, books


def test_codes_equal_comparing_all_entries(spark):
    rng = random.Random(9)
    value = lambda: rng.choice([0.0, 0.5, -0.5, 0.001, -0.001, rng.gauss(0, 1)])  # many ties
    rows = [(k, [value() for _ in range(12)], rng.choice([0, 0, 1, None])) for k in range(150)]
    rows += rows[:10] + [(3, [value() for _ in range(12)], 1), (None, [value() for _ in range(12)], None)]
    rows += [(-1, None, 0), (-2, [], 0), (-3, [None] * 12, 0), (-4, [float("nan")] * 12, 0), (-5, [0.0] * 11 + [float("-inf")], 0)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    coded, books = vectors.encode_vectors(table, parts=4, entries=8)
    want, want_books = _coded(rows, 4, 8, vectors.ROUNDS)
    assert books.tolist() == want_books
    found = vectors.label_errors(coded).collect()
    total = {}
    for _, label, _, error in want:
        total[label] = total.get(label, 0) + error
    assert sorted(((r.vec_id, r.label, r.codes, r.error) for r in found), key=str) == sorted(want, key=str)
    assert all(r.label_error == total[r.label] for r in found)


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 0, "", "")], SCHEMA)
    coded, books = vectors.encode_vectors(none, parts=2)
    assert vectors.label_errors(coded).count() == 0 and books.size == 0
    coded, books = vectors.encode_vectors(spark.createDataFrame([(1, [1.0, -1.0], 0, "", "")], SCHEMA), parts=2)
    assert [(r.codes, r.error) for r in coded.collect()] == [([0, 0], 0)] and books.tolist() == [[[256]], [[-256]]]


def test_vectors_that_do_not_fit_are_refused(spark):
    for bad in ([1.0, 2.0, 3.0], [1e9, 0.0]):
        with pytest.raises(Exception, match="vectors must have one length|components must lie"):
            vectors.encode_vectors(spark.createDataFrame([(1, [1.0, 2.0], 0, "", ""), (2, bad, 0, "", "")], SCHEMA), parts=2)[0].collect()


def test_pruned_search_is_exact():
    rng = np.random.default_rng(5)
    entries = rng.integers(-300, 300, (64, 4))
    parts = np.concatenate([rng.integers(-300, 300, (3000, 4)), entries, (entries[:32] + entries[32:]) // 2])
    pivots = vectors.choose_pivots(entries, 4)
    apart = ((parts[:, None] - pivots) ** 2).sum(2)
    whole = ((parts[:, None] - entries) ** 2).sum(2)
    best, distance = vectors.nearest(parts, apart, entries, pivots)
    assert (best == whole.argmin(1)).all() and (distance == whole.min(1)).all()

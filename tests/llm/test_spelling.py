"""Spelling variants against trying every edit. Words and texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from lapse.llm import spelling


def _variants(count, ratio=5):
    letters = {c for w in count for c in w}
    near = {}
    for w in count:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))} | {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near[w] = [v for v in edits if v in count and v != w]
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        if best and count[best] >= ratio * count[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


@pytest.mark.parametrize("cell", [3, 4000])
def test_variants_equal_trying_every_edit(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    rng = random.Random(1)
    count = Counter()
    for _ in range(250):  # few letters, so that many words are near each other and some have equal letters
        count["".join(rng.choice("abéÀ") for _ in range(rng.randrange(6, 10)))] += rng.choice([1, 5, 6, 25, 30, 150, 800])
    count["z" * 300] = count["z" * 301] = 7
    count |= {"éééééésab": 6, "éééééésb": 40, "éééééés": 400}  # each leads to the next
    words = [w for w, n in count.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 700]) for i in range(0, len(words), 700)]
    texts[0] = texts[0].replace("a", "A").replace(" ", "-short- ", 9)
    rows = [(t,) for t in [*texts, None, "", "漢字漢字漢字漢字 123456789"]]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string").repartition(3)).collect()}
    assert got == _variants({w: n for w, n in count.items() if n >= 5})
    assert any(f and f != r for f, r, *_ in got.values())


def test_no_documents(nothing):
    assert spelling.spelling_variants(nothing).count() == 0


def test_no_point_within_reach_is_missed():
    rng = np.random.default_rng(2)
    at = rng.integers(0, 4, (500, spelling.PLACES)).astype(np.int8)
    tree = spelling.grow(at, 5)
    leaf = tree.leaf_of(at)
    for reach in (0, 1, 2, 40):
        found = set(zip(*(x.tolist() for x in tree.within(at[:50], reach)), strict=True))
        near = np.abs(at[:50, None].astype(int) - at[None]).sum(2) <= reach
        assert {(i, leaf[j]) for i, j in zip(*np.nonzero(near), strict=True)} <= found

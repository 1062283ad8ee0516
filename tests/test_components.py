"""Connected components against a plain union of sets, on small made-up graphs."""

import random

from lapse.operators.components import components


def _least(edges):
    label = {}
    for a, b in edges:
        label.setdefault(a, a), label.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            m = min(label[a], label[b])
            changed |= label[a] != m or label[b] != m
            label[a] = label[b] = m
    return label


def test_chain_star_and_random_links(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(900, i) for i in range(500, 560)]
    mixed = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
    edges = [e for e in chain + star + mixed if e[0] != e[1]]
    rng.shuffle(edges)
    got = components(spark.createDataFrame(edges + edges[:9] + [(7, 7)], "a long, b long")).collect()
    assert sorted((r.node, r.label) for r in got) == sorted(_least(edges).items())


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0

"""The choice among sequence lengths."""

import random

from lapse.llm import packing


def _cost(found):
    return sum(packing.sequence_cost(n) for n, _ in found)


def _least_cost(sizes):
    """Cost of the best of all ways to group the pieces."""
    of = [next((packing.sequence_cost(n) for n in packing.LENGTHS if n >= sum(s for i, s in enumerate(sizes) if group >> i & 1)), None) for group in range(1 << len(sizes))]
    best = [0.0]
    for whole in range(1, 1 << len(sizes)):
        group, found = whole, []
        while group:
            if of[group] is not None and group & whole & -whole:
                found.append(best[whole ^ group] + of[group])
            group = (group - 1) & whole
        best.append(min(found))
    return best[-1]


def test_a_longer_sequence_is_opened_while_pieces_can_fill_it():
    assert [(n, len(pieces)) for n, pieces in packing.pack([900] * 8)] == [(4096, 4), (4096, 4)]
    assert [n for n, _ in packing.pack([900])] == [1024]


def test_packings_cost_little_more_than_the_best():
    rng = random.Random(1)
    ratios = []
    for _ in range(150):
        sizes = [rng.randrange(1, rng.choice([900, 4000, 8193])) for _ in range(rng.randrange(1, 8))]
        ratios.append(_cost(packing.pack(sizes)) / _least_cost(sizes))
    assert min(ratios) >= 1 - 1e-9 and max(ratios) < 1.25 and sum(ratios) / len(ratios) < 1.02

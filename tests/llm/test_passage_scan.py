"""Looking for passages costs little where texts only share single words with the items."""

from lapse.llm import contamination


class Counting:
    """An automaton that notes how many words it reads."""

    def __init__(self, automaton):
        self.automaton, self.read = automaton, 0

    def iter(self, words):
        self.read += len(words)
        return self.automaton.iter(words)


def test_only_stretches_like_an_item_are_read():
    item = [f"w{k}" for k in range(40)]
    known = contamination._prepare([("a", " ".join(item))], 13)
    known.automaton = counting = Counting(known.automaton)
    mixed = item[::-1] * 50  # every word is known, but none follows its neighbour in the item
    texts = [" ".join(w).encode() for w in ([], mixed, [*mixed, *item[5:20], *mixed], item[:12], item[12:])]
    counts, hits = contamination._find(texts, known)
    assert counts == [0, 2000, 4015, 12, 28]
    assert {(row, s, e) for row, found in hits.items() for s, e, _ in found} == {(2, 2000 + k, 2013 + k) for k in range(3)} | {(4, k, k + 13) for k in range(16)}
    assert counting.read < 100

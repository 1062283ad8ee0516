"""Blocklist words that names write with look-alike characters, hyphens or one typo.

Names and words are made plain alike before they are compared. A word with one
typo still has one of its halves unchanged, so an automaton that looks for halves
finds every place where a comparison letter by letter is worth it.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.screen import blocklist_flag, clean_blocklist, collect_words, stem_of

#: Characters that stand for others in disguised words.
LOOK_ALIKES = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Shorter plain words are not looked for, as they are or with a typo.
MIN_LOOK_ALIKE, MIN_TYPO = 4, 6


def plain(text: str) -> str:
    """The text without accents and hyphens, look-alike characters replaced."""
    return "".join(LOOK_ALIKES.get(c, c) for c in unicodedata.normalize("NFD", text) if c != "-" and unicodedata.category(c) != "Mn")


def _begins_within_one_edit(text: str, word: str) -> bool:
    """Whether some beginning of ``text`` turns into ``word`` by at most one inserted, deleted or replaced character."""
    same = next((i for i, (a, b) in enumerate(zip(text, word, strict=False)) if a != b), min(len(text), len(word)))
    rest = word[same:]
    return len(rest) <= 1 or text.startswith(rest[1:], same + 1) or text.startswith(rest[1:], same) or text.startswith(rest, same + 1)


class Finder:
    """Looks for plain words in plain stems."""

    def __init__(self, words: list[str]):
        import ahocorasick

        halves: dict[str, list[tuple[str, bool]]] = {}
        for word in words:
            half = len(word) // 2
            if len(word) >= MIN_LOOK_ALIKE:
                halves.setdefault(word, []).append((word, None))
            if len(word) >= MIN_TYPO:
                halves.setdefault(word[:half], []).append((word, True))
                halves.setdefault(word[half:], []).append((word, False))
        self.automaton = ahocorasick.Automaton()
        for part, uses in halves.items():
            self.automaton.add_word(part, (len(part), uses))
        self.automaton.make_automaton()
        self.any = bool(halves)

    def find(self, stem: str) -> dict[str, str]:
        """Kind of disguise by word found."""
        found: dict[str, str] = {}
        for end, (size, uses) in self.automaton.iter(stem) if self.any else ():
            for word, is_first in uses:
                if is_first is None:
                    found[word] = "look_alike"
                elif word in found:
                    continue
                elif is_first and _begins_within_one_edit(stem[end + 1 :], word[size:]) or not is_first and _begins_within_one_edit(stem[: end + 1 - size][::-1], word[: len(word) - size][::-1]):
                    found[word] = "typo"
        return found


def disguised_words(domains: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``id, name, word, kind`` for every plain blocklist word that an uncensored name hides.

    Names whose stem holds a cleaned word as it is are left to the screening.
    ``kind`` is 'look_alike' where the plain stem holds the plain word, and
    'typo' where it holds it with one character too many, too few or wrong.
    """
    words = collect_words(clean_blocklist(blocklist))
    shared = domains.sparkSession.sparkContext.broadcast(sorted({plain(w) for w in words}))
    rows = domains.where(F.col("name").isNotNull() & ~F.coalesce(blocklist_flag(words), F.lit(False))).select("id", "name", stem_of().alias("stem"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(shared.value)
        for b in batches:
            found = [(row, word, kind) for row, stem in enumerate(b["stem"].to_pylist()) for word, kind in sorted(finder.find(plain(stem)).items())]
            at = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays([b["id"].take(at), b["name"].take(at), pa.array([f[1] for f in found], pa.string()), pa.array([f[2] for f in found], pa.string())], ["id", "name", "word", "kind"])

    return rows.mapInArrow(run, "id decimal(20,0), name string, word string, kind string")


cloudpickle.register_pickle_by_value(sys.modules[__name__])

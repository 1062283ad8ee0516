"""Run-together names read as words, to tell real blocklist hits from those that arise where two words meet.

``whosexpert`` holds a blocked word only across the border of two harmless ones.
How likely a reading is comes from how often its words occur in a corpus of
texts. The corpus' vocabulary is never gathered: the parts of the names in
question are looked up in it with a join. A name has very many parts, which Spark's
size estimates leave out, so the joins ask for a sort-merge join; else Spark would
gather all parts in the driver to broadcast them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse import store
from lapse.operators.matches import blocklist_matches
from lapse.operators.screen import stem_of


def known_words(texts: DataFrame, col: str = "text") -> DataFrame:
    """(word, f): how often each run of letters occurs in the lower-cased texts. NULL texts have none."""
    words = texts.where(F.col(col).isNotNull()).select(F.explode(F.split(F.lower(col), r"[^\p{L}]+")).alias("word"))
    return words.where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("f"))


def reading_costs(text: str, costs: dict[str, float], letter: float) -> list[float]:
    """Least cost of reading the first 0, 1, 2, ... characters of ``text``.

    A reading cuts the text into known words at their costs, characters that
    are no letters at no cost, and unknown single letters at the cost ``letter``.
    """
    best = [0.0]
    longest = max(map(len, costs), default=1)
    for end in range(1, len(text) + 1):
        last = text[end - 1]
        least = best[-1] + (costs.get(last, letter) if last.isalpha() else 0.0)
        for start in range(max(0, end - longest), end - 1):
            cost = costs.get(text[start:end])
            if cost is not None:
                least = min(least, best[start] + cost)
        best.append(least)
    return best


def hit_costs(stem: str, words: list[str], costs: dict[str, float], letter: float) -> tuple[float, list[float]]:
    """(least cost of any reading of ``stem``, for each word that of readings with cuts at both ends of an occurrence)."""
    before = reading_costs(stem, costs, letter)
    after = reading_costs(stem[::-1], {w[::-1]: c for w, c in costs.items()}, letter)[::-1]
    hits = []
    for word in words:
        own = reading_costs(word, costs, letter)[-1]
        starts = [i for i in range(len(stem)) if stem.startswith(word, i)]
        hits.append(min(before[i] + own + after[i + len(word)] for i in starts))
    return before[-1], hits


def name_words(domains: DataFrame, blocklist: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, name, word, cost, hit_cost`` for every row with a name and every cleaned blocklist word in its stem.

    ``cost`` is the least cost of any reading of the stem, ``hit_cost`` that of
    readings in which the blocked word stands by itself. The further the second
    lies above the first, the likelier the hit is harmless. A word that is one
    in n of the texts' words costs ln(n).
    """
    found = blocklist_matches(domains, blocklist).where(F.size("words") > 0).select("id", "name", "words", stem_of().alias("stem"))
    found = store.write_snapshot(found, "name-words", "hits")
    vocabulary = store.write_snapshot(known_words(texts), "name-words", "vocabulary")
    total = float(vocabulary.agg(F.sum("f")).first()[0] or 1)
    stems = found.groupBy("stem").agg(F.first("words").alias("words"))
    parts = F.expr("flatten(transform(sequence(1, length(stem)), i -> transform(sequence(1, length(stem) - i + 1), n -> substring(stem, i, n))))")
    parts = stems.select("stem", F.explode(F.array_distinct(parts)).alias("word")).where(F.col("word").rlike(r"^\p{L}+$"))
    known = parts.join(vocabulary.hint("merge"), "word").groupBy("stem").agg(F.collect_list(F.struct("word", "f")).alias("known"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = math.log(total)
        for b in batches:
            rows = {"stem": [], "word": [], "cost": [], "hit_cost": []}
            for stem, words, parts in zip(*(b[c].to_pylist() for c in ("stem", "words", "known")), strict=True):
                cost, hits = hit_costs(stem, words, {p["word"]: math.log(total / p["f"]) for p in parts or []}, letter)
                for word, hit in zip(words, hits, strict=True):
                    for c, v in zip(rows, (stem, word, cost, hit), strict=True):
                        rows[c].append(v)
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("stem", pa.string()), ("word", pa.string()), ("cost", pa.float64()), ("hit_cost", pa.float64())]))

    costs = stems.join(known.hint("merge"), "stem", "left").mapInArrow(read, "stem string, word string, cost double, hit_cost double")
    return found.select("id", "name", "stem").join(costs.hint("merge"), "stem").select("id", "name", "word", "cost", "hit_cost")


cloudpickle.register_pickle_by_value(sys.modules[__name__])

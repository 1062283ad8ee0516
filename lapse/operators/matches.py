"""Which blocklist words a name holds: Aho-Corasick over name stems.

``censor_domains`` only needs a yes or no and stays in the JVM with one
pattern. Reports that need the words themselves (per-name matches, per-word
hit counts) run a multi-pattern automaton in a vectorized UDF: it finds every
word in one pass over each stem, where a join of names against words would
compare every pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lapse.operators.screen import clean_blocklist, collect_words, stem_of

MATCH_TYPE = T.StructType(
    [
        T.StructField("words", T.ArrayType(T.StringType())),
        T.StructField("token_words", T.ArrayType(T.StringType())),
    ]
)

_SEPARATORS = "-."


def find_words(stem: str, automaton) -> tuple[list[str], list[str]]:
    """Distinct words inside ``stem``, and those standing as whole tokens, both sorted."""
    found: set[str] = set()
    tokens: set[str] = set()
    for end, word in automaton.iter(stem):
        found.add(word)
        start = end - len(word) + 1
        left = start == 0 or stem[start - 1] in _SEPARATORS
        right = end == len(stem) - 1 or stem[end + 1] in _SEPARATORS
        if left and right:
            tokens.add(word)
    return sorted(found), sorted(tokens)


def _build(words: list[str]):
    import ahocorasick

    a = ahocorasick.Automaton()
    for w in words:
        a.add_word(w, w)
    a.make_automaton()
    return a


def _matcher(shared):
    @pandas_udf(MATCH_TYPE)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        auto = _build(shared.value) if shared.value else None
        for stems in batches:
            found = [([], []) if s is None or auto is None else find_words(s, auto) for s in stems]
            yield pd.DataFrame(found, columns=["words", "token_words"])

    # So marked, the plan runs it once for both of its fields and for tests on them.
    return match.asNondeterministic()


def blocklist_matches(domains: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per row with a name: id, name and the cleaned words in its stem (all and as tokens).

    The word list is bounded (see :func:`collect_words`) and reaches the
    executors as a broadcast variable; each task builds the automaton once.
    """
    words = collect_words(clean_blocklist(blocklist))
    m = _matcher(domains.sparkSession.sparkContext.broadcast(words))
    d = domains.where(F.col("name").isNotNull())
    return d.select("id", "name", m(stem_of("name")).alias("m")).select(
        "id", "name", F.col("m.words").alias("words"), F.col("m.token_words").alias("token_words")
    )


def censor_matches(domains: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Rows whose stem holds at least one cleaned word, with the words found."""
    return blocklist_matches(domains, blocklist).where(F.size("words") > 0)


def blocklist_hits(domains: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per cleaned word: rows it flags as a substring and as a whole token."""
    words = clean_blocklist(blocklist)
    found = blocklist_matches(domains, blocklist).select(F.explode("words").alias("word"), "token_words")
    hits = found.groupBy("word").agg(
        F.count(F.lit(1)).alias("substring_names"),
        F.count_if(F.array_contains("token_words", F.col("word"))).alias("token_names"),
    )
    return words.join(hits, "word", "left").select(
        "word",
        F.length("word").cast("int").alias("length"),
        F.coalesce("substring_names", F.lit(0)).cast("long").alias("substring_names"),
        F.coalesce("token_names", F.lit(0)).cast("long").alias("token_names"),
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Screening and lookups: the shortlist, the blocklist and exact-name probes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.names import name_stem
from lapse.schema import TLDS

# Words compiled into one pattern; a longer list becomes several.
PATTERN_WORDS = 50_000


def shortlist_condition(literal: bool = False, suffixes: list[str] = TLDS) -> Column:
    """valid = true, page_rank > 0, censored = false and an allowed suffix.

    Suffix tests are exact and case-sensitive. ``literal=True`` joins them with
    AND, which no name can satisfy; the default joins them with OR. A NULL in
    any tested column fails the row. ``available`` is not consulted.
    """
    tests = [F.col("name").endswith(s) for s in suffixes]
    suffix_ok = tests[0]
    for t in tests[1:]:
        suffix_ok = (suffix_ok & t) if literal else (suffix_ok | t)
    cond = (F.col("valid") == F.lit(True)) & (F.col("page_rank") > 0) & (F.col("censored") == F.lit(False)) & suffix_ok
    # As a filter a NULL test already drops the row; kept plain so it reaches the scan.
    return cond


def list_valid_domains(domains: DataFrame, literal: bool = False) -> DataFrame:
    """Names of qualifying rows, each once.

    The row tests run first, so they reach the Parquet scan as pushed filters,
    and only qualifying names are shuffled for the de-duplication.
    """
    return domains.where(shortlist_condition(literal)).select("name").distinct()


def valid_domains_view(spark: SparkSession, snapshot_view: str, view: str = "valid_domains") -> None:
    """Register ``view`` as SQL over the view ``snapshot_view``.

    Being SQL text over a named view, it follows whatever ``snapshot_view``
    points to when read: re-pointing the snapshot needs no re-registration.
    """
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {view} AS
        SELECT DISTINCT name FROM {snapshot_view}
        WHERE valid = true AND page_rank > 0 AND censored = false
          AND (endswith(name, '.com') OR endswith(name, '.net') OR endswith(name, '.org'))"""
    )


def lookup_domains(domains: DataFrame, probes: DataFrame, probe_col: str = "name") -> DataFrame:
    """Rows of ``domains`` whose name equals some probe exactly.

    A left semi join: each row appears once however often its name is probed,
    and NULL probes match nothing.
    """
    p = probes.select(F.col(probe_col).alias("name")).where(F.col("name").isNotNull())
    return domains.join(p, "name", "left_semi").select(*domains.columns)


def lookup_name(domains: DataFrame, name: str) -> DataFrame:
    """Rows whose name equals ``name`` exactly (a pushed-down equality filter)."""
    return domains.where(F.col("name") == F.lit(name))


# ---------------------------------------------------------------- blocklist

def load_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list from text files, one word per line, as column ``word``."""
    return spark.read.text(path).withColumnRenamed("value", "word")



def clean_blocklist(words: DataFrame, col: str = "word") -> DataFrame:
    """Trim spaces, tabs, CR and LF, lower-case, drop blanks and repeats."""
    w = F.lower(F.regexp_replace(F.col(col), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    return words.select(w.alias("word")).where(F.length("word") > 0).distinct()


def collect_words(words: DataFrame, min_len: int = 1) -> list[str]:
    """Bring a cleaned word list to the driver; it does not grow with the domain table."""
    return sorted(r.word for r in words.where(F.length("word") >= min_len).collect())


def _escape(ch: str) -> str:
    # Java regex: a backslash makes any ASCII non-alphanumeric character literal.
    if ch.isascii() and not ch.isalnum():
        return "\\" + ch
    return ch


def words_pattern(words: list[str]) -> str | None:
    """A prefix-factored (trie) alternation of the literal words, or None if empty.

    Factoring shares the work of common prefixes, which makes ``rlike`` over a
    large list several times faster than a flat alternation.
    """
    trie: dict = {}
    for w in words:
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}
    if not trie:
        return None

    def emit(node: dict) -> str:
        end = "" in node
        branches = [_escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if end:
            return "(?:" + body + ")?"
        return body

    return emit(trie)


def stem_of(name: str | Column = "name") -> Column:
    """Lower-cased name without its last '.' and what follows."""
    n = F.col(name) if isinstance(name, str) else name
    return name_stem(F.lower(n))


def blocklist_flag(words: list[str], mode: str = "substring", name: str = "name") -> Column:
    """True when a word occurs in the name's stem; False for an empty list.

    ``mode='token'`` requires the start or end of the stem, '-' or '.' on both
    sides of the word.
    """
    if mode not in ("substring", "token"):
        raise ValueError(f"unknown mode {mode!r}")
    flag = F.lit(False)
    for start in range(0, len(words), PATTERN_WORDS):
        pat = words_pattern(words[start : start + PATTERN_WORDS])
        if mode == "token":
            pat = "(?<![^.\\-])(?:" + pat + ")(?![^.\\-])"
        flag = flag | stem_of(name).rlike(pat)
    return flag


def censor_domains(
    domains: DataFrame, words: DataFrame, mode: str = "substring", min_len: int = 1
) -> DataFrame:
    """Set ``censored`` to whether a cleaned blocklist word occurs in the stem.

    The list is cleaned once, collected and compiled to patterns that every
    executor applies in the JVM; the domain table is never shuffled.
    """
    wl = collect_words(clean_blocklist(words), min_len=min_len)
    flag = F.coalesce(blocklist_flag(wl, mode), F.lit(False))
    return domains.withColumn("censored", F.when(F.col("name").isNotNull(), flag))

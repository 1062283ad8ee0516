"""Blocklist cleaning, the factored pattern and the word matcher agree with plain search."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapse.operators.matches import blocklist_matches
from lapse.operators.screen import censor_domains, clean_blocklist, words_pattern
from lapse.schema import conform_domains

WORDS = ["rod", "old", "hot ", "red-bolt", "g.ar", "HOT", "  ", "a+b", "(x", "[?]", "c$", "\\q"]


def domains(spark, names):
    return conform_domains(spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, name string"))


def words(spark, ws):
    return spark.createDataFrame([(w,) for w in ws], "word string")


def test_cleaning(spark):
    got = sorted(r.word for r in clean_blocklist(words(spark, WORDS + ["\tOld\r\n", ""])).collect())
    assert got == sorted({"rod", "old", "hot", "red-bolt", "g.ar", "a+b", "(x", "[?]", "c$", "\\q"})


def test_modes(spark):
    names = ["cold.com", "old-x.net", "gear.com", "g.ar.io", "hothouse.org", "x.red-bolt.com", "a+b.com", "zz[?].com", "nodot"]
    sub = {r.name: r.censored for r in censor_domains(domains(spark, names), words(spark, WORDS)).collect()}
    tok = {r.name: r.censored for r in censor_domains(domains(spark, names), words(spark, WORDS), mode="token").collect()}
    assert sub == {"cold.com": True, "old-x.net": True, "gear.com": False, "g.ar.io": True, "hothouse.org": True,
                   "x.red-bolt.com": True, "a+b.com": True, "zz[?].com": True, "nodot": False}
    assert tok == {"cold.com": False, "old-x.net": True, "gear.com": False, "g.ar.io": True, "hothouse.org": False,
                   "x.red-bolt.com": True, "a+b.com": True, "zz[?].com": False, "nodot": False}


def test_empty_list_flags_nothing(spark):
    out = censor_domains(domains(spark, ["a.com"]), words(spark, ["  "]))
    assert [r.censored for r in out.collect()] == [False]


alphabet = st.sampled_from(list("abo-.+(e") + ["\u00e9", "\u0301"])


@settings(max_examples=30, deadline=None)
@given(ws=st.lists(st.text(alphabet, min_size=1, max_size=4), max_size=8),
       ns=st.lists(st.text(alphabet, min_size=0, max_size=10), min_size=1, max_size=8))
def test_pattern_equals_substring_search(ws, ns):
    pat = words_pattern(sorted(set(ws)))
    for n in ns:
        want = any(w in n for w in ws)
        got = bool(re.search(pat, n)) if pat else False
        assert got == want, (ws, n, pat)


def test_matcher_agrees_with_censor(spark, sf001):
    from lapse import jobs

    d = jobs.table(spark, sf001, "domains")
    b = jobs.table(spark, sf001, "blocklist")
    m = {r.id: len(r.words) > 0 for r in blocklist_matches(d, b).collect()}
    c = {r.id: r.censored for r in censor_domains(d.where(F.col("name").isNotNull()), b).collect()}
    assert m == c
    mt = {r.id: len(r.token_words) > 0 for r in blocklist_matches(d, b).collect()}
    ct = {r.id: r.censored for r in censor_domains(d.where(F.col("name").isNotNull()), b, mode="token").collect()}
    assert mt == ct

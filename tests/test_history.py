"""Periods on the shortlist against a plain replay, and one row for all spellings of a domain. All rows are made up for the tests."""

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

import compare
from lapse.operators.merge import merge_spellings
from lapse.operators.periods import shortlist_periods
from lapse.operators.survival import drop_survival
from lapse.schema import DOMAINS

START = dt.datetime(2026, 1, 1)
CHECKS = "seq long, name string, available boolean, checked_at timestamp_ntz, checker string, detail string"


def _replayed(domains, edits, checks):
    state = {}
    for id_, name, _, valid, rank, censored in sorted(domains, key=lambda r: r[0]):
        if name is not None:
            state[name] = [valid, rank, censored]
    events = [(at, 0, seq, name, valid, rank) for seq, name, valid, rank, at in set(edits)]
    events += [(at, 1, seq, name, free, None) for seq, name, free, at, *_ in set(checks) if free is not None]
    by_name = {}
    for e in sorted(events, key=lambda e: e[:3]):
        by_name.setdefault(e[3], []).append(e)
    out = set()
    for name, (valid, rank, censored) in state.items():
        def listed():
            return bool(valid and (rank or 0) > 0 and censored is False and name.endswith((".com", ".net", ".org")))

        periods, since, on = [], None, listed()
        own = by_name.get(name, [])
        for k, (at, kind, _, _, v, r) in enumerate(own):
            valid = v
            if kind == 0:
                rank = r
            if k + 1 < len(own) and own[k + 1][0] == at:
                continue
            if listed() != on:
                if on:
                    periods.append((since, at))
                since, on = at, not on
        if on:
            periods.append((since, None))
        out |= {(name, k, a, b) for k, (a, b) in enumerate(periods, 1)}
    return out


@pytest.mark.parametrize("target_rows", [2, 10**6])
def test_periods_equal_a_replay(spark, target_rows):
    rng = random.Random(4)
    flag = lambda: rng.choice([True, True, False, None])
    names = ["a.com", "b.net", "c.org", "d.se", "e.com", "hot.com"]
    domains = [(i, n, None, flag(), rng.choice([None, 0, 2]), rng.choice([False, False, True, None])) for i, n in enumerate(names * 2 + [None])]
    domains.append((99, "hot.com", None, True, 3, False))
    pick = lambda: rng.choice([*names, "hot.com", "hot.com", "gone.com"])
    at = lambda: START + dt.timedelta(hours=rng.randrange(60))
    edits = [(i, pick(), flag(), rng.choice([None, 0, 1, 5]), at()) for i in range(60)]
    checks = [(i, pick(), flag(), at(), "dns", None) for i in range(200)]
    edits, checks = edits + edits[:5], checks + checks[:9]
    got = shortlist_periods(
        spark.createDataFrame(domains, "id int, name string, available boolean, valid boolean, page_rank int, censored boolean"),
        spark.createDataFrame(edits, "edit_seq long, name string, valid boolean, page_rank int, edited_at timestamp_ntz").withColumn("page_rank", F.col("page_rank").cast("decimal(18,3)")),
        spark.createDataFrame(checks, CHECKS),
        target_rows,
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_replayed(domains, edits, checks), key=str)


def _table(spark, *rows):
    return spark.createDataFrame(rows, "id int, name string, available boolean, valid boolean, page_rank int, censored boolean").select(*[F.col(f.name).cast(f.dataType) for f in DOMAINS])


def test_spellings_of_a_domain_make_one_row(spark):
    composed, apart = unicodedata.normalize("NFC", "café.com"), unicodedata.normalize("NFD", "CAFÉ.com")
    domains = _table(spark, (1, "Abc.com", True, None, 7, None), (2, "ABC.com", None, True, None, False), (3, composed, False, False, 1, True), (4, apart, None, None, 2, None), (5, None, True, True, 9, True), (6, " x\t.com", True, None, None, None))
    checks = spark.createDataFrame(
        [(1, "abc.COM", False, START, "dns", None), (2, "aBc.com", True, START, "dns", None), (3, "abc.com", None, START + dt.timedelta(1), "dns", None), (4, "new.com", True, START, "dns", None)], CHECKS
    )
    got = merge_spellings(domains, checks)
    found = {r.name: (r.available, r.valid, None if r.page_rank is None else int(r.page_rank), r.censored) for r in got.collect()}
    assert found == {"abc.com": (True, True, 7, False), composed: (False, False, 2, True), " x\t.com": (True, None, None, None)}
    assert compare.rows_of(merge_spellings(got, checks)) == compare.rows_of(got)
    shouted = domains.withColumn("name", F.translate("name", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    assert compare.rows_of(merge_spellings(shouted, checks)) == compare.rows_of(got)


def test_survival_of_drops(spark):
    day = lambda k: START + dt.timedelta(days=k, hours=5)
    rows = [("a.com", 0), ("a.com", 10), ("b.com", 0), ("c.com", 0), ("d.com", 3), ("nodot", 0), (None, 0), ("e.com", None)]
    rows = spark.createDataFrame([(n, None if k is None else day(k)) for n, k in rows], "name string, dropped_at timestamp_ntz")
    # a.com: taken after 2 days, then again 1 day after its second drop; b.com: free for 2 days at least; c.com: taken after 4 days
    seen = [("a.com", 2, False), ("a.com", 3, True), ("a.com", 11, False), ("b.com", 2, True), ("c.com", 1, True), ("c.com", 4, False), ("c.com", 4, True), ("d.com", 1, False), ("nodot", 0, False)]
    checks = spark.createDataFrame([(i, n, free, day(k), "dns", None) for i, (n, k, free) in enumerate(seen)], CHECKS)
    got = {(r.suffix, r.day): (r.at_risk, r.taken, round(r.survival, 9)) for r in drop_survival(rows, checks).collect()}
    assert got == {(".com", 1): (4, 1, 0.75), (".com", 2): (3, 1, 0.5), (".com", 4): (1, 1, 0.0), (None, 0): (1, 1, 0.0)}

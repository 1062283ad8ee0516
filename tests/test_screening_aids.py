"""Readings, disguises and checkers' errors against plain calculations. Names, words, texts and checks are made up for the tests."""

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapse.operators.disguises import Finder, disguised_words, plain
from lapse.operators.readings import name_words
from lapse.operators.reliability import cases, checker_reliability


def _names(spark, *names):
    return spark.createDataFrame(list(enumerate(names)), "id int, name string").withColumn("id", F.col("id").cast("decimal(20,0)"))


def _words(spark, *words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def _readings(text, f, total):
    """(cuts, cost) of every way to cut the text."""
    if not text:
        return [((0,), 0.0)]
    found = []
    for n in range(1, len(text) + 1):
        piece = text[:n]
        if n == 1 and not piece.isalpha():
            cost = 0.0
        elif piece in f or n == 1:
            cost = math.log(total / f.get(piece, 1))
        else:
            continue
        found += [((0, *(c + n for c in cuts)), cost + rest) for cuts, rest in _readings(text[n:], f, total)]
    return found


def test_readings_equal_all_ways_to_cut(spark):
    texts = ["Whose expert? The expert's EXCHANGE, whose sex", "change is the change é x-ray the the the", None, "", "pert sexy whos e4e"]
    f = Counter(w for t in texts if t for w in re.findall(r"[^\W\d_]+", t.lower()))
    names = ["whosexpert.com", "the-sexchange.net", "Sex.org", "sexsex.com", "4sexé.com", "harmless.com", None, "sexpert", "q7exp.com"]
    blocked = ["sex", " SEX", "exp", "-sex", "", "xyz"]
    got = name_words(_names(spark, *names), _words(spark, *blocked), spark.createDataFrame([(t,) for t in texts], "text string"))
    found = {(int(r.id), r.word): (r.cost, r.hit_cost) for r in got.collect()}
    want = {}
    for k, name in enumerate(names):
        stem = (name or "").lower().rsplit(".", 1)[0]
        for word in {"sex", "exp", "-sex"}:
            places = [i for i in range(len(stem)) if stem.startswith(word, i)]
            if places:
                ways = _readings(stem, f, f.total())
                want[k, word] = (min(c for _, c in ways), min(c for cuts, c in ways if any(i in cuts and i + len(word) in cuts for i in places)))
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert found[0, "sex"][1] > found[0, "sex"][0] and found[2, "sex"][1] == found[2, "sex"][0]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_disguises_equal_comparing_every_part():
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abi") for _ in range(rng.randrange(2, 9))) for _ in range(60)})
    finder = Finder(words)
    for _ in range(400):
        stem = "".join(rng.choice("abio") for _ in range(rng.randrange(0, 14)))
        want = {w: "look_alike" for w in words if len(w) >= 4 and w in stem}
        for w in words:
            if len(w) >= 6 and w not in want and any(_distance(stem[i:j], w) == 1 for i in range(len(stem)) for j in range(i, len(stem) + 1)):
                want[w] = "typo"
        assert finder.find(stem) == want


def test_names_with_disguised_words(spark):
    names = ["c4s1no-club.com", "CAS-INO.net", "casino.com", "my-casno.com", "cásìno.org", None, "caino4.com", "harmless.com", "casinó"]
    got = disguised_words(_names(spark, *names), _words(spark, "Casino", "casino ", "pok", "")).collect()
    assert plain("casino") == "casino"
    assert {(int(r.id), r.word, r.kind) for r in got} == {(0, "casino", "look_alike"), (1, "casino", "look_alike"), (3, "casino", "typo"), (4, "casino", "look_alike"), (6, "casino", "typo"), (8, "casino", "look_alike")}
    assert disguised_words(_names(spark, *names), _words(spark)).count() == 0


def test_error_rates_are_recovered(spark):
    rng = random.Random(6)
    errs = {"a": (0.05, 0.1), "b": (0.2, 0.02), "c": (0.1, 0.3), "d": (0.02, 0.05)}
    start, rows, truth = dt.datetime(2026, 1, 1), [], {}
    for k in range(6000):
        truth[f"n{k}"] = free = rng.random() < 0.6
        for checker, (false_free, false_taken) in errs.items():
            said = rng.random() >= false_taken if free else rng.random() < false_free
            rows += [(f"n{k}", not said, start, checker), (f"n{k}", said, start + dt.timedelta(hours=2), checker), (f"n{k}", None, start + dt.timedelta(hours=3), checker)]
    rows += [("alone", True, start, "e"), ("alone", False, start + dt.timedelta(1), "a")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq long, name string, available boolean, checked_at timestamp_ntz, checker string")
    out = checker_reliability(cases(table))
    got = {r.checker: r for r in out.result.collect()}
    assert got.keys() == errs.keys() and all(r.cases == 6000 for r in got.values())
    for checker, rates in errs.items():
        assert (got[checker].false_free, got[checker].false_taken) == pytest.approx(rates, abs=0.025)
    right = [(r.p_free > 0.5) == truth[r.name] for r in out.sides["cases"].collect()]
    assert len(right) == 6000 and sum(right) / 6000 > 0.97
    assert checker_reliability(cases(table.limit(0))).result.count() == 0

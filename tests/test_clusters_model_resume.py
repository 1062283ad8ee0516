"""Typo clusters against brute force, model quality on held-out checks, resumable ingest."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import compare
from lapse import jobs, store
from lapse.operators.model import availability_model, roc_auc
from lapse.operators.typos import typo_clusters
from lapse.plans import ingest
from lapse.plans.resume import committed, ingest_resume, quarantine
from lapse.schema import conform_domains


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_clusters(names):
    names = sorted({n for n in names if n and "." in n})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by = defaultdict(list)
    for n in names:
        i = n.rfind(".")
        by[n[i:]].append((n[:i], n))
    for group in by.values():
        for i in range(len(group)):
            for j in range(i + 1, len(group)):
                if one_edit(group[i][0], group[j][0]):
                    a, b = find(group[i][1]), find(group[j][1])
                    parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for n in names:
        comp[find(n)].append(n)
    return {(n, min(g), len(g)) for g in comp.values() if len(g) > 1 for n in g}


def test_typo_clusters_small_cases(spark):
    names = ["abc.com", "abd.com", "abdd.com", "xbdd.com", "abc.net", "a.com", "b.com", "ab.com", "é.com", "e.com", "zz", "ba.com"]
    d = conform_domains(spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, name string"))
    got = {(r.name, r.cluster, r.size) for r in typo_clusters(d).collect()}
    assert got == brute_clusters(names)


def test_typo_clusters_on_table(spark, sf01):
    d = jobs.table(spark, sf01, "domains")
    got = {(r.name, r.cluster, r.size) for r in typo_clusters(d).collect()}
    assert got == brute_clusters([r.name for r in d.select("name").collect()])


def test_model_ranks_held_out_checks(spark, sf01):
    checks = jobs.table(spark, sf01, "checks")
    m = availability_model(checks, jobs.table(spark, sf01, "domains"))
    assert m.where((F.col("p_available") < 0) | (F.col("p_available") > 1)).count() == 0
    later = checks.dropDuplicates(["seq"]).where(
        F.col("available").isNotNull() & (F.col("checked_at") >= F.lit("2026-06-01 00:00:00").cast("timestamp_ntz"))
    )
    scored = later.join(m.select("name", "p_available").distinct(), "name").select(
        F.col("available").alias("y"), F.col("p_available").alias("p")
    )
    assert roc_auc(scored) >= 0.70


def test_resume_equals_one_pass(spark, sf01, scratch):
    pages = jobs.table(spark, sf01, "listing_pages")
    domains = jobs.table(spark, sf01, "domains")
    ingest_resume(spark, pages, domains, scratch, stop_after=1)
    ingest_resume(spark, pages, domains, scratch, stop_after=1)
    final = ingest_resume(spark, pages, domains, scratch)
    one = ingest.ingest_listing(pages, domains, strict=False, write=False)
    assert compare.rows_of(final)[1] == compare.rows_of(one.result)[1]
    q = quarantine(spark, scratch)
    assert compare.rows_of(q)[1] == compare.rows_of(one.sides["quarantine"])[1]


def test_resume_after_a_stop_between_commits(spark, sf01, scratch, monkeypatch):
    pages = jobs.table(spark, sf01, "listing_pages")
    domains = jobs.table(spark, sf01, "domains")
    write, written = store.write_text, []

    def stops(spark, path, text):
        if len(written) == 2:
            raise RuntimeError("stopped")
        write(spark, path, text)
        written.append(path)

    monkeypatch.setattr(store, "write_text", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest_resume(spark, pages, domains, scratch)
    monkeypatch.undo()
    final = ingest_resume(spark, pages, domains, scratch)
    one = ingest.ingest_listing(pages, domains, strict=False, write=False)
    assert compare.rows_of(final)[1] == compare.rows_of(one.result)[1]
    assert compare.rows_of(quarantine(spark, scratch))[1] == compare.rows_of(one.sides["quarantine"])[1]
    assert len(committed(spark, scratch)) == pages.select("crawl_id").distinct().count()
    # One whole snapshot for all commits of the two runs.
    assert len(store.list_dir(spark, f"{scratch}/snapshots")) == 1


def test_resume_in_groups_equals_one_pass(spark, sf01, scratch):
    pages = jobs.table(spark, sf01, "listing_pages")
    domains = jobs.table(spark, sf01, "domains")
    ingest_resume(spark, pages, domains, scratch, stop_after=2, crawls_per_commit=2)
    final = ingest_resume(spark, pages, domains, scratch, crawls_per_commit=2)
    one = ingest.ingest_listing(pages, domains, strict=False, write=False)
    assert compare.rows_of(final)[1] == compare.rows_of(one.result)[1]
    assert compare.rows_of(quarantine(spark, scratch))[1] == compare.rows_of(one.sides["quarantine"])[1]

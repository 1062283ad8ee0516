"""Approximate answers stay within their stated bounds of the exact ones."""

import math
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapse import jobs
from lapse.operators.checks import dedup_seq


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def test_distinct_names_within_five_percent(spark, data_dir):
    rows = jobs.table(spark, data_dir, "listing_rows")
    exact = {r.crawl_id: r.n for r in rows.where(F.col("name").isNotNull()).groupBy("crawl_id").agg(F.countDistinct("name").alias("n")).collect()}
    approx = {r.crawl_id: r.approx_names for r in jobs.approx_distinct_names(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    doubled = jobs.sightings.approx_distinct_names(rows.unionByName(rows))
    assert {r.crawl_id: r.approx_names for r in doubled.collect()} == approx


def test_rank_quantiles_within_bounds(spark, data_dir):
    rows = dedup_seq(jobs.table(spark, data_dir, "listing_rows").where(F.col("page_rank").isNotNull() & ~F.isnan("page_rank")))
    ranks = {}
    for r in rows.select("crawl_id", "page_rank").collect():
        ranks.setdefault(r.crawl_id, []).append(r.page_rank)
    got = {r.crawl_id: r for r in jobs.approx_rank_quantiles(spark, data_dir).collect()}
    assert set(got) == set(ranks)
    for crawl, vals in ranks.items():
        vals.sort()
        n = len(vals)
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            exact = vals[max(0, math.ceil(q * n) - 1)]
            est = getattr(got[crawl], col)
            close = abs(est - exact) <= 0.02 * abs(exact)
            pos_exact = vals.index(exact)
            pos_est = min(range(n), key=lambda i: abs(vals[i] - est))
            assert close or (est in vals and abs(pos_est - pos_exact) <= 0.01 * n), (crawl, q, est, exact)


def test_heavy_names_bounds(spark, data_dir):
    c = dedup_seq(jobs.table(spark, data_dir, "checks"))
    total = c.count()
    counts = {r.name: r.n for r in c.groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.name: r.approx_checks for r in jobs.approx_heavy_names(spark, data_dir).collect()}
    assert all(n in got for n, k in counts.items() if k >= 0.01 * total)
    assert all(counts[n] >= 0.009 * total and abs(v - counts[n]) <= 0.02 * counts[n] for n, v in got.items())

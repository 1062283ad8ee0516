"""The filter of n-gram counts has room for every corpus and is asked part by part."""

import numpy as np
from pyspark.sql import functions as F

from lapse.llm import filters, ngrams


def test_filter_grows_with_the_corpus_and_stays_exact(spark):
    # Made up: 400,000 different numbers as words.
    docs = spark.range(400).select("id", F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(999)), lambda k: (F.col("id") * 1000 + k).cast("string"))).alias("text"))
    size = lambda model: sum(len(p.value) for p in model.parts)
    small, large = ngrams.train(docs.where("id < 40")), ngrams.train(docs)
    assert size(large) >= 4 * size(small) and size(large) * 8 >= filters.ROOM * 800_000
    unseen = np.random.default_rng(3).integers(0, 2**64, 200_000, np.uint64)
    assert (filters.highest_levels(large.parts, filters.keys_of(unseen)) > 0).mean() < 1 / 200


def test_parts_score_as_the_whole_filter(docs, monkeypatch):
    whole = ngrams.train(docs)
    monkeypatch.setattr(filters, "PART_BYTES", 1 << 16)
    parts = ngrams.train(docs)
    assert len(whole.parts) == 1 < len(parts.parts) and all(len(p.value) <= 1 << 16 for p in parts.parts)
    scores = lambda model: {r.doc_id: r.score for r in ngrams.score(docs, model).collect()}
    assert scores(parts) == scores(whole)

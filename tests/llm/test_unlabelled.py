"""Corpora without language labels."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_unlabelled_documents_with_letters_are_kept(spark, docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.drop_unreadable(spark, unlabelled, "")
    assert {r.doc_id for r in left.collect()} == set(texts) - {49, 50, 51, 55}

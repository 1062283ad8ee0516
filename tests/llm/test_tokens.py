"""Byte-level BPE against the public tokenizer library, on texts made up for the tests."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from lapse.llm import bpe, jobs


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(tokens):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})


def test_every_text_is_encoded_as_the_library_does(docs, texts, tokens, encoding):
    both = docs.unionByName(docs.where("doc_id < 3"))
    found = bpe.decode(bpe.encode(both, tokens), tokens).collect()
    assert len(found) == len(texts) + 3
    for r in found:
        assert r.tokens == encoding.encode_ordinary(texts[r.doc_id] or "")
        assert r.text.decode() == (texts[r.doc_id] or "")


def test_joined_pieces_of_many_scripts(tokens, encoding):
    rng, coder = random.Random(3), bpe.Coder(tokens)
    pieces = [*"abxyzé漢字가😀=-_1'", "thes", "ing", "er", "  ", "\n", "\r\n\t", "'ll", "<|endoftext|>", " ", "́"]
    for k in range(1500):
        text = "".join(rng.choice(pieces[: 5 + k % len(pieces)]) for _ in range(rng.randrange(60)))
        assert coder.encode(text.encode()).tolist() == encoding.encode_ordinary(text)


def test_long_matches_without_a_space(tokens, encoding):
    rng, coder = random.Random(4), bpe.Coder(tokens)
    for text in ("a" * 50_001, " " * 50_000, "".join(rng.choice("etaoin") for _ in range(50_000))):
        assert coder.encode(text.encode()).tolist() == encoding.encode_ordinary(text)


def test_forgetting_changes_nothing(tokens, encoding, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    coder, text = bpe.Coder(tokens), "Forgetful coders encode qwzrx and xrzwq and qwzrx alike. " * 3
    assert coder.encode(text.encode()).tolist() == encoding.encode_ordinary(text) and len(coder) <= 3


def test_no_rows_and_null_tokens(nothing, docs, tokens):
    assert bpe.decode(bpe.encode(nothing, tokens), tokens).count() == 0
    null = docs.limit(1).select(F.lit(None).cast("array<int>").alias("tokens"), F.lit(1).alias("n"))
    assert [tuple(r) for r in bpe.decode(null, tokens).collect()] == [(None, 1, bytearray())]


def test_digests(spark, sf001, encoding):
    import hashlib

    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = jobs.encode_texts(spark, sf001).collect()
    assert len(found) == len(docs)
    for r in found:
        ids = encoding.encode_ordinary(docs[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()

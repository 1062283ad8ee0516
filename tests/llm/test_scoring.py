"""Language, fluency, quality, contamination, personal data, packing and the pipeline."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapse.llm import contamination, language, ngrams, packing, personal, quality


def test_language_of_held_out_texts(spark, sf01, docs, nothing):
    given = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.train(given.where("doc_id % 4 != 1"))
    held = given.where("doc_id % 4 = 1")
    right = language.identify(held, model).join(held, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {49, 50, 51, 55}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.identify(nothing, model).count() == 0
    assert language.identify(docs.limit(3), {}).where("lang_pred = 'und'").count() == 3


def test_fluency_baseline_and_gain(docs, texts, nothing):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"] for i, t in texts.items()}
    count = Counter(w for i, t in tokens.items() if i % 3 for w in t)
    total = sum(count.values())
    model = ngrams.train(docs.where("doc_id % 3 != 0"))
    assert (model.tokens, model.words) == (total, len(count))
    rows = ngrams.score(docs, model).collect()
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in count for w in t))
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t))
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert ngrams.score(docs, ngrams.train(nothing)).where("score > 0").count() == 0


def test_rare_words_are_joined_not_broadcast(docs, monkeypatch):
    monkeypatch.setattr(ngrams, "COMMON", 20)
    model = ngrams.train(docs)
    assert len(model.common.value[0]) <= 20
    assert ngrams.score(docs, model).where("n_known != n_tokens").count() == 0


def test_quality_of_held_out_texts(spark, docs):
    good, bad = "plain words in a calm line ", "BUY!! NOW!! $$$ "
    rows = spark.createDataFrame([(i, (bad if i % 3 == 0 else good) * (1 + i % 7), int(i % 3 > 0)) for i in range(240)], "doc_id long, text string, label int")
    net = quality.train(rows.where("doc_id < 160"), rows.where("doc_id < 160").drop("text"))
    got = quality.score(rows.where("doc_id >= 160"), net).join(rows, "doc_id")
    assert got.where((F.col("score") >= 0.5) != (F.col("label") == 1)).count() == 0
    assert quality.score(docs, net).where("score between 0 and 1").count() == docs.count()


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_contamination(spark, docs, texts, block_chars):
    items = {"a": texts[54][200:700], "b": "one", "c": None, "d": "", "e": texts[3].upper()}
    got = {r.doc_id: r for r in contamination.find_passages(docs, spark.createDataFrame(list(items.items()), "item_id string, text string"), block_chars=block_chars).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for name, text in items.items():
            u = split(text)
            for part in {tuple(u[k : k + 13]) for k in range(max(1, len(u) - 12) if u else 0)}:
                for k in range(len(w) - len(part) + 1):
                    if tuple(w[k : k + len(part)]) == part:
                        hit |= set(range(k, k + len(part)))
                        found.add(name)
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(w), len(hit), sorted(found))
        assert sum(len(split(t[s.start : s.end])) for s in got[i].spans) == len(hit)


def test_personal_data(spark):
    # All names, numbers and addresses are made up for this test.
    seeds = [(i, f"Please reach me at user{i}@mail.example.com today") for i in range(12)]
    odd = [(20, None), (21, ""), (22, "ips 1.2.3.4.5 300.1.1.1 card 4111 1111 1111 1111 call +1 (319) 555-5132."), (23, "reach me at user7(at)example, thanks"), (24, "Version 2.0 é\x01 a@b.c"), (25, "1" * 5000)]
    got = {r.doc_id: r for r in personal.find_personal_data(spark.createDataFrame(seeds + odd, "doc_id long, text string")).collect()}
    plain = lambda spans: [tuple(s) for s in spans]
    assert plain(got[3].base) == [("email", 19, 41)] == plain(got[3].spans)
    assert plain(got[22].base) == [("ip", 4, 11), ("card", 29, 48), ("phone", 54, 71)]
    assert plain(got[23].base) == [] and plain(got[23].spans) == [("email", 12, 28)]
    assert plain(got[24].base) == [("email", 15, 20)]
    assert not got[20].spans and not got[21].spans and not got[25].spans


def test_packing_holds_every_token_once(docs, texts, nothing):
    held = {}
    for r in packing.pack_sequences(docs).collect():
        assert r.used == sum(p.end - p.start for p in r.pieces) <= r.capacity in packing.LENGTHS
        assert not any(r.used <= n < r.capacity for n in packing.LENGTHS)
        for p in r.pieces:
            held.setdefault(p.doc_id, []).extend(range(p.start, p.end))
    assert {i: sorted(x) for i, x in held.items()} == {i: list(range(len((t or "").encode()) + 1)) for i, t in texts.items()}
    assert packing.pack_sequences(nothing).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.columns == docs.columns and 0.6 * docs.count() < left.count() <= docs.count(), name
        docs = left.checkpoint()
    packed = corpus_pipeline.run(spark, sf001)
    assert {r[0] for r in packed.select(F.explode("pieces.doc_id")).distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}

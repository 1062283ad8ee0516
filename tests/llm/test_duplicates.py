"""Copies, near copies and repeated passages against plain comparisons of all texts."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from lapse.llm import exact, repeats, simhash, suffixes


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies_and_later_batches(spark, docs, texts):
    index = exact.create_index(spark)
    got = {r.doc_id: r for r in exact.deduplicate(docs, index).collect()}
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, t in same.items():
        group = [j for j, u in same.items() if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group), len(group), min(group) == i)
    later = docs.where("doc_id in (7, 8)").unionByName(docs.where("doc_id = 9").select("*").withColumn("text", F.lit("new text")))
    again = {r.doc_id: (r.keep_id, r.kept) for r in exact.deduplicate(later.withColumn("doc_id", F.col("doc_id") + 100), index).collect()}
    assert again == {107: (7, False), 108: (8, False), 109: (109, True)}


def test_near_copies(docs, texts):
    def bits(text):
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: bits(t) for i, t in texts.items()}
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            label[a] = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component) for r in got} == {i: (prints[i], label[i]) for i in prints}


def test_every_close_pair_of_fingerprints_shares_an_anchor():
    import numpy as np

    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 2000, np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    sets = []
    for x in (a, b):
        rows, anchor = simhash.anchors(x)
        assert np.bincount(rows).max() <= 34
        sets.append(set(zip(rows.tolist(), anchor.tolist(), strict=True)))
    assert {i for i, _ in sets[0] & sets[1]} == set(range(len(a)))


def test_full_anchors_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 5)
    rows = [(k, (1 << k % 20) | (1 << (k * 7) % 20)) for k in range(60)]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fingerprint long")).collect()
    reached, grown = {0}, True
    while grown:
        grown = {x for r in links for x in (r.a, r.b) if {r.a, r.b} & reached} - reached
        reached |= grown
    assert reached == set(range(60))


def test_repeated_passages_are_removed_once(docs, texts):
    first = {}
    for i in sorted(texts):
        w = _words(texts[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for r in repeats.remove_repeats(docs).collect():
        w = _words(texts[r.doc_id])
        out = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(out), " ".join(x for j, x in enumerate(w) if j not in out))


def _covered(texts, size):
    """Per id and partner, the words inside runs of ``size`` words that link the two."""
    owners = {}
    for i, t in texts.items():
        w = _words(t)
        for k in range(len(w) - size + 1):
            owners.setdefault(tuple(w[k : k + size]), set()).add(i)
    out = {}
    for i, t in texts.items():
        w = _words(t)
        for k in range(len(w) - size + 1):
            having = owners[tuple(w[k : k + size])]
            if len(having) > 1:
                partner = max(having) if i == min(having) else min(having)
                out.setdefault((i, partner), set()).update(range(k, k + size))
    return out


def _found(docs):
    """The same from the operator; passages with one partner must neither overlap nor touch."""
    got = {}
    for r in suffixes.shared_passages(docs).collect():
        assert r.n_words == r.end - r.start >= 50 and r.partner != r.doc_id
        assert not got.setdefault((r.doc_id, r.partner), set()) & set(range(r.start, r.end + 1))
        got[r.doc_id, r.partner] |= set(range(r.start, r.end))
    return got


@pytest.mark.parametrize("group", [100_000, 3])
def test_long_shared_passages(spark, texts, monkeypatch, group):
    monkeypatch.setattr(suffixes, "GROUP", group)
    # Made up: texts that share only the end, only the start, or a middle of 49 to 66 words.
    passage = " ".join(f"p{k}" for k in range(66))
    more = dict(texts)
    for k in range(40):
        w = passage.split()
        piece = w[k % 17 :] if k % 2 else w[: 66 - k % 18]
        more[100 + k] = " ".join([f"a{k}", f"b{k}", *piece, f"c{k}", f"d{k}"])
    docs = spark.createDataFrame(list(more.items()), "doc_id long, text string").repartition(3)
    assert _found(docs) == _covered(more, 50)


@pytest.mark.parametrize("group", [100_000, 2])
def test_passages_side_by_side_keep_their_own_partners(spark, monkeypatch, group):
    monkeypatch.setattr(suffixes, "GROUP", group)
    p, q, r = (" ".join(f"{name}{k}" for k in range(60)) for name in "pqr")
    texts = {0: r, 1: p, 2: f"{p} {q}", 3: f"{r} {q}", 4: "again and " * 60, 5: "and again " * 70}
    found = _found(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert found == _covered(texts, 50)
    assert found[2, 3] == found[3, 2] == set(range(60, 120))


def test_empty_table(spark, nothing):
    assert exact.deduplicate(nothing, exact.create_index(spark)).count() == 0
    for found in (simhash.near_duplicates(nothing), repeats.remove_repeats(nothing), suffixes.shared_passages(nothing)):
        assert found.count() == 0


def test_very_common_anchors_are_matched_alike(docs, monkeypatch):
    want = sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "COMMON", 3)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == want

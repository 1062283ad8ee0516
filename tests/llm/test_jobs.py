"""The corpus jobs, with their splits and digests, against plain calculations on the made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from lapse.llm import jobs

SPACE = r"[\x20\x09-\x0D]+"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _held_out(i, parts, rest):
    return zlib.crc32(str(i).encode()) % parts == rest


@pytest.fixture(scope="module")
def corpus(spark, docs, texts, tmp_path_factory):
    """(folder of the tables, texts by id, benchmark by id), with personal data that is made up for the test."""
    more = {60: "Write to Ann.B+c@mail.example.org, or a@b.c. Call +44 (20) 7946-0958 or +1 23", 61: "4111 1111 1111 1111 and 4111-1111-1111-1112 at 10.0.0.255 not 10.0.0.256 or 1.2.3.4.5"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 3 else "de") for i, t in (texts | more).items()]
    docs.sparkSession.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = {"q1": " ".join(_words(texts[41])[25:60]), "q10": "One!", "q2": None, "q3": "never seen anywhere"}
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts | more, items


def _rows(found, texts):
    rows = {r.doc_id: r for r in found.collect()}
    assert rows.keys() == texts.keys()
    return rows


def test_fluency(spark, corpus):
    folder, texts, _ = corpus
    tokens = {i: [*_words(_lower(t)), "\n"] for i, t in texts.items()}
    count = Counter(w for i, own in tokens.items() if not _held_out(i, 7, 2) for w in own)
    total, kinds = sum(count.values()), len(count)
    for i, r in _rows(jobs.score_fluency(spark, folder), texts).items():
        base = sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (_held_out(i, 7, 2), len(tokens[i]), sum(w in count for w in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_personal_data(spark, corpus):
    folder, texts, _ = corpus
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    for i, r in _rows(jobs.find_personal_data(spark, folder), texts).items():
        base = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, texts[i] or "") if ok(m[0])]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(b[0] == k for b in base) for k in kinds)
        listed = [f"{k}:{a}:{b}" for k, a, b in base]
        assert r.base_sha256 == _sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}


def test_groups_of_copies(spark, corpus):
    folder, texts, _ = corpus
    same = {i: re.sub(SPACE, " ", t or "") for i, t in texts.items()}
    for i, r in _rows(jobs.group_exact_duplicates(spark, folder), texts).items():
        group = [j for j in same if same[j] == same[i]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(group), len(group), min(group) == i, _sha(same[i]))
    for i, r in _rows(jobs.group_near_duplicates(spark, folder), texts).items():
        w = _words(_lower(texts[i]))
        h = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        assert r.fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)):016x}" and r.component_id <= i


def test_contamination(spark, corpus):
    folder, texts, items = corpus
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    for i, r in _rows(jobs.find_contamination(spark, folder), texts).items():
        own, hit, found = words(texts[i]), set(), set()
        for item, text in items.items():
            w = words(text)
            size = min(13, len(w))
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
            at = [k for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in windows]
            found |= {item} if at else set()
            hit |= {j for k in at for j in range(k, k + size)}
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(own), len(hit), len(found), _sha(",".join(sorted(found))))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_predictions(spark, corpus):
    folder, texts, _ = corpus
    for i, r in _rows(jobs.identify_language(spark, folder), texts).items():
        assert r.held_out == _held_out(i, 4, 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i] or "")) and r.lang_pred in ("de", "en", "und")
    for i, r in _rows(jobs.score_quality(spark, folder), texts).items():
        assert r.held_out == _held_out(i, 3, 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_remaining_words(spark, corpus):
    folder, texts, _ = corpus
    for i, r in _rows(jobs.remove_repeated_passages(spark, folder).where(F.col("n_removed") == 0), {i: t for i, t in texts.items() if i not in range(41, 49)}).items():
        assert r.kept_sha256 == _sha(" ".join(_words(texts[i])))

import random

import pytest

WORDS = "the of and on river stone café über machine light under every seven window garden paper".split()


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "ed", str(rng.randrange(9))]) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Texts by id, made up for the tests: prose, copies, near copies, shared passages and odd ones."""
    rng = random.Random(5)
    out = {i: _prose(rng, rng.randrange(5, 160)) for i in range(40)}
    passage = _prose(rng, 70)
    for i in range(40, 46):
        out[i] = f"{_prose(rng, 20)} {passage} {_prose(rng, 15)}"
    out[46], out[47], out[48] = out[7], out[7].replace(" ", " \t\n"), out[40] + " end"
    out |= {49: None, 50: "", 51: " \n\t ", 52: "one", 53: "x" * 30_000, 54: _prose(rng, 9000), 55: "!!! 123 ...", 56: "\x01 a\x00b \x01", 57: "ÀÉ ß 漢字"}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with columns whose names the operators use themselves."""
    rows = [(i, t, "x", i, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, fingerprint long, n long").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)

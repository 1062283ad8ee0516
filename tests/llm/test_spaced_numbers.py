"""Numbers written in groups of digits are one identifier, as seeds and as finds."""

from lapse.llm import personal


def test_spaced_numbers_are_learned_and_reported_whole(spark):
    # All numbers are made up for this test.
    phones = [(i, f"Please ring me on +1 (487) 555-72{i:02} today") for i in range(12)]
    cards = [(20 + i, f"She paid with card {n} again") for i, n in enumerate(["4111 1111 1111 1111", "4012 8888 8888 1881", "5555 5555 5555 4444", "5105 1051 0510 5100", "4000 0000 0000 0002", "4242 4242 4242 4242"])]
    new = {40: ("Please ring me on ", "0171 555 0199", ", thanks"), 41: ("or ring me on ", "(0171) 555-0199", " 7pm"), 42: ("He paid; with card ", "4111 1111 1111 1112", "."), 43: ("ring me on ", "0171-555-0198", "")}
    rows = phones + cards + [(i, "".join(t)) for i, t in new.items()]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[3] == [("phone", 18, 35)]
    for i, (before, number, _) in new.items():
        assert got[i] == [("card" if i == 42 else "phone", len(before), len(before) + len(number))], i

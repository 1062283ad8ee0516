"""Learning where names stand, on pages made up for the tests."""

import datetime as dt

from lapse.functions.places import page_places
from lapse.operators.learned import learned_extraction


def _page(names, old=()):
    rows = "".join(f"<tr><td class='cell'><a class='Q7 x'> {n}\n</a></td><td class='rank'>7</td></tr>" for n in names)
    rows += "".join(f"<tr><td class='cell'><a class='gone'>{n}</a></td></tr>" for n in old)
    return f"<p class=t>Names</p><div id=box><table>{rows}<!-- <a class=q7>hidden.com</a> --></table><table><tr><td><a class=q7>ad.com</a></table></div>"


def test_places_of_a_text():
    found = {p["text"]: p["places"] for p in page_places(_page(["a&amp;<b>b</b>.com"]))}
    assert found["a&b.com"] == ["q7 first ", "q7 first box", "x first ", "x first box"]
    assert found["ad.com"] == ["q7 later ", "q7 later box"] and found["Names"] == ["t none "]
    assert "hidden.com" not in found and page_places(None) == []


def test_unknown_names_are_found_beside_known_ones(spark):
    at = dt.datetime(2026, 1, 1)
    pages = [("k", 1, _page(["a.com", "b.com", "new.com"], ["old.com"]), at), ("k", 1, _page(["a.com", "b.com", "new.com"], ["old.com"]), at), ("k", 2, _page(["c.com", "Neu é.com"]), at), ("k", 3, None, at), ("k", 4, "<p>down", at)]
    pages = spark.createDataFrame(pages, "crawl_id string, page_no int, html string, captured_at timestamp_ntz")
    names = spark.createDataFrame([("a.com",), ("b.com",), ("c.com",), ("old.com",), (None,)], "name string")
    want = [("k", 1, "a.com"), ("k", 1, "b.com"), ("k", 1, "new.com"), ("k", 2, "Neu é.com"), ("k", 2, "c.com")]
    assert sorted(map(tuple, learned_extraction(pages, names).collect())) == want
    assert learned_extraction(pages, names.limit(0)).count() == 0

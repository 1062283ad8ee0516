"""Where the texts of a page stand, told by what can be learned and looked up again on other pages.

A place is a class token of the element, the id of something around it, and
whether the element lies in the first table there, in a later one or in none.
Every element with a class stands at several such places.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lapse.functions import html_tree

#: Pages whose texts and places a task holds at once; they take many times the room of the pages.
PAGES = 50


def _texts(doc: html_tree.Node) -> dict[html_tree.Node, str]:
    """Text of every element with a class, without those that only wrap another one's text."""
    texts = {el: html_tree.text_content(el).strip(html_tree.ASCII_WS) for el in doc.iter() if el.attr("class")}
    wrappers = set()
    for el, text in texts.items():
        outer = el.parent
        while outer is not None:
            if texts.get(outer) == text:
                wrappers.add(outer)
            outer = outer.parent
    return {el: text for el, text in texts.items() if text and el not in wrappers}


def page_places(html: str | None) -> list[dict]:
    """Texts of a page with their places; markup, comments and white space at both ends are left out."""
    if html is None:
        return []
    doc = html_tree.parse(html)
    first_table: dict[html_tree.Node, html_tree.Node | None] = {}
    found = []
    for el, text in _texts(doc).items():
        around, tables, node = set(), [], el.parent
        while node is not None:
            if node.tag == "table":
                tables.append(node)
            ident = "" if node.parent is None else node.attr("id")
            if ident is not None:
                if node not in first_table:
                    first_table[node] = html_tree.first_tag(node, "table")
                side = "first" if first_table[node] in tables else "later" if tables else "none"
                around.add(f"{side} {ident}")
            node = node.parent
        found.append({"text": text, "places": sorted(f"{c} {a}" for c in html_tree.class_tokens(el) for a in around)})
    return found


def read_places(pages: DataFrame) -> DataFrame:
    """``crawl_id, page_no, text, places``: the texts of each page with their places."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES):
                b = batch.slice(start, PAGES)
                found = [(row, t) for row, html in enumerate(b["html"]) for t in page_places(html.as_py())]
                rows = pa.array([row for row, _ in found], pa.int64())
                texts = [pa.array([t[c] for _, t in found], kind) for c, kind in (("text", pa.string()), ("places", pa.list_(pa.string())))]
                yield pa.RecordBatch.from_arrays([b["crawl_id"].take(rows), b["page_no"].take(rows), *texts], ["crawl_id", "page_no", "text", "places"])

    pages = pages.select("crawl_id", "page_no", "html")
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("crawl_id", "page_no"))
    return pages.mapInArrow(run, f"{kinds}, text string, places array<string>")


cloudpickle.register_pickle_by_value(sys.modules[__name__])

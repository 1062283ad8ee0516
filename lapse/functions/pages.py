"""Reading captured listing pages: title, result names and pager, in one pass.

One vectorized (Arrow-batched) UDF parses each page once and returns
everything the listing operators need, so no operator parses a page twice.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lapse.functions import html_tree

# Element ids and the class that locate the parts of a listing page.
TITLE_ID = "exp-title-text-TILE_NS11"
TABLE_WRAPPER_ID = "tileTableTILE_NS11_wrapper"
PAGER_ID = "tileTableTILE_NS11_paginate"
NAME_CLASS = "exp-domain-link"
# Classes of the elements that state a name's facts, in the same table row.
FACTS = {"page_ranks": "field_pr", "drop_dates": "field_dropped", "statuses": "field_status"}
# The title a crawl of the wanted listing carries.
EXPECTED_TITLE = "Dropped Domains (PageRank > 0)"

_PAGE_NUMBER = re.compile(r"\+?0*([0-9]{1,5})")

PAGE_TYPE = T.StructType(
    [
        T.StructField("has_title", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("has_wrapper", T.BooleanType()),
        T.StructField("has_table", T.BooleanType()),
        T.StructField("names", T.ArrayType(T.StringType())),
        *(T.StructField(fact, T.ArrayType(T.StringType())) for fact in FACTS),
        T.StructField("last_page", T.IntegerType()),
        T.StructField("pager_error", T.StringType()),
    ]
)


def page_number(label: str) -> int | None:
    """An unsigned 16-bit page number: ASCII digits with at most one leading '+'."""
    m = _PAGE_NUMBER.fullmatch(label)
    return int(m[1]) if m and int(m[1]) <= 65535 else None


def _row_facts(name: html_tree.Node, seen: dict) -> dict:
    """The texts beside a name, from the nearest table row around it; None where there is none."""
    row = name.parent
    while row is not None and row.tag != "tr":
        row = row.parent
    if id(row) not in seen:
        cells = {}
        for el in row.iter() if row is not None else ():
            for fact, cls in FACTS.items():
                if fact not in cells and html_tree.has_class(el, cls):
                    cells[fact] = html_tree.collapse_ws(html_tree.text_content(el))
        seen[id(row)] = cells
    return seen[id(row)]


def read_page(
    html: str | None,
    title_id: str | None = TITLE_ID,
    wrapper_id: str | None = TABLE_WRAPPER_ID,
    pager_id: str | None = PAGER_ID,
    name_class: str = NAME_CLASS,
) -> dict:
    """Everything extraction needs from one page.

    ``names`` is the inner HTML of every element whose class holds
    ``name_class`` (ASCII case-insensitive) inside the first table of the
    wrapper, in document order; NULL when there is no such table. A container
    id of None reads the whole document as that container. The lists named in
    FACTS go with ``names``.
    """
    out = dict(
        has_title=False, title=None, has_wrapper=False, has_table=False,
        names=None, **dict.fromkeys(FACTS), last_page=None, pager_error=None,
    )
    if html is None:
        out["pager_error"] = "no_pager"
        return out
    doc = html_tree.parse(html)
    cls = name_class.lower()

    title_el = doc if title_id is None else html_tree.by_id(doc, title_id)
    if title_el is not None:
        out["has_title"] = True
        out["title"] = html_tree.collapse_ws(html_tree.text_content(title_el))

    wrapper = doc if wrapper_id is None else html_tree.by_id(doc, wrapper_id)
    if wrapper is not None:
        out["has_wrapper"] = True
        table = html_tree.first_tag(wrapper, "table")
        if table is not None:
            out["has_table"] = True
            found = [el for el in table.iter() if html_tree.has_class(el, cls)]
            out["names"] = [html_tree.inner_html(el) for el in found]
            rows: dict = {}
            for fact in FACTS:
                out[fact] = [_row_facts(el, rows).get(fact) for el in found]

    pager = doc if pager_id is None else html_tree.by_id(doc, pager_id)
    if pager is None:
        out["pager_error"] = "no_pager"
    else:
        ul = html_tree.first_tag(pager, "ul")
        if ul is None:
            out["pager_error"] = "no_list"
        else:
            nums = [page_number(html_tree.inner_html(el)) for el in ul.iter()]
            nums = [n for n in nums if n is not None]
            if nums:
                out["last_page"] = max(nums)
            else:
                out["pager_error"] = "no_number"
    return out


@pandas_udf(PAGE_TYPE)
def _read_pages(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_page(h) for h in html], columns=PAGE_TYPE.names)


def parse_page(html: str | Column = "html") -> Column:
    """The parsed-page struct of :data:`PAGE_TYPE` for an HTML column.

    Marked non-deterministic so that Catalyst keeps one UDF call per page
    even when several fields are used downstream.
    """
    h = F.col(html) if isinstance(html, str) else html
    return _read_pages_nd(h)


_read_pages_nd = _read_pages.asNondeterministic()

# Executors import nothing from this package: the parser travels with the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(html_tree)

"""Extraction from listing pages: names, pager, title and structural errors."""

from pyspark.sql import functions as F

from lapse import jobs
from lapse.functions.pages import page_number, read_page
from lapse.operators import listing as lst

# A listing page made up for the test from the selectors the site uses.
PAGE = """<span id="exp-title-text-TILE_NS11">Dropped Domains (PageRank &gt; 0)</span>
<div id="tileTableTILE_NS11_wrapper">
  <table>
    <tr><td><a class="exp-domain-link">alpha.com</a></td></tr>
    <tr><td><span class='x EXP-Domain-Link'>beta.net</span></td></tr>
    <tr><td><a class="exp-domain-link-old">skipped.com</a></td></tr>
    <!-- <tr><td><a class="exp-domain-link">comment.com</a></td></tr> -->
    <tr><td><a class="exp-domain-link"><b>gamma</b>.org</a></td></tr>
    <tr><td><a class="exp-domain-link">alpha.com</a></td></tr>
  </table>
  <table><tr><td><a class="exp-domain-link">second-table.com</a></td></tr></table>
  <div id="tileTableTILE_NS11_paginate">
    <ul><li><a>1</a></li><li><a>…</a></li><li><a>12</a></li>
        <li><a> 99</a></li><li><a>70000</a></li><li><a>Next</a></li></ul>
  </div>
</div>"""


def test_names_title_and_pager():
    p = read_page(PAGE)
    assert p["title"] == "Dropped Domains (PageRank > 0)"
    assert p["names"] == ["alpha.com", "beta.net", "<b>gamma</b>.org", "alpha.com"]
    assert p["last_page"] == 12 and p["pager_error"] is None


def test_page_number_labels():
    assert [page_number(x) for x in ["07", "+3", "0", "65535"]] == [7, 3, 0, 65535]
    assert [page_number(x) for x in ["Next", "…", "1,000", " 12", "70000", "++3", "-1", ""]] == [None] * 8


def test_inner_markup_and_white_space_are_kept():
    html = '<div id="tileTableTILE_NS11_wrapper"><table><tr><td><a class="exp-domain-link">\n  a &amp; b.com </a><i class="exp-domain-link">x<br>y</i>'
    assert read_page(html)["names"] == ["\n  a &amp; b.com ", "x<br>y"]


def test_truncated_page_keeps_what_was_read():
    html = '<div id="tileTableTILE_NS11_wrapper"><table><tr><td><a class="exp-domain-link">one.com</a><a class="exp-domain-link">tw'
    p = read_page(html)
    assert p["names"] == ["one.com", "tw"] and p["pager_error"] == "no_pager"


def test_pager_errors():
    assert read_page('<div id="tileTableTILE_NS11_paginate">x</div>')["pager_error"] == "no_list"
    assert read_page('<div id="tileTableTILE_NS11_paginate"><ul><li>Next</li></ul></div>')["pager_error"] == "no_number"


def test_unrelated_pages_give_no_names(spark, sf001):
    pages = jobs.table(spark, sf001, "pages").select(
        F.lit("web").alias("crawl_id"), F.col("page_id").cast("int").alias("page_no"), "html",
        F.current_timestamp().cast("timestamp_ntz").alias("captured_at"),
    )
    parsed = lst.parsed_pages(pages)
    assert lst.page_names(parsed).count() == 0
    assert parsed.count() == pages.select("page_no").distinct().count()


def test_crawl_names_order_and_title(spark):
    title = '<span id="exp-title-text-TILE_NS11">{}</span>'
    body = '<div id="tileTableTILE_NS11_wrapper"><table>{}</table></div>'
    link = '<tr><td><a class="exp-domain-link">{}</a></td></tr>'

    def page(t, names):
        return (title.format(t) if t else "") + body.format("".join(link.format(n) for n in names))

    rows = [
        ("c1", 2, page(None, ["c.com", "a.com"]), "2026-01-01 00:00:02"),
        ("c1", 1, page("Dropped  Domains (PageRank &gt; 0) ", ["b.com"]), "2026-01-01 00:00:01"),
        ("c1", 1, page("Dropped Domains (PageRank &gt; 0)", ["old.com"]), "2026-01-01 00:00:00"),
        ("c2", 1, page("dropped domains (pagerank > 0)", ["x.com"]), "2026-01-01 00:00:00"),
    ]
    pages = spark.createDataFrame(rows, "crawl_id string, page_no int, html string, captured_at string").withColumn(
        "captured_at", F.col("captured_at").cast("timestamp_ntz")
    )
    got = [(r.crawl_id, r.ord, r.page_no, r.name) for r in lst.crawl_names(lst.parsed_pages(pages)).orderBy("ord").collect()]
    assert got == [("c1", 1, 1, "b.com"), ("c1", 2, 2, "c.com"), ("c1", 3, 2, "a.com")]


def test_strict_ingest_voids_crawl_with_space_and_keeps_previous(spark, scratch):
    from lapse.plans.ingest import ingest_listing
    from lapse.schema import conform_domains

    link = '<tr><td><a class="exp-domain-link">{}</a></td></tr>'
    page = '<span id="exp-title-text-TILE_NS11">Dropped Domains (PageRank &gt; 0)</span><div id="tileTableTILE_NS11_wrapper"><table>{}</table></div>'
    rows = [("good", 1, page.format(link.format("g.com")), "2026-01-01 00:00:00"),
            ("bad", 1, page.format(link.format("ok.com") + link.format("b c.com")), "2026-01-02 00:00:00")]
    pages = spark.createDataFrame(rows, "crawl_id string, page_no int, html string, captured_at string").withColumn(
        "captured_at", F.col("captured_at").cast("timestamp_ntz"))
    prev_path = f"{scratch}/prev"
    conform_domains(spark.createDataFrame([(1, "old.com")], "id long, name string")).write.parquet(prev_path)
    prev = spark.read.parquet(prev_path)
    strict = ingest_listing(pages, prev, strict=True)
    assert sorted(r.name for r in strict.result.collect()) == ["g.com", "old.com"]
    assert {(r.crawl_id, r.reason) for r in strict.sides["failed_crawls"].collect()} == {("bad", "space")}
    lenient = ingest_listing(pages, prev, strict=False)
    assert sorted(r.name for r in lenient.result.collect()) == ["g.com", "ok.com", "old.com"]
    assert [(r.crawl_id, r.page_no, r.pos, r.name) for r in lenient.sides["quarantine"].collect()] == [("bad", 1, 2, "b c.com")]
    assert [r.name for r in spark.read.parquet(prev_path).collect()] == ["old.com"]


def test_truncation_follows_html5():
    pre = '<div id="tileTableTILE_NS11_wrapper"><table><tr><td><a class="exp-domain-link">one.com</a></td></tr><tr><td>'
    cases = {
        '<a class="exp-domain-link">x.com</a': ["one.com", "x.com"],
        '<a class="exp-domain-link" hr': ["one.com"],
        '<a class="exp-domain-link">x.com<': ["one.com", "x.com&lt;"],
        '<a class="exp-domain-link">x<!-- c': ["one.com", "x<!-- c-->"],
        '<!-- <a class="exp-domain-link">y.com</a> -': ["one.com"],
        '<a class="exp-domain-link">\r\n y.com\r</a>': ["one.com", "\n y.com\n"],
    }
    for tail, want in cases.items():
        assert read_page(pre + tail)["names"] == want, tail


def test_rendered_table_names_come_back(spark, sf01):
    """Spark renders listing pages from the snapshot's names; extraction gives them back in order."""
    from pyspark.sql import Window

    d = jobs.table(spark, sf01, "domains").where(F.col("name").isNotNull())
    k = F.row_number().over(Window.orderBy("id"))
    names = d.select("name", k.alias("k"))
    esc = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace("name", "&", "&amp;"), "<", "&lt;"), ">", "&gt;"), "\u00a0", "&nbsp;")
    cell = F.concat(F.lit('<tr><td><a class="exp-domain-link" href="/d/x">'), esc, F.lit("</a></td><td>1</td></tr>"))
    rows = names.select(
        ((F.col("k") - 1) / 100).cast("int").alias("p"), (F.col("k") - 1).alias("pos"), cell.alias("cell"), esc.alias("want")
    )
    head = '<html><body><span id="exp-title-text-TILE_NS11">Dropped Domains (PageRank &gt; 0)</span><div id="tileTableTILE_NS11_wrapper"><table><tbody>'
    tail = '</tbody></table><div id="tileTableTILE_NS11_paginate"><ul><li><a>1</a></li><li><a>Next</a></li></ul></div></div></body></html>'
    pages = rows.groupBy("p").agg(F.sort_array(F.collect_list(F.struct("pos", "cell"))).alias("cells")).select(
        F.lit("render").alias("crawl_id"),
        (F.col("p") + 1).alias("page_no"),
        F.concat(F.lit(head), F.array_join(F.col("cells.cell"), ""), F.lit(tail)).alias("html"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("captured_at"),
    )
    got = [r.name for r in lst.crawl_names(lst.parsed_pages(pages)).orderBy("ord").collect()]
    want = [r.want for r in rows.orderBy("pos").collect()]
    assert got == want


def test_content_misplaced_in_a_table_is_moved_before_it():
    html = ('<div id="tileTableTILE_NS11_wrapper"><table><a class="exp-domain-link">out.com</a>'
            '<tr><td><a class="exp-domain-link">in.com</a></td></tr></table></div>')
    assert read_page(html)["names"] == ["in.com"]

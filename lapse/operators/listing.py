"""Extraction from captured listing pages (``crawl_id, page_no, html, captured_at``).

Pages are de-duplicated per (crawl, page), parsed once by a vectorized UDF and
exploded to one row per name occurrence. A crawl passes when the title on its
lowest page is the expected one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.names import has_space
from lapse.functions.pages import EXPECTED_TITLE, parse_page


def parse_partitions(spark) -> int:
    """Partitions for parsing: the larger of the cluster's cores and the shuffle setting."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def latest_captures(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (crawl_id, page_no): the latest capture, then the smallest html.

    Groups hold a page and its retries, so the window never sees a large group.
    With ``partitions`` the pages are hash-partitioned into exactly that many
    parts first; the window then needs no further shuffle, and the parse that
    follows runs in that many tasks (an explicit count is never coalesced).
    """
    if partitions:
        pages = pages.repartition(partitions, "crawl_id", "page_no")
    w = Window.partitionBy("crawl_id", "page_no").orderBy(
        F.col("captured_at").desc(), F.col("html").asc_nulls_first()
    )
    return pages.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """De-duplicated pages with the parse result in column ``p`` (html dropped)."""
    cols = [c for c in ["crawl_id", "page_no", "captured_at"] if c in pages.columns]
    parts = parse_partitions(pages.sparkSession)
    return latest_captures(pages, parts).select(*cols, parse_page("html").alias("p"))


def parsed_pages_written(pages: DataFrame) -> DataFrame:
    """:func:`parsed_pages`, written once to the work folder and read back.

    Jobs with several consumers of the parse (titles, names, pager) read this
    small table instead of parsing every page again for each.
    """
    from lapse import store

    return store.write_version(parsed_pages(pages), store.new_path(pages.sparkSession, "parsed_pages"))


def crawl_titles(parsed: DataFrame, expected: str = EXPECTED_TITLE) -> DataFrame:
    """Per crawl: ``title_ok``, judged on its lowest page_no (NULL title fails)."""
    first = parsed.groupBy("crawl_id").agg(
        F.min(F.struct("page_no", F.col("p.title").alias("title"))).alias("_f")
    )
    ok = F.coalesce(F.col("_f.title") == F.lit(expected), F.lit(False))
    return first.select("crawl_id", ok.alias("title_ok"))


def page_names(parsed: DataFrame) -> DataFrame:
    """One row per name occurrence: crawl_id, page_no, pos (from 1 on the page), name."""
    return parsed.select(
        "crawl_id", "page_no", F.posexplode("p.names").alias("pos", "name")
    ).withColumn("pos", F.col("pos") + 1)


def number_in_crawl(occ: DataFrame) -> DataFrame:
    """Add ``ord``: the occurrence's number within its crawl, in page then page order.

    Offsets come from per-page counts (a window over at most 65,536 pages per
    crawl), so no window ever holds all names of a crawl.
    """
    per_page = occ.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("crawl_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offs = per_page.select(
        "crawl_id", "page_no", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off")
    )
    return occ.join(offs, ["crawl_id", "page_no"]).withColumn(
        "ord", (F.col("_off") + F.col("pos")).cast("long")
    ).drop("_off")


def crawl_names(parsed: DataFrame, expected: str = EXPECTED_TITLE) -> DataFrame:
    """Names of every passing crawl in page then document order, repeats kept."""
    titles = crawl_titles(parsed, expected).where("title_ok")
    occ = page_names(parsed).join(titles.select("crawl_id"), "crawl_id", "left_semi")
    return number_in_crawl(occ).select("crawl_id", "ord", "page_no", "name")


def listing_table(parsed: DataFrame, expected: str = EXPECTED_TITLE) -> DataFrame:
    """The listing as a table: every name occurrence with the rank, drop date and status beside it.

    A rank that is no plain number and a date that does not exist are NULL.
    """
    titles = crawl_titles(parsed, expected).where("title_ok")
    facts = F.arrays_zip("p.names", "p.page_ranks", "p.drop_dates", "p.statuses")
    occ = parsed.join(titles.select("crawl_id"), "crawl_id", "left_semi").select("crawl_id", "page_no", F.posexplode(facts).alias("pos", "f"))
    rank, dropped = F.col("f.page_ranks"), F.col("f.drop_dates")
    return number_in_crawl(occ.withColumn("pos", F.col("pos") + 1)).select(
        "crawl_id",
        "ord",
        "page_no",
        F.col("f.names").alias("name"),
        F.when(rank.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), rank.try_cast("double")).alias("page_rank"),
        F.when(dropped.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dropped.try_cast("date")).alias("dropped_on"),
        F.col("f.statuses").alias("status"),
    )


def passing_occurrences(parsed: DataFrame, expected: str = EXPECTED_TITLE) -> DataFrame:
    """Name occurrences (crawl_id, page_no, pos, name) of crawls that pass the title check."""
    titles = crawl_titles(parsed, expected).where("title_ok")
    return page_names(parsed).join(titles.select("crawl_id"), "crawl_id", "left_semi")


def last_page(parsed: DataFrame) -> DataFrame:
    """Per page: the largest page number in the pager, or the reason there is none."""
    return parsed.select(
        "crawl_id", "page_no", F.col("p.last_page").alias("last_page"), F.col("p.pager_error").alias("error")
    )


def page_errors(parsed: DataFrame) -> DataFrame:
    """One row per structural check a page fails."""
    checks = F.array(
        F.when(~F.col("p.has_title"), F.lit("no_title")),
        F.when(~F.col("p.has_wrapper"), F.lit("no_wrapper")),
        F.when(F.col("p.has_wrapper") & ~F.col("p.has_table"), F.lit("no_table")),
        F.col("p.pager_error"),
    )
    return parsed.select("crawl_id", "page_no", F.explode(checks).alias("error")).where(
        F.col("error").isNotNull()
    )


def crawl_audit(pages: DataFrame, parsed: DataFrame, expected: str = EXPECTED_TITLE) -> DataFrame:
    """Per crawl: captures, repeats, pager's last page, title verdict and name counts."""
    caps = pages.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.countDistinct("page_no").alias("pages"),
        F.max("page_no").alias("max_page_no"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
    )
    pager = parsed.groupBy("crawl_id").agg(F.max("p.last_page").alias("pager_last"))
    occ = page_names(parsed)
    names = occ.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("names"),
        F.countDistinct("name").alias("distinct_names"),
        F.count(F.when(has_space("name"), 1)).alias("spaced_names"),
    )
    titles = crawl_titles(parsed, expected)
    out = caps.join(pager, "crawl_id", "left").join(titles, "crawl_id", "left").join(
        names, "crawl_id", "left"
    )
    return out.select(
        "crawl_id",
        "captures",
        "pages",
        (F.col("captures") - F.col("pages")).alias("repeats"),
        "max_page_no",
        "pager_last",
        F.coalesce("title_ok", F.lit(False)).alias("title_ok"),
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        F.coalesce("distinct_names", F.lit(0)).cast("long").alias("distinct_names"),
        F.coalesce("spaced_names", F.lit(0)).cast("long").alias("spaced_names"),
        "first_captured",
        "last_captured",
    )


def crawl_order(pages: DataFrame) -> DataFrame:
    """Per crawl: its earliest capture, which orders crawls (ties by crawl_id)."""
    return pages.groupBy("crawl_id").agg(F.min("captured_at").alias("first_captured"))


def new_names(pages: DataFrame, parsed: DataFrame, domains: DataFrame) -> DataFrame:
    """Names of passing crawls that the snapshot lacks, with their first sighting."""
    occ = passing_occurrences(parsed).where(~has_space("name"))
    order = crawl_order(pages)
    occ = occ.join(order, "crawl_id")
    fresh = occ.join(domains.select("name").where(F.col("name").isNotNull()), "name", "left_anti")
    return fresh.groupBy("name").agg(
        F.min(F.struct("first_captured", "crawl_id")).alias("_f"),
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("crawl_id").alias("crawls"),
    ).select(
        "name",
        F.col("_f.crawl_id").alias("first_crawl_id"),
        F.col("_f.first_captured").alias("first_captured_at"),
        "sightings",
        "crawls",
    )


def crawl_overlap(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """How each passing crawl repeats the one before it: shared, new and vanished names."""
    titles = crawl_titles(parsed).where("title_ok").select("crawl_id")
    order = crawl_order(pages).join(titles, "crawl_id")
    w = Window.orderBy("first_captured", "crawl_id")
    seq = order.select("crawl_id", F.lag("crawl_id").over(w).alias("prev_crawl_id"))
    names = passing_occurrences(parsed).select("crawl_id", "name").distinct()
    # Each crawl's names, also filed under the crawl that follows it.
    nxt = names.join(seq.withColumnRenamed("crawl_id", "next_id"), names.crawl_id == F.col("prev_crawl_id")).select(
        F.col("next_id").alias("crawl_id"), "name", F.lit(True).alias("in_prev")
    )
    cur = names.withColumn("in_cur", F.lit(True))
    both = cur.join(nxt, ["crawl_id", "name"], "full_outer")
    counts = both.groupBy("crawl_id").agg(
        F.count(F.when(F.col("in_cur"), 1)).alias("names"),
        F.count(F.when(F.col("in_cur") & F.col("in_prev"), 1)).alias("shared"),
        F.count(F.when(F.col("in_cur") & F.col("in_prev").isNull(), 1)).alias("new_names"),
        F.count(F.when(F.col("in_cur").isNull() & F.col("in_prev"), 1)).alias("gone"),
    )
    return seq.join(counts, "crawl_id", "left").select(
        "crawl_id",
        "prev_crawl_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["names", "shared", "new_names", "gone"]],
    )

"""Loading crawls and facet rows into the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse import store
from lapse.functions.names import has_space, round_rank
from lapse.operators.checks import dedup_seq
from lapse.operators.listing import crawl_titles, page_names, parsed_pages_written
from lapse.operators.merge import latest_per_key, upsert_domains
from lapse.operators.records import check_names, make_domains, snapshot
from lapse.plans.outcome import Outcome


def crawl_records(occ: DataFrame) -> DataFrame:
    """Records of loaded name occurrences: one per name, available, no rank.

    Every occurrence of a name gives the same record, so which one wins does
    not matter; ``distinct`` collapses them map-side.
    """
    names = occ.select("name").distinct()
    return make_domains(names, available=True, page_rank=None)


def split_crawls(parsed: DataFrame, strict: bool = True):
    """Occurrences to load, quarantined occurrences and failed crawls.

    Strict mode voids a whole crawl that holds a name with a space; lenient
    mode sets only those names aside. Crawls failing the title check load
    nothing in either mode.
    """
    titles = crawl_titles(parsed)
    occ = page_names(parsed).join(titles, "crawl_id")
    passing = occ.where("title_ok").drop("title_ok")
    spaced = passing.where(has_space("name"))
    failed_title = titles.where(~F.col("title_ok")).select(
        "crawl_id", F.lit("title").alias("reason")
    )
    if strict:
        void = spaced.select("crawl_id").distinct()
        load = passing.join(void, "crawl_id", "left_anti")
        failed = failed_title.unionByName(void.select("crawl_id", F.lit("space").alias("reason")))
        quarantine = spaced.select("crawl_id", "page_no", "pos", "name", F.lit("space").alias("reason"))
    else:
        load = passing.where(~has_space("name"))
        failed = failed_title
        quarantine = spaced.select("crawl_id", "page_no", "pos", "name", F.lit("space").alias("reason"))
    return load, quarantine, failed


def ingest_listing(pages: DataFrame, domains: DataFrame, strict: bool = True, write: bool = True, keyed: bool = False) -> Outcome:
    """Load captured crawls into the snapshot, as available names with no rank.

    Strict (the default) loads a crawl all or nothing; lenient quarantines the
    names with a space and loads the rest. The previous snapshot is only read;
    ``keyed`` says that it has one row per name.
    """
    parsed = parsed_pages_written(pages)
    load, quarantine, failed = split_crawls(parsed, strict=strict)
    nxt = upsert_domains(domains, crawl_records(load), keyed)
    out = Outcome(nxt, {"quarantine": quarantine, "failed_crawls": failed})
    if write:
        store.write_outcome(out, "snapshots", "ingest_listing")
    return out


def ingest_scans(rows: DataFrame, domains: DataFrame, write: bool = True) -> Outcome:
    """Load facet rows as records with their availability and rank; latest seq wins."""
    ok, bad = check_names(rows.where(F.col("name").isNotNull()))
    latest = latest_per_key(ok, "name", ["seq"], ["available", "page_rank"])
    recs = make_domains(latest.withColumn("page_rank", round_rank("page_rank")), "available", "page_rank")
    nxt = upsert_domains(domains, recs)
    out = Outcome(nxt, {"quarantine": dedup_seq(bad).select("seq", "name", "reason")})
    if write:
        store.write_outcome(out, "snapshots", "ingest_scans")
    return out


def name_rejects(parsed: DataFrame, rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Every name loading would refuse (space or NULL), with its source and reference.

    Page occurrences count whatever the crawl's title; their reference is
    'crawl_id:page_no:pos'. Facet rows and edits are referenced by sequence.
    """
    reason = F.when(F.col("name").isNull(), F.lit("null")).when(has_space("name"), F.lit("space"))
    pages = page_names(parsed).select(
        F.lit("page").alias("source"),
        F.concat_ws(":", "crawl_id", F.col("page_no").cast("string"), F.col("pos").cast("string")).alias("ref"),
        "name",
    )
    # Copies are equal, so refused rows are picked first and only those are shuffled.
    lr = dedup_seq(rows.where(reason.isNotNull())).select(
        F.lit("listing_rows").alias("source"), F.col("seq").cast("string").alias("ref"), "name"
    )
    ed = dedup_seq(edits.where(reason.isNotNull()), "edit_seq").select(
        F.lit("edits").alias("source"), F.col("edit_seq").cast("string").alias("ref"), "name"
    )
    allr = pages.unionByName(lr).unionByName(ed)
    return allr.select("source", "ref", "name", reason.alias("reason")).where(F.col("reason").isNotNull())


def merge_dumps(files: DataFrame, domains: DataFrame, write: bool = True, keyed: bool = False) -> Outcome:
    """Merge accepted records of foreign export files; the newest file wins per name.

    Ties go to the greatest path, then the greatest line. The winner, with its
    own id, replaces the whole row of that name or is added. ``keyed`` says that
    ``domains`` has one row per name.
    """
    from lapse.sources.dumps import import_files

    accepted, quarantine = import_files(files)
    cols = ["id", "available", "valid", "page_rank", "censored"]
    best = latest_per_key(accepted, "name", ["written_at", "path", "line"], cols)
    nxt = upsert_domains(domains, best.select("name", *cols), keyed)
    out = Outcome(nxt, {"quarantine": quarantine})
    if write:
        store.write_outcome(out, "snapshots", "merge_dumps")
    return out


def import_reconcile(files: DataFrame, domains: DataFrame) -> DataFrame:
    """Per file: accepted and refused records, and how accepted ones compare with the snapshot."""
    from lapse.sources.dumps import file_records, conform_records

    recs = store.write_snapshot(file_records(files), "dump-records")
    accepted = conform_records(recs)
    snap = snapshot(domains)
    s = snap.select("name", *[F.col(c).alias(f"_s_{c}") for c in ["available", "valid", "page_rank", "censored"]], F.lit(True).alias("_in"))
    j = accepted.join(s, "name", "left")
    differs = F.lit(False)
    for c in ["available", "valid", "page_rank", "censored"]:
        differs = differs | (F.array_contains("present", c) & ~F.col(c).eqNullSafe(F.col(f"_s_{c}")))
    per_acc = j.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_in"), 1)).alias("matched"),
        F.count(F.when(F.col("_in") & differs, 1)).alias("differing"),
        F.count(F.when(F.col("_in").isNull(), 1)).alias("missing"),
    )
    rejected = recs.where(F.col("reason").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("rejected"))
    paths = files.select("path").distinct()
    out = paths.join(per_acc, "path", "left").join(rejected, "path", "left")
    return out.select(
        "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["records", "rejected", "matched", "differing", "missing"]],
    )

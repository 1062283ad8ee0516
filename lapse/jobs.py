"""Ready-to-run jobs over a directory of input tables.

Each function takes a SparkSession and a directory holding ``<table>.parquet``
for the tables it reads (``domains``, ``listing_pages``, ``listing_rows``,
``checks``, ``edits``, ``dump_files``, ``blocklist``) and returns its result
as a DataFrame. Jobs that produce a new snapshot write it as a new version
under the session's ``spark.checkpoint.dir`` and return the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapse import store
from lapse.operators import checks as chk
from lapse.operators import listing as lst
from lapse.operators import disguises, matches, periods, profile, readings, recheck, records, reliability, screen, sightings, survival
from lapse.plans import current, ingest, upkeep


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _snap(spark, d):
    return records.snapshot(table(spark, d, "domains"))


# ------------------------------------------------------------------ checks

def latest_checks(spark, d):
    """Each checked name's latest successful result, with counts of all and of failed checks."""
    return chk.latest_checks(table(spark, d, "checks"))


def availability_flips(spark, d):
    """Per name: successful checks, how often the result changed between consecutive ones, and when last."""
    return chk.availability_flips(table(spark, d, "checks"))


def availability_spans(spark, d):
    """Per name, the runs of consecutive successful checks that agree, with their first and last time."""
    return chk.availability_spans(table(spark, d, "checks"))


def stale_names(spark, d, as_of=dt.datetime(2026, 7, 1), days=7):
    """Snapshot names with no successful check in the days before ``as_of``: the ones to re-check next."""
    return chk.stale_names(table(spark, d, "domains"), table(spark, d, "checks"), as_of, days)


def checks_daily(spark, d):
    """Per day and checker: checks, failures, available and taken results, distinct names."""
    return chk.checks_daily(table(spark, d, "checks"))


def top_checked_names(spark, d):
    """The 20 most checked names."""
    return chk.top_checked_names(table(spark, d, "checks"), 20)


def late_checks(spark, d):
    """Checks that arrived after later-timed ones, with how far behind the arrival watermark they were."""
    return chk.late_checks(table(spark, d, "checks"))


def check_failures(spark, d):
    """Failed checks grouped by checker and error text."""
    return chk.check_failures(table(spark, d, "checks"))


def approx_heavy_names(spark, d):
    """Names holding at least 1% of all checks, with their check counts."""
    return chk.heavy_names(table(spark, d, "checks"), 0.01)


def duplicate_rows(spark, d):
    """Sequence numbers delivered more than once in the facet, check and edit tables, and whether the copies agree."""
    return chk.duplicate_rows(
        {
            "listing_rows": (table(spark, d, "listing_rows"), "seq"),
            "checks": (table(spark, d, "checks"), "seq"),
            "edits": (table(spark, d, "edits"), "edit_seq"),
        }
    )


# ------------------------------------------------------------- facet rows

def filter_listing(spark, d, as_of=None):
    """The listing's own facets: dropped in the last 31 days, available, ranked, under .com, .net or .org."""
    return sightings.filter_listing(table(spark, d, "listing_rows"), as_of)


def name_sightings(spark, d):
    """Per name: how often and over what period the listing reported it, and its latest rank."""
    return sightings.name_sightings(table(spark, d, "listing_rows"))


def relisted_names(spark, d):
    """Names reported as dropped on more than one date."""
    return sightings.relisted_names(table(spark, d, "listing_rows"))


def drop_window_counts(spark, d):
    """Distinct dropped names per day and over the trailing 31 days."""
    return sightings.drop_window_counts(table(spark, d, "listing_rows"))


def drop_survival(spark, d):
    """Per suffix, how long dropped names stay free: the share still free after each day."""
    return survival.drop_survival(table(spark, d, "listing_rows"), table(spark, d, "checks"))


def approx_distinct_names(spark, d):
    """Estimated distinct names per crawl (HyperLogLog++), for sizing crawls."""
    return sightings.approx_distinct_names(table(spark, d, "listing_rows"))


def approx_rank_quantiles(spark, d):
    """Approximate median, 90th and 99th percentile rank per crawl."""
    return sightings.approx_rank_quantiles(table(spark, d, "listing_rows"))


# ------------------------------------------------------------------ pages

def _parsed(spark, d):
    return lst.parsed_pages_written(table(spark, d, "listing_pages"))


def crawl_names(spark, d):
    """The ordered name occurrences of every crawl whose title passes, repeats kept."""
    return lst.crawl_names(_parsed(spark, d))


def listing_table(spark, d):
    """Every name occurrence of passing crawls with the rank, drop date and status its page shows."""
    return lst.listing_table(_parsed(spark, d))


def last_page(spark, d):
    """The pager's last page number for every captured page, or why there is none."""
    return lst.last_page(_parsed(spark, d))


def page_errors(spark, d):
    """Captured pages whose structure breaks extraction, one row per failed check."""
    return lst.page_errors(_parsed(spark, d))


def crawl_audit(spark, d):
    """Per crawl: captures, repeats, pager's last page, title verdict and name counts."""
    pages = table(spark, d, "listing_pages")
    return lst.crawl_audit(pages, lst.parsed_pages_written(pages))


def new_names(spark, d):
    """Names on passing crawls that the snapshot lacks, with their first sighting."""
    pages = table(spark, d, "listing_pages")
    return lst.new_names(pages, lst.parsed_pages_written(pages), table(spark, d, "domains"))


def crawl_overlap(spark, d):
    """Shared, new and vanished names between consecutive passing crawls."""
    pages = table(spark, d, "listing_pages")
    return lst.crawl_overlap(pages, lst.parsed_pages_written(pages))


def name_rejects(spark, d):
    """Every name loading would refuse (space or NULL) from pages, facet rows and edits."""
    return ingest.name_rejects(_parsed(spark, d), table(spark, d, "listing_rows"), table(spark, d, "edits"))


# ---------------------------------------------------------------- ingest

def ingest_listing(spark, d):
    """Load passing crawls into the next snapshot, all or nothing per crawl."""
    return ingest.ingest_listing(table(spark, d, "listing_pages"), table(spark, d, "domains"), strict=True).result


def ingest_listing_lenient(spark, d):
    """Load passing crawls into the next snapshot, setting names with a space aside."""
    return ingest.ingest_listing(table(spark, d, "listing_pages"), table(spark, d, "domains"), strict=False).result


def ingest_scans(spark, d):
    """Load facet rows into the next snapshot; the latest sighting of a name wins."""
    return ingest.ingest_scans(table(spark, d, "listing_rows"), table(spark, d, "domains")).result


def snapshot_diff(spark, d):
    """Names added, removed or changed by a lenient crawl ingest."""
    after = ingest.ingest_listing(
        table(spark, d, "listing_pages"), table(spark, d, "domains"), strict=False
    ).result
    return upkeep.snapshot_diff(table(spark, d, "domains"), after)


# ----------------------------------------------------------------- upkeep

def apply_edits(spark, d):
    """Apply the latest edit per name to valid and page_rank of existing rows."""
    return upkeep.apply_edits(table(spark, d, "edits"), table(spark, d, "domains")).result


def edits_as_of(spark, d, as_of=dt.datetime(2026, 4, 1)):
    """The snapshot with only the edits made up to ``as_of`` applied."""
    return upkeep.apply_edits(table(spark, d, "edits"), table(spark, d, "domains"), as_of=as_of).result


def edit_timeline(spark, d):
    """Every edit per name with the period its values held."""
    return upkeep.edit_timeline(table(spark, d, "edits"))


def domain_pulse(spark, d):
    """Set valid from each name's latest successful check, then trim names known to be taken."""
    return upkeep.domain_pulse(table(spark, d, "domains"), table(spark, d, "checks")).result


def merge_spellings(spark, d):
    """Fold all spellings of a domain into one row, refreshed by checks under any of them."""
    return upkeep.respell(table(spark, d, "domains"), table(spark, d, "checks")).result


def daily_trim(spark, d):
    """Remove names known to be taken; keep those not checked yet."""
    return upkeep.daily_trim(table(spark, d, "domains")).result


def censor_domains(spark, d):
    """Set censored to whether a cleaned blocklist word occurs in the name's stem."""
    return upkeep.censor(table(spark, d, "domains"), table(spark, d, "blocklist")).result


def censor_token(spark, d, min_len=1):
    """Set censored to whether a cleaned word stands as a whole token of the stem."""
    return upkeep.censor(table(spark, d, "domains"), table(spark, d, "blocklist"), mode="token", min_len=min_len).result


def domain_filter(spark, d):
    """Screen the snapshot with the blocklist, then shortlist it."""
    return upkeep.domain_filter(table(spark, d, "domains"), table(spark, d, "blocklist")).result


def daily_cycle(spark, d):
    """The whole daily flow: ingest crawls, screen, refresh and trim from checks, shortlist."""
    return upkeep.daily_cycle(
        table(spark, d, "listing_pages"), table(spark, d, "domains"),
        table(spark, d, "blocklist"), table(spark, d, "checks"),
    ).result


def buy_list(spark, d):
    """Crawled names worth registering now, from their pages, the blocklist and the checks."""
    return upkeep.buy_list(table(spark, d, "listing_pages"), table(spark, d, "blocklist"), table(spark, d, "checks")).result


def current_snapshot(spark, d):
    """Import, crawl load, edits, screening and availability pass, each on the snapshot the one before left."""
    root = store.new_path(spark, "current")
    current.begin(root, table(spark, d, "domains"))
    screen.valid_domains_view(spark, current.VIEW)
    for step in (
        lambda now: ingest.merge_dumps(table(spark, d, "dump_files"), now, write=False, keyed=True),
        lambda now: ingest.ingest_listing(table(spark, d, "listing_pages"), now, strict=False, write=False, keyed=True),
        lambda now: upkeep.apply_edits(table(spark, d, "edits"), now, write=False, keyed=True),
        lambda now: upkeep.censor(now, table(spark, d, "blocklist"), write=False, keyed=True),
        lambda now: upkeep.domain_pulse(now, table(spark, d, "checks"), write=False, keyed=True),
    ):
        current.extend(spark, root, step)
    return current.current(spark, root)


def publish_prod(spark, d):
    """Write the prod shape of the snapshot, refusing when a name repeats."""
    return upkeep.publish_prod(table(spark, d, "domains")).result


# --------------------------------------------------------------- screening

def shortlist(spark, d):
    """Names worth registering: still available, ranked, not censored, under .com, .net or .org."""
    return screen.list_valid_domains(table(spark, d, "domains"))


def shortlist_periods(spark, d):
    """When each name was on the shortlist, from its first state through all edits and checks."""
    return periods.shortlist_periods(table(spark, d, "domains"), table(spark, d, "edits"), table(spark, d, "checks"))


def shortlist_literal(spark, d):
    """The shortlist with its three suffix tests joined by AND, which no name satisfies."""
    return screen.list_valid_domains(table(spark, d, "domains"), literal=True)


def valid_domains_view(spark, d):
    """Register the snapshot as ``domains_current`` and the shortlist view over it."""
    table(spark, d, "domains").createOrReplaceTempView("domains_current")
    screen.valid_domains_view(spark, "domains_current")
    return spark.table("valid_domains")


def lookup_domains(spark, d):
    """Snapshot rows whose name equals an edited name."""
    return screen.lookup_domains(table(spark, d, "domains"), table(spark, d, "edits"))


def censor_matches(spark, d):
    """For each censored row, the cleaned words found in its stem."""
    return matches.censor_matches(table(spark, d, "domains"), table(spark, d, "blocklist"))


def blocklist_hits(spark, d):
    """Per cleaned word, how many rows it flags as a substring and as a token."""
    return matches.blocklist_hits(table(spark, d, "domains"), table(spark, d, "blocklist"))


def name_words(spark, d):
    """For each blocklist hit, how likely the name reads with and without the blocked word as a word."""
    return readings.name_words(table(spark, d, "domains"), table(spark, d, "blocklist"), table(spark, d, "documents"))


def disguised_words(spark, d):
    """Blocklist words that names hide behind look-alike characters, hyphens or one typo."""
    return disguises.disguised_words(table(spark, d, "domains"), table(spark, d, "blocklist"))


# ----------------------------------------------------------------- profile

def check_enums(spark, d):
    """Rows whose suffix is outside .com, .net and .org."""
    return records.check_enums(table(spark, d, "domains"))


def check_unique(spark, d):
    """Key audit: repeated names, repeated ids, rows without a name."""
    return records.check_unique(table(spark, d, "domains"))


def suffix_counts(spark, d):
    """Snapshot profile per suffix: rows, checked, censored, ranked and mean rank."""
    return profile.suffix_counts(table(spark, d, "domains"))


def rank_histogram(spark, d):
    """Rows per unit-wide page-rank bucket."""
    return profile.rank_histogram(table(spark, d, "domains"))


def top_shortlist(spark, d):
    """The 100 best shortlisted names by rank."""
    return profile.top_shortlist(table(spark, d, "domains"))


def case_collisions(spark, d):
    """Names that differ only in letter case."""
    return profile.case_collisions(table(spark, d, "domains"))


def unicode_names(spark, d):
    """Names with non-ASCII letters, punycode labels or control characters."""
    return profile.unicode_names(table(spark, d, "domains"))


def stem_families(spark, d):
    """Stems registered under several suffixes."""
    return profile.stem_families(table(spark, d, "domains"))


# ------------------------------------------------------- sources and sinks

def import_files(spark, d):
    """Accepted records of the foreign export files, conformed to the domain table."""
    from lapse.sources.dumps import import_files as imp

    accepted, _ = imp(table(spark, d, "dump_files"))
    return accepted.drop("written_at", "present")


def merge_dumps(spark, d):
    """Merge foreign export records into the next snapshot; the newest file wins per name."""
    return ingest.merge_dumps(table(spark, d, "dump_files"), table(spark, d, "domains")).result


def import_reconcile(spark, d):
    """Per export file: accepted, refused, matching, differing and missing records."""
    return ingest.import_reconcile(table(spark, d, "dump_files"), table(spark, d, "domains"))


def _export(spark, d, fmt):
    from lapse.sources import database

    target = store.new_path(spark, "exports", fmt)
    database.export_database({"domains": table(spark, d, "domains")}, target, fmt)
    return target


def export_parquet(spark, d):
    """Export the domain table as ZSTD Parquet with a manifest and read it back."""
    from lapse.sources import database

    return database.import_database(spark, _export(spark, d, "parquet"), register=False)["domains"]


def export_csv(spark, d):
    """Export the domain table as pipe-delimited CSV with a manifest and read it back."""
    from lapse.sources import database

    return database.import_database(spark, _export(spark, d, "csv"), register=False)["domains"]


def import_database(spark, d):
    """Export domains as CSV (the lossier format) and restore it through the manifest."""
    from lapse.sources import database

    return database.import_database(spark, _export(spark, d, "csv"))["domains"]


# ---------------------------------------------------------------- streams

def _stream_root(spark, name):
    return store.new_path(spark, "streams", name)


def checks_hourly_stream(spark, d):
    """Hourly check counts per checker from the checks read as a stream."""
    from lapse.streaming import jobs as sj
    from lapse.streaming.common import backlog_share

    checks = table(spark, d, "checks")
    return sj.checks_hourly(spark, f"{d}/checks.parquet", checks.schema, _stream_root(spark, "checks_hourly"), backlog_share(checks))


def domain_pulse_stream(spark, d):
    """The availability pass kept current from the checks read as a stream."""
    from lapse.streaming import jobs as sj
    from lapse.streaming.common import backlog_share

    checks = table(spark, d, "checks")
    return sj.domain_pulse(
        spark, f"{d}/checks.parquet", checks.schema, table(spark, d, "domains"), _stream_root(spark, "domain_pulse"),
        backlog_share(checks),
    )


def ingest_scans_stream(spark, d):
    """The facet-row load kept current from the facet rows read as a stream."""
    from lapse.streaming import jobs as sj
    from lapse.streaming.common import backlog_share

    rows = table(spark, d, "listing_rows")
    return sj.ingest_scans(
        spark, f"{d}/listing_rows.parquet", rows.schema, table(spark, d, "domains"), _stream_root(spark, "ingest_scans"),
        backlog_share(rows),
    )


def ingest_listing_stream(spark, d):
    """The lenient crawl load kept current from the pages read as a stream."""
    from lapse.streaming import jobs as sj
    from lapse.streaming.common import backlog_share

    pages = table(spark, d, "listing_pages")
    return sj.ingest_listing(
        spark, f"{d}/listing_pages.parquet", pages.schema, table(spark, d, "domains"), _stream_root(spark, "ingest_listing"),
        backlog_share(pages),
    )


# ------------------------------------------------------- clusters, model

def typo_clusters(spark, d):
    """Clusters of names that chain together by one-character typos under one suffix."""
    from lapse.operators.typos import typo_clusters as tc

    return tc(table(spark, d, "domains"))


def availability_model(spark, d):
    """Per snapshot name, the probability that a check finds it available."""
    from lapse.operators.model import availability_model as am

    return am(table(spark, d, "checks"), table(spark, d, "domains"))


def ingest_resume(spark, d):
    """Apply half the crawls, stop, then resume from the commit log to the end."""
    from lapse.plans.resume import ingest_resume as run

    pages = table(spark, d, "listing_pages")
    domains = table(spark, d, "domains")
    root = store.new_path(spark, "resume")
    total = pages.select("crawl_id").distinct().count()
    run(spark, pages, domains, root, stop_after=total // 2)
    return run(spark, pages, domains, root)


def checker_agreement(spark, d):
    """How often each pair of checkers disagrees about one name within one hour."""
    return chk.checker_agreement(table(spark, d, "checks"))


def checker_reliability(spark, d):
    """How often each checker calls taken names free, and free ones taken, judged by the others."""
    cases = store.write_snapshot(reliability.cases(table(spark, d, "checks")), "checker-cases")
    return store.write_outcome(reliability.checker_reliability(cases), "reports", "checker_reliability").result


def recheck_times(spark, d):
    """How fast each name's availability changes, and when to check it next."""
    return recheck.recheck_times(table(spark, d, "domains"), table(spark, d, "checks"))


def rank_trend(spark, d):
    """How each name's reported rank moves across the crawls that rank it."""
    return sightings.rank_trend(table(spark, d, "listing_rows"))


def shortlist_changes(spark, d):
    """Names entering and leaving the shortlist over one daily cycle."""
    out = upkeep.daily_cycle(
        table(spark, d, "listing_pages"), table(spark, d, "domains"),
        table(spark, d, "blocklist"), table(spark, d, "checks"),
    )
    return upkeep.shortlist_changes(table(spark, d, "domains"), out.sides["pulsed"])

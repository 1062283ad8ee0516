"""Edits, availability refresh, trimming, screening, publishing and the daily cycle.

Where a job takes ``keyed``, it says that ``domains`` is a snapshot already, with
one row per name, so that the rows are not grouped by name again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse import store
from lapse.functions.names import has_space
from lapse.operators.merge import (
    latest_checks_by_name,
    latest_per_key,
    merge_spellings,
    refresh_availability,
    trim_domains,
    unmatched_changes,
    update_domains,
)
from lapse.operators.records import snapshot
from lapse.operators.listing import crawl_order, listing_table, parsed_pages_written
from lapse.operators.screen import blocklist_flag, censor_domains, clean_blocklist, collect_words, list_valid_domains
from lapse.plans.ingest import ingest_listing
from lapse.plans.outcome import Outcome
from lapse.schema import DOMAIN_COLUMNS, TLDS, to_prod


def latest_edits(edits: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per name, the edit with the greatest edit_seq (optionally up to ``as_of``)."""
    e = edits
    if as_of is not None:
        e = e.where(F.col("edited_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return latest_per_key(e, "name", ["edit_seq"], ["valid", "page_rank"])


def apply_edits(edits: DataFrame, domains: DataFrame, as_of=None, write: bool = True, keyed: bool = False) -> Outcome:
    """Overwrite valid and page_rank of existing rows from the latest edit per name."""
    snap = domains if keyed else snapshot(domains)
    latest = latest_edits(edits, as_of)
    nxt = update_domains(snap, latest, ["valid", "page_rank"])
    out = Outcome(nxt, {"unmatched_edits": unmatched_changes(snap, latest)})
    if write:
        store.write_outcome(out, "snapshots", "apply_edits")
    return out


def edit_timeline(edits: DataFrame) -> DataFrame:
    """Every edit per name with the period its values held (to the next edit).

    Windows run per name; edits are small rows and a name's history is short.
    """
    e = edits.dropDuplicates(["edit_seq"]).where(F.col("name").isNotNull())
    w = Window.partitionBy("name").orderBy("edited_at", "edit_seq")
    return e.select(
        "name",
        F.row_number().over(w).cast("int").alias("version"),
        "edit_seq",
        "valid",
        "page_rank",
        F.col("edited_at").alias("valid_from"),
        F.lead("edited_at").over(w).alias("valid_to"),
    )


def domain_pulse(domains: DataFrame, checks: DataFrame, write: bool = True, keyed: bool = False) -> Outcome:
    """Set valid from each name's latest successful check, then trim taken names."""
    nxt = trim_domains(refresh_availability(domains if keyed else snapshot(domains), checks))
    out = Outcome(nxt)
    if write:
        store.write_outcome(out, "snapshots", "domain_pulse")
    return out


def respell(domains: DataFrame, checks: DataFrame) -> Outcome:
    """Fold all spellings of each domain into one row and write the next snapshot."""
    return store.write_outcome(Outcome(merge_spellings(domains, checks)), "snapshots", "merge_spellings")


def daily_trim(domains: DataFrame, write: bool = True) -> Outcome:
    nxt = trim_domains(snapshot(domains))
    out = Outcome(nxt)
    if write:
        out.result = store.write_snapshot(nxt, "snapshots", "daily_trim")
    return out


def censor(domains: DataFrame, blocklist: DataFrame, mode="substring", min_len=1, write=True, keyed=False) -> Outcome:
    nxt = censor_domains(domains if keyed else snapshot(domains), blocklist, mode=mode, min_len=min_len)
    out = Outcome(nxt)
    if write:
        store.write_outcome(out, "snapshots", f"censor_{mode}")
    return out


def domain_filter(domains: DataFrame, blocklist: DataFrame) -> Outcome:
    """Screen the snapshot with the blocklist, write it, then write the shortlist."""
    screened = censor(domains, blocklist).result
    short = store.write_snapshot(list_valid_domains(screened), "shortlists", "domain_filter")
    return Outcome(short, {"screened": screened})


def daily_cycle(pages, domains, blocklist, checks) -> Outcome:
    """Ingest crawls (lenient), screen, refresh and trim, then shortlist; each stage written."""
    ingested = ingest_listing(pages, domains, strict=False)  # writes its quarantine beside the snapshot
    screened = censor(ingested.result, blocklist, keyed=True)
    pulsed = domain_pulse(screened.result, checks, keyed=True)
    short = store.write_snapshot(list_valid_domains(pulsed.result), "shortlists", "daily_cycle")
    return Outcome(
        short,
        {
            "ingested": ingested.result,
            "screened": screened.result,
            "pulsed": pulsed.result,
            "quarantine": ingested.sides["quarantine"],
        },
    )


def buy_list(pages: DataFrame, blocklist: DataFrame, checks: DataFrame) -> Outcome:
    """Crawled names to register now, with the rank and drop date of their newest occurrence.

    A name qualifies by that occurrence's rank, its suffix, a stem without
    blocked words, and a latest successful check that found it available.
    """
    seen = listing_table(parsed_pages_written(pages)).where(~has_space("name"))
    newest = latest_per_key(seen.join(crawl_order(pages), "crawl_id"), "name", ["first_captured", "crawl_id", "ord"], ["page_rank", "dropped_on"])
    suffix = F.lit(False)
    for tld in TLDS:
        suffix = suffix | F.col("name").endswith(tld)
    blocked = F.coalesce(blocklist_flag(collect_words(clean_blocklist(blocklist))), F.lit(False))
    free = latest_checks_by_name(checks).where("available").select("name", "checked_at")
    listed = newest.where((F.col("page_rank") > 0) & suffix & ~blocked).join(free, "name")
    return Outcome(store.write_snapshot(listed.select("name", "crawl_id", "page_rank", "dropped_on", "checked_at"), "lists", "buy_list"))


def publish_prod(domains: DataFrame) -> Outcome:
    """Write the prod shape; when a name repeats, write the report of all such names and refuse."""
    d = domains.where(F.col("name").isNotNull())
    repeats = d.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    path = store.new_path(domains.sparkSession, "prod", "repeated-names")
    repeats = store.write_version(repeats, path)
    if not repeats.isEmpty():
        raise ValueError(f"names repeat; nothing published; each is reported with its count in {path}")
    written = store.write_snapshot(to_prod(d), "prod", "domains")
    return Outcome(written, {"repeated_names": repeats})


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Names added, removed or changed between two snapshots (NULL equals NULL)."""
    b = snapshot(before).withColumn("there", F.lit(True))
    a = snapshot(after).withColumn("there", F.lit(True))
    j = b.alias("b").join(a.alias("a"), "name", "full_outer")
    cols = [c for c in DOMAIN_COLUMNS if c != "name"]
    in_b = F.col("b.there").isNotNull()
    in_a = F.col("a.there").isNotNull()
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    change = F.when(in_b & ~in_a, "removed").when(in_a & ~in_b, "added").when(F.size(diffs) > 0, "changed")
    return j.select(
        "name",
        change.alias("change"),
        F.when(in_a & in_b, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("b.id").alias("before_id"),
        F.col("a.id").alias("after_id"),
    ).where(F.col("change").isNotNull())


def shortlist_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Names that entered or left the shortlist between two snapshots: ``name, change``."""
    b = list_valid_domains(before).withColumn("_b", F.lit(True))
    a = list_valid_domains(after).withColumn("_a", F.lit(True))
    j = b.join(a, "name", "full_outer")
    change = F.when(F.col("_a") & F.col("_b").isNull(), "entered").when(F.col("_b") & F.col("_a").isNull(), "left")
    return j.select("name", change.alias("change")).where(F.col("change").isNotNull())

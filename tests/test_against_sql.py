"""Each query equals the SQL stored beside its code, run by DuckDB on the same tables."""

import pytest

import compare
from lapse import jobs

# Query name -> SQL file name, for every query whose result SQL can state.
SQL_BACKED = {
    "latest_checks": "latest_checks",
    "availability_flips": "availability_flips",
    "availability_spans": "availability_spans",
    "stale_names": "stale_names",
    "checks_daily": "checks_daily",
    "top_checked_names": "top_checked_names",
    "late_checks": "late_checks",
    "check_failures": "check_failures",
    "approx_heavy_names": "heavy_names",
    "duplicate_rows": "duplicate_rows",
    "filter_listing": "filter_listing",
    "name_sightings": "name_sightings",
    "relisted_names": "relisted_names",
    "drop_window_counts": "drop_window_counts",
    "shortlist": "shortlist",
    "shortlist_literal": "shortlist_literal",
    "valid_domains_view": "shortlist",
    "lookup_domains": "lookup_domains",
    "check_enums": "check_enums",
    "check_unique": "check_unique",
    "suffix_counts": "suffix_counts",
    "rank_histogram": "rank_histogram",
    "top_shortlist": "top_shortlist",
    "case_collisions": "case_collisions",
    "unicode_names": "unicode_names",
    "stem_families": "stem_families",
    "ingest_scans": "ingest_scans",
    "apply_edits": "apply_edits",
    "edits_as_of": "edits_as_of",
    "edit_timeline": "edit_timeline",
    "domain_pulse": "domain_pulse",
    "daily_trim": "daily_trim",
    "publish_prod": "publish_prod",
    "censor_domains": "censor_domains",
    "censor_token": "censor_token",
    "domain_filter": "domain_filter",
    "censor_matches": "censor_matches",
    "blocklist_hits": "blocklist_hits",
    "checker_agreement": "checker_agreement",
    "rank_trend": "rank_trend",
    "shortlist_periods": "shortlist_periods",
    "drop_survival": "drop_survival",
}


@pytest.mark.parametrize("name", ["latest_checks", "availability_spans", "late_checks", "ingest_scans", "censor_domains"])
def test_medium_scale(spark, sf01, name):
    got = getattr(jobs, name)(spark, sf01)
    assert compare.diff(got, sf01, compare.sql_file(SQL_BACKED[name])) is None

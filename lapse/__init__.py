"""lapse: expired-domain analytics on Spark.

Captured listing pages and facet rows become domain records, records are
merged into a keyed snapshot, screened against a blocklist, refreshed from
availability checks and shortlisted. Every step is a lazy DataFrame
transformation; the jobs in :mod:`lapse.jobs` read the input tables from a
directory and write each new snapshot as a new version.
"""

__all__ = ["jobs", "schema"]

"""The current snapshot: a record of which version holds now, extended job by job.

Every version is named by a small numbered file, written by an atomic rename
after the version is complete. The newest file tells the current snapshot, so a
job that fails leaves the one before it current. A record that was interrupted
leaves a file of another name, which is never read.

Versions are stored in buckets by name, as many for all of them. A job that joins
its changes with the snapshot by name then shuffles the changes alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapse import store
from lapse.operators.records import snapshot
from lapse.plans.outcome import Outcome
from lapse.schema import DOMAINS

VIEW = "domains_current"


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete version records, oldest first."""
    return [n for n in store.list_dir(spark, f"{root}/versions") if re.fullmatch("[0-9]{9}", n)]


def _record(spark: SparkSession, root: str, path: str, buckets: int) -> DataFrame:
    found = _versions(spark, root)
    number = int(found[-1]) + 1 if found else 0
    store.write_text(spark, f"{root}/versions/{number:09d}", f"{buckets} {path}")
    return current(spark, root)


def _newest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(number of buckets, folder) of the current version."""
    versions = _versions(spark, root)
    if not versions:
        return None
    buckets, path = store.read_text(spark, f"{root}/versions/{versions[-1]}").split(" ", 1)
    return int(buckets), path


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current snapshot under ``root``, also shown by the view VIEW; None before the first."""
    newest = _newest(spark, root)
    if newest is None:
        return None
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DOMAINS)
    found = store.read_buckets(spark, newest[1], columns, "name", newest[0])
    found.createOrReplaceTempView(VIEW)
    return found


def begin(root: str, domains: DataFrame, buckets: int | None = None) -> DataFrame:
    """Make ``domains``, one row per name, the first snapshot, unless there is one already.

    ``buckets`` stays the same for later versions; by default it is the
    session's number of shuffle partitions. With fewer than that, Spark may
    rather shuffle the snapshot than the changes.
    """
    spark = domains.sparkSession
    found = current(spark, root)
    if found is None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = store.new_path(spark, "snapshots", "first")
        store.write_buckets(snapshot(domains).repartition(buckets, "name"), path, "name", buckets)
        found = _record(spark, root, path, buckets)
    return found


def extend(spark: SparkSession, root: str, job: Callable[[DataFrame], Outcome]) -> DataFrame:
    """Run ``job`` on the current snapshot, write what it returns as the next version and make that current.

    The job gets one row per name and returns the same, unwritten.
    """
    buckets, _ = _newest(spark, root)
    out = store.write_outcome(job(current(spark, root)), "snapshots", "current", buckets=buckets)
    return _record(spark, root, out.paths["snapshot"], buckets)

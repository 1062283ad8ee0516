"""Where jobs write: versioned outputs under the session's checkpoint folder.

Snapshots are immutable: each write goes to a new path and is read back from
there, which also cuts the lineage of long chains. A version counts only once
Spark's ``_SUCCESS`` marker exists, so a failed write never reads as whole.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "job outputs and stream state are kept there"
        )
    return root.rstrip("/")


def new_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never used path under the work root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return "/".join([work_root(spark), "lapse", *parts, f"v-{stamp}-{uuid.uuid4().hex[:8]}"])


def fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def fs_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a manifest or commit record) atomically."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + uuid.uuid4().hex[:8])
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read one small text file, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_version(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back from there."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_snapshot(df: DataFrame, *parts: str) -> DataFrame:
    """Write a new snapshot version and return the written table."""
    return write_version(df, new_path(df.sparkSession, *parts))


def read_buckets(spark: SparkSession, path: str, columns: str, key: str, buckets: int) -> DataFrame:
    """The table that :func:`write_buckets` wrote at ``path``; ``columns`` are its names and types.

    Spark keeps the knowledge about buckets with a table's name, so the folder
    gets one in this session.
    """
    name = f"buckets_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at ``path`` in buckets by ``key`` and return it read back: joins and groupings by that key need not shuffle it."""
    name = f"buckets_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def write_outcome(outcome, *parts: str, buckets: int | None = None):
    """Write a job's snapshot and its side tables (quarantine, reports) as one version.

    With ``buckets`` the snapshot is stored in so many buckets by name. It goes to ``<version>/snapshot`` and each side table to
    ``<version>/<name>``; the returned outcome holds the written tables and
    their paths.
    """
    spark = outcome.result.sparkSession
    version = new_path(spark, *parts)
    for name, df in outcome.sides.items():
        path = f"{version}/{name}"
        outcome.sides[name] = write_version(df, path)
        outcome.paths[name] = path
    path = outcome.paths["snapshot"] = f"{version}/snapshot"
    outcome.result = write_version(outcome.result, path) if buckets is None else write_buckets(outcome.result, path, "name", buckets)
    return outcome


COMMITTED = "_COMMITTED"


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the one committed result at ``path`` and return it read back.

    Each attempt writes a fresh folder under ``path``; a marker file naming
    it, created by an atomic rename, commits it. When a committed result
    already exists (a replay of a deterministic step) it is returned as is.
    Nothing is deleted: an interrupted attempt's folder stays, uncommitted.
    """
    spark = df.sparkSession
    done = committed_path(spark, path)
    if done is not None:
        return spark.read.parquet(done)
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{path}/{attempt}")
    write_text(spark, f"{path}/{COMMITTED}", attempt)
    return spark.read.parquet(f"{path}/{attempt}")


def committed_path(spark: SparkSession, path: str) -> str | None:
    """The folder committed at ``path`` by :func:`write_once`, or None."""
    name = read_text(spark, f"{path}/{COMMITTED}")
    return None if name is None else f"{path}/{name.strip()}"

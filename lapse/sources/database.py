"""Export every table of a database to a directory, and restore it from there.

An export writes each table as Parquet (ZSTD, bounded row groups) or as
pipe-delimited CSV, then a manifest with each table's format, schema, row
count and files. The manifest is written last, by an atomic rename, so a
directory without one was never a finished export; import reads it first and
refuses a directory whose files do not match it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lapse import store

MANIFEST = "_manifest.json"
ROW_GROUP_ROWS = 100_000

# CSV settings that keep values whole: NULL is written as an unquoted empty
# field and the empty string as "", quotes are doubled, white space is kept
# and quoted newlines are read back. Reading passes no null marker at all, so
# the parser itself tells an unquoted empty field (NULL) from "" (empty).
CSV_WRITE = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "nullValue": None,
}


def _files(spark: SparkSession, path: str) -> list[dict]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append({"file": name, "bytes": int(st.getLen())})
    return sorted(out, key=lambda f: f["file"])


def export_database(tables: dict[str, DataFrame], target: str, fmt: str = "parquet") -> dict:
    """Write every table under ``target`` in ``fmt`` ('parquet' or 'csv'), manifest last.

    ``target`` must not exist yet: an export never overwrites another one.
    Returns the manifest.
    """
    if not tables:
        raise ValueError("nothing to export")
    spark = next(iter(tables.values())).sparkSession
    if store.fs_exists(spark, target):
        raise FileExistsError(target)
    entries = []
    for name, df in tables.items():
        path = f"{target.rstrip('/')}/{name}"
        w = df.write.mode("errorifexists")
        if fmt == "parquet":
            w.option("compression", "zstd").option(
                "parquet.block.row.count.limit", ROW_GROUP_ROWS
            ).parquet(path)
            rows = spark.read.parquet(path).count()
        elif fmt == "csv":
            w.options(**CSV_WRITE).csv(path)
            rows = spark.read.schema(df.schema).options(**CSV_READ).csv(path).count()
        else:
            raise ValueError(f"unknown format {fmt!r}")
        entries.append(
            {
                "name": name,
                "format": fmt,
                "path": name,
                "schema": json.loads(df.schema.json()),
                "comments": {f.name: f.metadata.get("comment") for f in df.schema.fields},
                "rows": rows,
                "files": _files(spark, path),
            }
        )
    manifest = {"version": 1, "tables": entries}
    store.write_text(spark, f"{target.rstrip('/')}/{MANIFEST}", json.dumps(manifest, indent=1))
    return manifest


def read_manifest(spark: SparkSession, source: str) -> dict:
    text = store.read_text(spark, f"{source.rstrip('/')}/{MANIFEST}")
    if text is None:
        raise ValueError(f"{source} has no manifest: not a finished export")
    try:
        m = json.loads(text)
        tables = m["tables"]
        for t in tables:
            t["name"], t["format"], t["path"], t["schema"], t["rows"], t["files"]
    except (ValueError, KeyError, TypeError) as e:
        raise ValueError(f"{source}: incomplete manifest ({e})") from e
    return m


def import_database(spark: SparkSession, source: str, register: bool = True) -> dict[str, DataFrame]:
    """Restore every table an export lists, with its recorded schema and format.

    All files are checked against the manifest before any table is restored;
    on a mismatch nothing is registered. Tables become temp views under their
    names when ``register`` is set.
    """
    m = read_manifest(spark, source)
    root = source.rstrip("/")
    for t in m["tables"]:
        found = _files(spark, f"{root}/{t['path']}") if store.fs_exists(spark, f"{root}/{t['path']}") else []
        if found != t["files"]:
            raise ValueError(f"table {t['name']}: files do not match the manifest")
    out = {}
    for t in m["tables"]:
        schema = T.StructType.fromJson(t["schema"])
        path = f"{root}/{t['path']}"
        if t["format"] == "parquet":
            df = spark.read.schema(schema).parquet(path)
        elif t["format"] == "csv":
            df = spark.read.schema(schema).options(**CSV_READ).csv(path)
        else:
            raise ValueError(f"table {t['name']}: unknown format {t['format']!r}")
        out[t["name"]] = df
    if register:
        for name, df in out.items():
            df.createOrReplaceTempView(name)
    return out


def read_jdbc_domains(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a domain table over JDBC (SQLite, PostgreSQL, MySQL, or any driver on the classpath).

    With ``partition_column`` the read is split into ``partitions`` range
    queries that run in parallel. The result still needs conforming.
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_external_domains(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a domain table from a lake format ('iceberg', 'delta') or object storage.

    Object stores are plain paths (``s3a://``, ``abfss://``, an R2 endpoint
    through ``s3a``); the connector jars and credentials come from the cluster.
    """
    return spark.read.options(**(options or {})).format(fmt).load(source)

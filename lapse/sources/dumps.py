"""Foreign export files of the domain table: pipe-delimited CSV and JSON lines.

Each row of the input holds one whole file (``path, format, body, written_at``).
A vectorized UDF splits a file into records with their physical line numbers
and raw text values; everything after that (type checks, conversions, defaults,
quarantine, merging) is Spark expressions, so files are spread over tasks and
records over partitions.
"""

from __future__ import annotations

import csv
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lapse.functions.names import has_space
from lapse.schema import DEFAULTS, DOMAIN_COLUMNS, DOMAINS

MAX_UINT64 = 18446744073709551615

_FIELDS = DOMAIN_COLUMNS
RECORD = T.StructType(
    [T.StructField("line", T.LongType()), T.StructField("error", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in _FIELDS]
    + [T.StructField("present", T.ArrayType(T.StringType()))]
)
RECORDS = T.ArrayType(RECORD)


def _lines(body: str) -> list[str]:
    if body.startswith("\ufeff"):
        body = body[1:]
    lines = body.split("\n")
    if lines and lines[-1] == "":
        lines.pop()
    return [ln[:-1] if ln.endswith("\r") else ln for ln in lines]


def split_csv(body: str) -> list[dict]:
    """Records of a '|'-delimited file with a header; unquoted empty fields are NULL."""
    lines = _lines(body)
    out: list[dict] = []
    numbered = iter(enumerate(lines, start=1))
    header = None
    pending = []

    def feed():
        for no, text in numbered:
            pending.append(no)
            yield text + "\n"

    csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
    reader = csv.reader(feed(), delimiter="|", quotechar='"', doublequote=True,
                        quoting=csv.QUOTE_NOTNULL, strict=True)
    while True:
        pending.clear()
        try:
            rec = next(reader)
        except StopIteration:
            break
        except csv.Error:
            start = pending[0] if pending else None
            out.append({"line": start, "error": "parse"})
            continue
        start = pending[0] if pending else None
        if not rec:
            continue
        if header is None:
            header = [h if h is not None else "" for h in rec]
            continue
        if len(rec) != len(header):
            out.append({"line": start, "error": "field_count"})
            continue
        row = {"line": start, "error": None, "present": [h for h in header if h in _FIELDS]}
        for h, v in zip(header, rec):
            if h in _FIELDS:
                row[h] = v
        out.append(row)
    return out


_BOOLS = ("available", "valid", "censored")


def _json_value(c: str, v):
    """Text of a JSON value for column ``c``, or raise ValueError for a wrong type."""
    if v is None:
        return None
    if c in _BOOLS:
        if isinstance(v, bool):
            return "true" if v else "false"
        if v in ("true", "false"):
            return v
        raise ValueError(c)
    if isinstance(v, (bool, dict, list)):
        raise ValueError(c)
    return v  # numbers were kept as their text


def split_json(body: str) -> list[dict]:
    """Records of a JSON-lines file; an absent key and ``null`` are both NULL.

    The file's columns are the keys that occur on any of its lines. NaN and
    Infinity are not JSON.
    """

    def refuse(constant: str):
        raise ValueError(constant)

    parsed: list[tuple[int, object]] = []
    keys: set[str] = set()
    for no, text in enumerate(_lines(body), start=1):
        if text.strip() == "":
            continue
        try:
            obj = json.loads(text, parse_float=str, parse_int=str, parse_constant=refuse)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            keys.update(k for k in obj if k in _FIELDS)
        parsed.append((no, obj))
    present = [c for c in _FIELDS if c in keys]
    out: list[dict] = []
    for no, obj in parsed:
        if not isinstance(obj, dict):
            out.append({"line": no, "error": "parse"})
            continue
        row = {"line": no, "error": None, "present": present}
        try:
            for c in _FIELDS:
                row[c] = _json_value(c, obj.get(c))
        except ValueError as e:
            row = {"line": no, "error": "bad_id" if str(e) == "id" else "bad_value"}
        out.append(row)
    return out


@pandas_udf(RECORDS)
def _split_files(fmt: pd.Series, body: pd.Series) -> pd.Series:
    res = []
    for f, b in zip(fmt, body):
        if b is None:
            res.append([])
        elif f == "csv":
            res.append(split_csv(b))
        elif f == "json":
            res.append(split_json(b))
        else:
            res.append([{"line": None, "error": "format"}])
    return pd.Series(res)


def _present(c: str) -> Column:
    return F.array_contains(F.col("present"), c)


def _bool(c: str) -> tuple[Column, Column]:
    v = F.col(c)
    ok = v.isNull() | v.isin("true", "false")
    return F.when(v == "true", True).when(v == "false", False), ok


def _rank() -> Column:
    """The rank's text as a number of 3 decimals, rounded once; NULL when it is none or too large."""
    return F.col("page_rank").try_cast(T.DecimalType(18, 3))


def file_records(files: DataFrame) -> DataFrame:
    """Every record of every file: path, written_at, line, raw values, ``reason`` if refused.

    Refusals: 'parse' (unreadable line), 'field_count', 'format', 'bad_id',
    'null_id', 'bad_value' (a boolean that is not true/false or an unreadable
    rank), 'null_name' and 'space'.
    """
    recs = files.select(
        "path", "format", "written_at", F.explode(_split_files("format", "body")).alias("r")
    ).select("path", "format", "written_at", "r.*")

    # Up to 20 digits fit the cast, which is only made for those.
    id_num = F.when(F.col("id").rlike(r"^0*[0-9]{1,20}$"), F.regexp_replace("id", "^0+(?=[0-9])", "")).cast("decimal(38,0)")
    id_ok = F.coalesce(id_num <= F.lit(str(MAX_UINT64)).cast("decimal(38,0)"), F.lit(False))
    rank_ok = F.col("page_rank").isNull() | _rank().isNotNull()
    bool_oks = [_bool(c)[1] for c in ("available", "valid", "censored")]
    bools_ok = bool_oks[0] & bool_oks[1] & bool_oks[2]
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("id").isNull(), "null_id")
        .when(~id_ok, "bad_id")
        .when(~bools_ok | ~rank_ok, "bad_value")
        .when(F.col("name").isNull(), "null_name")
        .when(has_space("name"), "space")
    )
    return recs.withColumn("reason", reason)


def conform_records(recs: DataFrame) -> DataFrame:
    """Accepted records typed as the domain table.

    A column that a CSV file's header lacks takes its default; in JSON files an
    absent key is NULL, whether or not other lines have it.
    """
    ok = recs.where(F.col("reason").isNull())
    cols = []
    for f in DOMAINS.fields:
        c = f.name
        if c == "id":
            val = F.col("id").cast(T.DecimalType(20, 0))
        elif c == "name":
            val = F.col("name")
        elif c == "page_rank":
            val = _rank()
        else:
            val = _bool(c)[0]
        default = F.lit(DEFAULTS.get(c)).cast(f.dataType)
        cols.append(F.when(_present(c) | (F.col("format") == "json"), val).otherwise(default).cast(f.dataType).alias(c, metadata=f.metadata))
    return ok.select("path", "line", *cols, "written_at", "present")


def import_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted records (path, line and the domain columns) and the quarantine."""
    recs = file_records(files)
    accepted = conform_records(recs)
    quarantine = recs.where(F.col("reason").isNotNull()).select("path", "line", "reason")
    return accepted, quarantine


def load_dump_files(spark, path: str, fmt: str) -> DataFrame:
    """Export files in storage as rows (path, format, body, written_at) for :func:`import_files`.

    Each file is read whole into one row (``wholetext``), so files are spread
    over tasks; ``written_at`` is the file's modification time.
    """
    if fmt not in ("csv", "json"):
        raise ValueError(f"unknown dump format {fmt!r}")
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(fmt).alias("format"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"),
    )


def import_parquet(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Domain records from Parquet files: conformed, and names checked.

    Columns the files lack take their defaults; rows with a NULL id, a NULL
    name or a name with a space go to the quarantine with a reason.
    """
    from lapse.schema import conform_domains

    raw = spark.read.parquet(path)
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("name").isNull(), "null_name")
        .when(has_space("name"), "space")
    )
    tagged = conform_domains(raw).withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Compare a Spark result with SQL evaluated by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

LAPSE = Path(__file__).resolve().parents[1] / "lapse"

TABLES = ["domains", "listing_pages", "listing_rows", "checks", "edits", "dump_files", "blocklist"]


def sql_file(name: str) -> str:
    """The SQL file ``<name>.sql`` stored beside the code that computes it."""
    hits = list(LAPSE.rglob(f"{name}.sql"))
    assert len(hits) == 1, (name, hits)
    return hits[0].read_text()


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else format(v, "f").rstrip("0")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return v


def rows_of(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(x) for x in r) for r in df.collect())


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; otherwise a short description of the difference."""
    cols, got = rows_of(spark_df)
    dcols, drows = duck(data_dir, sql)
    want = Counter(tuple(norm(x) for x in r) for r in drows)
    if [c.lower() for c in cols] != [c.lower() for c in dcols]:
        return f"columns {cols} != {dcols}"
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"rows spark={sum(got.values())} sql={sum(want.values())}; "
        f"only in spark {extra}; only in sql {missing}"
    )

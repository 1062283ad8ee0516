"""Export and import round trips, and refusals of incomplete exports."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import compare
from lapse.schema import DOMAINS, conform_domains
from lapse.sources import database

TRICKY = [
    (1, None, True, None, Decimal("0.001"), None),
    (2, "", False, True, Decimal("-1.000"), False),
    (3, "a|b.com", None, False, Decimal("123456789012345.123"), True),
    (4, 'q"uote.com', True, None, None, None),
    (5, "new\nline.com", True, True, Decimal("0.000"), False),
    (6, "\ttab\t.com", True, None, Decimal("1.5"), None),
    (7, "ünï.com", True, None, Decimal("2.25"), None),
    (18446744073709551615, "\\N", True, None, Decimal("9.999"), None),
    (9, " lead-and-trail ", True, None, Decimal("9.999"), None),
]


def tricky(spark):
    rows = [(Decimal(r[0]),) + r[1:] for r in TRICKY]
    return conform_domains(spark.createDataFrame(rows, "id decimal(20,0), name string, available boolean, valid boolean, page_rank decimal(18,3), censored boolean"))


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_round_trip(spark, scratch, fmt):
    src = tricky(spark)
    target = f"{scratch}/export"
    m = database.export_database({"domains": src}, target, fmt)
    assert m["tables"][0]["rows"] == len(TRICKY)
    back = database.import_database(spark, target)["domains"]
    assert [(f.name, f.dataType, f.metadata) for f in back.schema] == [(f.name, f.dataType, f.metadata) for f in DOMAINS]
    assert compare.rows_of(back)[1] == compare.rows_of(src)[1]
    assert compare.rows_of(spark.table("domains"))[1] == compare.rows_of(src)[1]


def test_parquet_row_groups_are_bounded(spark, scratch):
    big = conform_domains(spark.range(250_000).select(F.col("id"), F.concat(F.lit("n"), F.col("id").cast("string"), F.lit(".com")).alias("name")))
    target = f"{scratch}/big"
    database.export_database({"domains": big.coalesce(1)}, target, "parquet")
    files = [p for p in Path(target, "domains").glob("*.parquet")]
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.num_row_groups >= 3
    assert all(meta.row_group(i).num_rows <= 100_000 for i in range(meta.num_row_groups))
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_export_refuses_existing_target(spark, scratch):
    database.export_database({"domains": tricky(spark)}, f"{scratch}/e", "csv")
    with pytest.raises(FileExistsError):
        database.export_database({"domains": tricky(spark)}, f"{scratch}/e", "csv")


def test_import_refuses_missing_manifest_and_changed_files(spark, scratch):
    target = f"{scratch}/e"
    database.export_database({"domains": tricky(spark)}, target, "parquet")
    with pytest.raises(ValueError):
        database.import_database(spark, f"{scratch}/nowhere")
    extra = Path(target, "domains", "part-extra.parquet")
    extra.write_bytes(b"not parquet")
    with pytest.raises(ValueError):
        database.import_database(spark, target)


def test_external_reader_conforms(spark, scratch):
    from lapse.sources.database import read_external_domains

    src = tricky(spark)
    src.write.json(f"{scratch}/lake")
    back = conform_domains(read_external_domains(spark, f"{scratch}/lake", "json", {"primitivesAsString": "false"}))
    assert sorted(r.name for r in back.collect() if r.name is not None) == sorted(r[1] for r in TRICKY if r[1] is not None)

"""The domain table: columns, types, comments and the rules that conform rows to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_TYPE = T.DecimalType(20, 0)  # holds the whole unsigned 64-bit range
RANK_TYPE = T.DecimalType(18, 3)

# Column comments of the domain table.
COMMENTS = {
    "id": "Hash of the name, an unsigned 64-bit key",
    "name": "Domain name",
    "available": "Domain was available when scanned",
    "valid": "Domain is still available",
    "page_rank": "Page rank reported by the listing",
    "censored": "True if bad words were found in the name",
}

DOMAIN_COLUMNS = ["id", "name", "available", "valid", "page_rank", "censored"]

DOMAINS = T.StructType(
    [
        T.StructField("id", ID_TYPE, True, {"comment": COMMENTS["id"]}),
        T.StructField("name", T.StringType(), True, {"comment": COMMENTS["name"]}),
        T.StructField("available", T.BooleanType(), True, {"comment": COMMENTS["available"]}),
        T.StructField("valid", T.BooleanType(), True, {"comment": COMMENTS["valid"]}),
        T.StructField("page_rank", RANK_TYPE, True, {"comment": COMMENTS["page_rank"]}),
        T.StructField("censored", T.BooleanType(), True, {"comment": COMMENTS["censored"]}),
    ]
)

PROD_COLUMNS = ["id", "name", "valid", "page_rank"]

# Column defaults of the table; they fill a column that an input omits,
# never an explicit NULL.
DEFAULTS = {"page_rank": 0}

# Allowed top-level suffixes and languages, as the table declares them.
TLDS = [".com", ".net", ".org"]
LANGUAGES = ["en", "se", "de", "fr", "es"]


def conform_domains(df: DataFrame) -> DataFrame:
    """Impose the domain table's columns, types and comments on ``df``.

    Absent columns take their default (``page_rank`` 0, the others NULL);
    a present NULL stays NULL. Extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in DOMAINS.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(DEFAULTS.get(field.name)).cast(field.dataType)
        cols.append(c.alias(field.name, metadata=field.metadata))
    return df.select(*cols)


def to_prod(df: DataFrame) -> DataFrame:
    """The prod shape: ``id`` as decimal digits, ``name``, ``valid``, ``page_rank``."""
    return df.select(
        F.col("id").cast("decimal(20,0)").cast("string").alias("id"),
        "name",
        "valid",
        F.col("page_rank").cast(RANK_TYPE).alias("page_rank"),
    )


def empty_domains(spark) -> DataFrame:
    return spark.createDataFrame([], DOMAINS)

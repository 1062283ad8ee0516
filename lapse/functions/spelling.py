"""One spelling for all ways to write a domain name: lower case and composed letters."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n.lower()))


def plain_name(name: str = "name") -> Column:
    """The name in full Unicode lower case, then composed (NFC). White space and 'xn--' forms stay as they are.

    ASCII names are lower-cased in the JVM; only the others go through Python.
    """
    n = F.col(name)
    is_ascii = F.octet_length(n) == F.length(n)
    return F.when(is_ascii, F.lower(n)).otherwise(_composed(F.when(~is_ascii, n)))


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Scalar column expressions over domain names, all JVM built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def domain_id(name="name") -> Column:
    """Unsigned 64-bit key: the first 16 hex digits of the MD5 of the UTF-8 name.

    Stable across runs and releases, and case-sensitive: ``A.com`` and ``a.com``
    get different keys.
    """
    n = _c(name)
    return F.conv(F.substring(F.md5(n), 1, 16), 16, 10).cast("decimal(20,0)")


def has_space(name="name") -> Column:
    """True when the name holds U+0020; tabs and other white space do not count."""
    return F.instr(_c(name), " ") > 0


def name_suffix(name="name") -> Column:
    """The last '.' and everything after it, exact case; NULL without a dot."""
    n = _c(name)
    return F.when(F.instr(n, ".") > 0, F.concat(F.lit("."), F.substring_index(n, ".", -1)))


def name_stem(name="name") -> Column:
    """The name without its last '.' and what follows; the whole name without a dot."""
    n = _c(name)
    tail = F.substring_index(n, ".", -1)
    return F.when(F.instr(n, ".") > 0, F.left(n, F.length(n) - F.length(tail) - 1)).otherwise(n)


def round_rank(rank="page_rank") -> Column:
    """Round a double rank to 3 decimals, halves away from zero; NaN gives NULL.

    The cast reads the double by its shortest decimal form, so 2.0035 gives 2.004.
    """
    r = _c(rank)
    return F.when(F.isnan(r), F.lit(None)).otherwise(r).cast("decimal(18,3)")

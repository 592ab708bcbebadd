"""Column expressions for device addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_mac(c: Column | str) -> Column:
    """Normal form of an address: outer white space removed, letters lower-cased,
    and every ':', '-' and '.' removed. Reports never apply it; it only serves
    to find addresses written several ways."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"[:.\-]", "")


def has_device(c: Column | str) -> Column:
    """True when the address is neither null nor empty."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != F.lit(""))

"""Postal code normalisation as a column expression.

A five-digit postal prefix is 1000..99999 (a lost leading zero is tolerated).  A full
eight-digit code is cut to its prefix by dropping the last three digits.  Anything else
cannot be a prefix and becomes null.  Text first loses every '-' and space; note that this
turns '01310-100' into 1310100, which is then rejected, exactly as the integer rule says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def postal_as_integer(col: Column, dtype: T.DataType) -> Column:
    """The raw postal value read as a long; text is stripped of '-' and spaces first."""
    if isinstance(dtype, T.StringType):
        return F.regexp_replace(col, "[- ]", "").try_cast("bigint")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(col == F.floor(col), col.try_cast("bigint"))
    return col.cast("bigint")


def normalize_postal(col: Column, dtype: T.DataType = T.LongType()) -> Column:
    """Five-digit postal prefix of a raw postal value, or null when it cannot be one."""
    v = postal_as_integer(col, dtype)
    return (
        F.when(v.between(1000, 99999), v)
        .when(v.between(10000000, 99999999), F.floor(v / 1000).cast("bigint"))
        .cast("bigint")
    )

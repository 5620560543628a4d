"""Calendar helpers that read timestamps and dates as written, with no time-zone shift.

Landed tables carry their dates in several shapes: proper ``timestamp_ntz`` or ``date``
columns, zoned ``timestamp`` columns, and text such as ``2025-01-05 10:11:12`` or
``2025-01-05T10:11:12Z``.  Everything here turns those into wall-clock values with
built-in expressions only, so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted as a wall-clock time: date, 'T' or space, time, optional fraction, optional Z.
WALLCLOCK_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"


def parse_wallclock_text(col: Column) -> Column:
    """Parse landed text into ``timestamp_ntz``; anything unparseable (junk, empty,
    impossible dates such as Feb 31 or a zero date) becomes null.  A trailing ``Z`` is
    dropped, not converted."""
    cleaned = F.regexp_replace(F.regexp_replace(col, "Z$", ""), "T", " ")
    return F.when(col.rlike(WALLCLOCK_TEXT), cleaned.try_cast("timestamp_ntz"))


def wallclock(col: Column, dtype: T.DataType) -> Column:
    """Any date-like column as ``timestamp_ntz``: dates count as midnight, zoned
    timestamps keep their session wall-clock value, text is parsed."""
    if isinstance(dtype, T.StringType):
        return parse_wallclock_text(col)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return col.cast("timestamp_ntz")
    raise TypeError(f"not a date-like type: {dtype.simpleString()}")


def wallclock_of(df: DataFrame, name: str) -> Column:
    """``wallclock`` for a named column of ``df``."""
    return wallclock(F.col(name), df.schema[name].dataType)


def calendar_date_of(df: DataFrame, name: str) -> Column:
    """Calendar date of a date-like column, taken as written."""
    return F.to_date(wallclock_of(df, name))


def is_datetime_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))

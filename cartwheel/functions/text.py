"""Text-to-type conversions with the shop's exact acceptance rules.

Spark runs with ANSI mode on, so every conversion here uses a ``try_``
function or is guarded by a pattern: bad text gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space around a value: spaces, tabs, carriage returns, line breaks.
_EDGE_WS = r"^\s+|\s+$"
# Year-month-day with a four-digit year, optionally followed by a space or T and more.
_YMD_PREFIX = r"(?s)^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$"
# Year-month-day and nothing else.
_YMD_ONLY = r"^\d{4}-\d{1,2}-\d{1,2}$"
# An integer: optional sign and digits.
_INTEGER = r"^[+-]?\d+$"
# A finite decimal number: optional sign, digits, optional fraction and exponent.
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A plain decimal amount: optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
# Timestamp text: date, time to the second, optional fraction of up to six digits.
_STAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (not just spaces, unlike ``trim``) around the text."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def calendar_date(c: Column | str) -> Column:
    """Date from text reading year-month-day, optionally followed by a time.

    The text is stripped first; a four-digit year and one- or two-digit month
    and day are required and the date must exist.  Anything else gives NULL.
    """
    t = strip_ws(c)
    head = F.regexp_extract(t, _YMD_PREFIX, 1)
    return F.when(t.rlike(_YMD_PREFIX), F.try_to_date(head, "yyyy-M-d"))


def strict_calendar_date(c: Column | str) -> Column:
    """Date from text that is exactly a real year-month-day date, padding optional."""
    t = _col(c)
    return F.when(t.rlike(_YMD_ONLY), F.try_to_date(t, "yyyy-M-d"))


def is_integer_text(c: Column | str) -> Column:
    """Whether the text is an optional sign and digits only."""
    return _col(c).rlike(_INTEGER)


def is_number_text(c: Column | str) -> Column:
    """Whether the text is finite decimal notation (sign, digits, fraction, exponent)."""
    return _col(c).rlike(_NUMBER)


def finite(c: Column | str) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def money(c: Column | str, dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """Decimal amount from text, rounded half up; non-numeric or too large gives NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(dtype))


def stamp(c: Column | str) -> Column:
    """Zoneless timestamp from 'yyyy-MM-dd HH:mm:ss' text with an optional fraction."""
    t = _col(c)
    parts = [F.regexp_extract(t, _STAMP, i) for i in range(1, 7)]
    return F.when(
        t.rlike(_STAMP),
        F.try_make_timestamp_ntz(
            parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
            parts[3].cast("int"), parts[4].cast("int"), parts[5].cast(T.DecimalType(16, 6)),
        ),
    )


def strip_fraction(c: Column | str) -> Column:
    """Cut the text before its first dot, dropping fractional seconds unrounded."""
    return F.substring_index(_col(c), ".", 1)


def partition_key(*cols: Column | str, keys: int = 10) -> Column:
    """Stable stream partition key, '1' to ``keys``, from a hash of the columns."""
    return (F.pmod(F.xxhash64(*[_col(c) for c in cols]), F.lit(keys)) + 1).cast("string")

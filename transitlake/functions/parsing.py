"""Typing of landed text: the feed's one time format and plain decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-dd HH:mm:ss with two-digit fields and whole seconds.
FIX_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A decimal number with '.' as the separator; sign optional, no exponent.
DECIMAL_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fix_time(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse fix-time text as a zone-less wall-clock timestamp, else NULL.

    The shape check rejects what the parse alone would not (a ``T``
    separator, fractional seconds, day-first dates, padding); the parse then
    rejects impossible calendar dates.  The checks avoid regular expressions
    because Catalyst may inline this expression into several filters.  Works on timestamps too, which pass
    through unchanged.
    """
    text = _col(c).cast("string")
    if fmt == "yyyy-MM-dd HH:mm:ss":
        # Same test as FIX_TIME_SHAPE without a regex: the five separators in their
        # places, and only they are left once the digits are removed.  Text of this
        # shape can be cast, which is much faster than a parse by format.
        shaped = text.like("____-__-__ __:__:__") & (F.translate(text, "0123456789", "") == "-- ::")
        return F.when(shaped, text.try_cast("timestamp"))
    return F.try_to_timestamp(text, F.lit(fmt))


def strict_double(c: Column | str) -> Column:
    """Type a numeric text field: plain decimals and ``NaN`` become doubles.

    Leading and trailing spaces are ignored.  Anything else (empty text, a
    decimal comma, words) becomes NULL instead of failing the job under ANSI
    mode.  The cast reads the text directly, so no precision is lost.
    """
    text = F.trim(_col(c).cast("string"))
    # Same test as DECIMAL_SHAPE without a regex: nothing but digits, '.' and
    # signs, and the cast succeeds (which rejects misplaced signs and points).
    plain = F.translate(text, "0123456789.+-", "") == ""
    return F.when(plain | (text == "NaN"), text.try_cast("double"))


def day_key(ts: Column | str) -> Column:
    """The fix day of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(ts), "yyyy-MM-dd")

"""Column functions that turn spreadsheet texts into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; junk becomes null instead of failing the task (ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crecer import config
from crecer.functions.text import trim_spaces

_LONG_MAX = float(2**63)
_WHOLE_TEXT = r"^\s*[+-]?\d+(\.0*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str, pattern: str = config.NUMBER_PATTERN) -> Column:
    """Decimal number a text denotes, or null for anything else.

    The pattern guard makes '12,5', 'NaN', 'inf', '12d' and '1_0' null, which a
    bare cast would accept or reject inconsistently.
    """
    c = _col(c)
    return F.when(c.rlike(pattern), F.trim(c).try_cast("double"))


def to_whole_long(c: Column | str) -> Column:
    """64-bit integer a text denotes when it is a whole number, else null.

    Plain digit strings (with an optional '.000' tail) are cast exactly; other
    numbers go through :func:`to_number` and must be whole and in range.
    """
    c = _col(c)
    exact = F.when(
        c.rlike(_WHOLE_TEXT),
        F.regexp_replace(F.trim(c), r"\.0*$", "").try_cast("long"),
    )
    value = to_number(c)
    via_double = F.when(
        (value == F.floor(value)) & (F.abs(value) < F.lit(_LONG_MAX)),
        value.try_cast("long"),
    )
    return F.coalesce(exact, via_double)


def strip_zero_suffix(c: Column | str, pattern: str = config.ZERO_SUFFIX_PATTERN) -> Column:
    """Remove one trailing '.' plus zeros ('990.00' to '990'); null stays null."""
    return F.regexp_replace(_col(c), pattern, "")


def parse_date(c: Column | str, formats=None) -> Column:
    """First format that parses the trimmed text, as a date; else null.

    Each format comes with a regular expression the text must match first, so
    a bare year or a one-digit month never slips through a lenient parser.
    Impossible calendar dates are null.
    """
    formats = config.DATE_FORMATS if formats is None else formats
    text = trim_spaces(_col(c))
    options = []
    for shape, fmt, has_time in formats:
        parsed = (
            F.try_to_timestamp(text, F.lit(fmt)).cast("date")
            if has_time
            else F.try_to_date(text, fmt)
        )
        options.append(F.when(text.rlike(shape), parsed))
    return F.coalesce(*options)


def truncate_to_int(c: Column | str) -> Column:
    """Truncate a number toward zero into a 32-bit integer; out of range is null."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(2.0**31), c.try_cast("int"))


def digits_to_long(c: Column | str) -> Column:
    """64-bit integer of an all-digit text, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d+$"), c.try_cast("long"))

"""Date arithmetic used by the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_elapsed(end: Column | str, start: Column | str) -> Column:
    """Whole months from ``start`` to ``end``, rounded down; null if either is null.

    The fraction of a month is the day difference over 31 unless the days are
    equal or both dates are month ends, as ``months_between`` defines it.
    """
    end = F.col(end) if isinstance(end, str) else end
    start = F.col(start) if isinstance(start, str) else start
    return F.floor(F.months_between(end, start)).cast("bigint")

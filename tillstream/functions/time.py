"""Time expressions: epoch milliseconds and whole epoch hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_div(num: Column, den: int) -> Column:
    """Exact long division, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", num, F.lit(den).cast("long"))


def epoch_millis(ts) -> Column:
    """Milliseconds since 1970-01-01 UTC of a timestamp column."""
    return F.unix_millis(_col(ts))


def epoch_hour(ts, toward_zero: bool = False) -> Column:
    """Whole hours since 1970-01-01 UTC, as a long.

    Rounds down by default.  ``toward_zero`` truncates instead, which only
    differs for instants before 1970; the live reports use it because the
    topic's millisecond counts are cut to hours that way.
    """
    ms = epoch_millis(ts)
    if toward_zero:
        return long_div(ms, MS_PER_HOUR)
    return long_div(ms - F.pmod(ms, F.lit(MS_PER_HOUR).cast("long")), MS_PER_HOUR)


def hour_label(epoch_hour_col) -> Column:
    """An epoch hour rendered the way the published reports show it: ``"494100 hours"``."""
    return F.concat(_col(epoch_hour_col).cast("string"), F.lit(" hours"))

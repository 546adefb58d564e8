"""Reporting time and trailing windows.

All windows hang on an explicit reporting time ``as_of`` instead of the wall
clock, so a job re-run over history selects the same rows. Times are
timestamps without zone. A window keeps the time of day of ``as_of`` and has
no upper bound: rows dated after ``as_of`` stay in, as the feature
definitions require.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The reporting time of the bundled history: the end of June 2026.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp-without-zone literal; Catalyst folds it to a constant."""
    text = as_timestamp(value).isoformat(sep=" ", timespec="microseconds")
    return F.lit(text).cast("timestamp_ntz")


def window_start(as_of: dt.datetime | str, days: int) -> dt.datetime:
    """``as_of`` minus ``days`` whole days, keeping the time of day."""
    return as_timestamp(as_of) - dt.timedelta(days=days)


def within(col: str | Column, as_of: dt.datetime | str, days: int,
           inclusive: bool = True) -> Column:
    """Predicate for a trailing window of ``days`` ending at ``as_of``.

    ``inclusive`` selects ``>=`` (30-day features, 1-day counts) or ``>``
    (the 7-day contact cooldown). There is deliberately no upper bound.
    """
    c = F.col(col) if isinstance(col, str) else col
    bound = ts_literal(window_start(as_of, days))
    return c >= bound if inclusive else c > bound


def trailing_window(df: DataFrame, col: str, as_of: dt.datetime | str, days: int,
                    inclusive: bool = True) -> DataFrame:
    """Rows of ``df`` inside the trailing window; a filter the scan can push down."""
    return df.filter(within(col, as_of, days, inclusive))

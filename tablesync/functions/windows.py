"""Load windows on a date column: which source rows a daily load reads.

All bounds are midnights in UTC. A row with a NULL date passes none of the windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """A calendar date from a ``date``, a ``datetime`` or a ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip())


def parse_start_date(value: str | None) -> dt.date | None:
    """A manifest start date: NULL, empty or blank means "no start date"; malformed text raises."""
    if value is None or not value.strip():
        return None
    text = value.strip()
    if len(text) != 10 or text[4] != "-" or text[7] != "-":
        raise ValueError(f"start date {value!r} is not in yyyy-MM-dd form")
    return dt.date.fromisoformat(text)


def day_start(day: DateLike) -> dt.datetime:
    """Midnight UTC at the start of ``day``."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def _ts(day: DateLike) -> Column:
    return F.lit(day_start(day)).cast("timestamp")


def utc_day(col: Column | str) -> Column:
    """The UTC calendar day of a timestamp (the session time zone must be UTC; see ``prepare``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def fixed_window(col: Column | str, start: DateLike | None, run_date: DateLike) -> Column:
    """Start-date window of the key-range load: ``start < c < yesterday``, both ends open.

    Rows at the start's midnight and all of yesterday are left out. A missing start drops the
    lower bound.
    """
    c = F.col(col) if isinstance(col, str) else col
    yesterday = as_date(run_date) - dt.timedelta(days=1)
    cond = c < _ts(yesterday)
    if start is not None:
        cond = (c > _ts(start)) & cond
    return cond


def first_load_window(col: Column | str, start: DateLike | None, run_date: DateLike) -> Column:
    """First-load window: ``start <= c < run_date``; a missing start means no lower bound."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c < _ts(run_date)
    if start is not None:
        cond = (c >= _ts(start)) & cond
    return cond


def since_watermark(
    col: Column | str, watermark: DateLike | None, run_date: DateLike | None, inclusive: bool = False
) -> Column:
    """Incremental window: ``W < c < run_date`` (or ``W <= c`` with ``inclusive``).

    The exclusive form is the literal incremental filter: rows later on the watermark day are
    read again. The inclusive form is what an idempotent load uses to replace whole days.
    """
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if watermark is not None:
        cond = cond & ((c >= _ts(watermark)) if inclusive else (c > _ts(watermark)))
    if run_date is not None:
        cond = cond & (c < _ts(run_date))
    return cond

"""Column-level building blocks shared by sources, sinks, operators and loads."""

from tablesync.functions.decimals import clamp_decimals, clamped_type, overflows
from tablesync.functions.hashing import bucket_of, with_bucket
from tablesync.functions.names import resolve_column, type_name
from tablesync.functions.windows import (
    day_start,
    first_load_window,
    fixed_window,
    parse_start_date,
    since_watermark,
    utc_day,
)

__all__ = [
    "bucket_of",
    "clamped_type",
    "day_start",
    "first_load_window",
    "fixed_window",
    "overflows",
    "parse_start_date",
    "resolve_column",
    "since_watermark",
    "type_name",
    "utc_day",
    "with_bucket",
]

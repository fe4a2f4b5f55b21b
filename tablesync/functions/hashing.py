"""Stable hash buckets computed from the text form of a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that stands for NULL before hashing, so that all NULLs share one bucket.
NULL_TEXT = "NULL"


def bucket_of(col: Column | str, n: int) -> Column:
    """Bucket in ``0..n-1``: the first 8 hex digits of MD5 of the value's text, modulo ``n``.

    The text is the value cast to string, or ``'NULL'`` for NULL. The result is stable across runs,
    engines and machines, so DuckDB or any SQL engine with MD5 reproduces it.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    c = F.col(col) if isinstance(col, str) else col
    text = F.coalesce(c.cast("string"), F.lit(NULL_TEXT))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(n).cast("long")).cast("int")


def with_bucket(df: DataFrame, column: str, n: int, name: str = "bucket") -> DataFrame:
    """Add the stable bucket of ``column`` as a new integer column ``name``."""
    return df.withColumn(name, bucket_of(F.col(f"`{column}`"), n))

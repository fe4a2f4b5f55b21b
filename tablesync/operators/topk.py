"""Grouped top-k and latest-row selection that stay safe on hot groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in column ``rank``.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before the shuffle, so
    every map task forwards at most ``k`` rows per group and a hot group never reaches one task
    whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (compared left to right).

    Implemented as ``max(struct(order..., row...))`` in a grouped aggregation, which Spark combines
    map-side, so keys with very many rows cost no more than others. Put a unique column last in
    ``order`` for a total order.
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(f"`{c}`") for c in cols])
    out = df.groupBy(*[f"`{k}`" for k in keys]).agg(F.max(packed).alias("__w"))
    return out.select(*[f"`{k}`" for k in keys], *[F.col("__w")[c].alias(c) for c in cols])

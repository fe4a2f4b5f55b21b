"""Intermediate tables, written by as many tasks as their size asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.session import materialize


def saved(df: DataFrame, spark: SparkSession, label: str, rows: int, per_file: int = 50_000) -> DataFrame:
    """Cut lineage as :func:`tablesync.session.materialize` does.

    ``rows`` bounds the number of rows from above. Tables that shrink from round to round would otherwise be
    written as one nearly empty file for each shuffle partition. A table of up to ``per_file`` rows is one
    partition, which Spark groups and joins with others of this kind without a shuffle.
    """
    tasks = 1 + rows // per_file
    return materialize(df.coalesce(tasks), spark, label).coalesce(tasks)

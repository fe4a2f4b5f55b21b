"""Sink jobs: partitioned, clustered and calendar-exact writes of the warehouse table, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import prepare, work_dir
from tablesync.sinks import Target, append, write_clustered
from tablesync.tables import table


def sink_partition_day(spark: SparkSession, root: str) -> DataFrame:
    """Write the warehouse table by UTC day of created_at and report rows per partition, read back.

    The count is grouped on the partition column only, so it is answered from the folder layout
    plus a row count per file group.
    """
    prepare(spark)
    target = Target(path=work_dir(spark, "by-day"), partition=("created_at", "day"))
    append(table(spark, root, "wh_movements"), target)
    stored = spark.read.parquet(target.path)
    return stored.groupBy("p_day").agg(F.count(F.lit(1)).alias("rows"))


SINK_PARTITION_DAY_SQL = "SELECT CAST(created_at AS DATE) AS p_day, count(*) AS rows FROM wh_movements GROUP BY 1"


def sink_partition_month(spark: SparkSession, root: str) -> DataFrame:
    """Write the warehouse table by month of created_at (the month override wins) and report rows per month."""
    prepare(spark)
    target = Target(path=work_dir(spark, "by-month"), partition=("created_at", "month"))
    append(table(spark, root, "wh_movements"), target)
    stored = spark.read.parquet(target.path)
    return stored.groupBy("p_month").agg(F.count(F.lit(1)).alias("rows"))


SINK_PARTITION_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS p_month, count(*) AS rows
FROM wh_movements GROUP BY 1
"""


def sink_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Write the warehouse table by day, each file ordered by (account_no, mov_id); read back."""
    prepare(spark)
    target = Target(path=work_dir(spark, "clustered"), partition=("created_at", "day"),
                    cluster_by=("account_no", "mov_id"))
    src = table(spark, root, "wh_movements")
    write_clustered(src, target)
    return spark.read.parquet(target.path).select(*src.columns)


SINK_CLUSTERED_SQL = "SELECT * FROM wh_movements"


def sink_ancient_dates(spark: SparkSession, root: str) -> DataFrame:
    """Write and read back key and timestamps of every source row, with no calendar rebasing."""
    prepare(spark)
    target = Target(path=work_dir(spark, "ancient-dates"))
    append(table(spark, root, "movements").select("mov_id", "created_at", "updated_at"), target)
    return spark.read.parquet(target.path)


SINK_ANCIENT_DATES_SQL = "SELECT mov_id, created_at, updated_at FROM movements"

"""Upkeep of targets: merging small files, changing the file format, and repairing days that drifted from the source."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions import resolve_column
from tablesync.session import materialize, prepare
from tablesync.sinks.target import PARTITION_COLUMNS, Target, _writer, append, drop_partitions, partition_column, read_target, recorded_schema

_NULL = "__HIVE_DEFAULT_PARTITION__"


def partition_files(spark: SparkSession, target: Target) -> dict[dt.date | None, list[int]]:
    """Sizes of the data files of every partition, from the folder listing; ``None`` is the partition of null dates."""
    part = PARTITION_COLUMNS[target.partition[1]]
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(target.path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = {}
    for folder in files.listStatus(root):
        name, _, value = folder.getPath().getName().partition("=")
        if name == part:
            sizes = [f.getLen() for f in files.listStatus(folder.getPath()) if not f.getPath().getName().startswith(("_", "."))]
            if sizes:
                found[None if value == _NULL else dt.date.fromisoformat(value)] = sizes
    return found


def compact(spark: SparkSession, target: Target, most_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of a partitioned target; returns ``partition``, ``files_before`` and ``files_after``.

    A partition ends up with one file for every ``most_bytes`` that it holds; one that has no more files than that is
    left untouched and unread, so a second run rewrites nothing. The others are read once: Spark writes all merged files
    beside the old ones and swaps the partitions when it commits. Rows and their number stay the same.
    """
    prepare(spark)
    part = PARTITION_COLUMNS[target.partition[1]]
    before = partition_files(spark, target)
    wanted = {day: -(-sum(sizes) // most_bytes) for day, sizes in before.items()}
    small = [day for day, sizes in before.items() if len(sizes) > wanted[day]]
    if small:
        listed = F.col(part).isin([day for day in small if day is not None]) | (F.col(part).isNull() & F.lit(None in small))
        # One row per partition that keeps several files, bounded by the calendar; most have one and need no row.
        plan = F.broadcast(spark.createDataFrame([(day, wanted[day]) for day in small if wanted[day] > 1], "__day date, __files long"))
        rows = read_partitions(spark, target).where(listed).join(plan, F.col(part).eqNullSafe(F.col("__day")), "left")
        chosen = rows.withColumn("__file", F.floor(F.rand(7) * F.coalesce("__files", F.lit(1))))
        merged = chosen.drop("__day", "__files").repartition(max(1, sum(wanted[day] for day in small)), part, "__file").drop("__file")
        _writer(merged, target, part, "overwrite").option("partitionOverwriteMode", "dynamic").save(target.path)
    after = partition_files(spark, target)
    return spark.createDataFrame([(day, len(before[day]), len(after[day])) for day in before], "partition date, files_before long, files_after long")


def read_partitions(spark: SparkSession, target: Target) -> DataFrame:
    """The target with its partition column, which :func:`read_target` leaves out."""
    prepare(spark)
    part = PARTITION_COLUMNS[target.partition[1]]
    if target.format == "orc":  # whose stored timestamps differ from the target's
        return partition_column(read_target(spark, target), target)[0]
    # The recorded schema saves listing the target's files and opening some of them just to learn the columns.
    schema = (recorded_schema(spark, target) or read_target(spark, target).schema).add(part, "date")
    return spark.read.format(target.format).options(**target.options).schema(schema).load(target.path)


def change_format(spark: SparkSession, target: Target, file_format: str, path: str) -> Target:
    """Copy a target to ``path`` in another file format and return the new target.

    The old copy stays as it is. The new target is returned only once its copy is complete and holds as many rows, so a
    failure on the way leaves the old one in use.
    """
    new = dataclasses.replace(target, path=path, format=file_format)
    rows = read_target(spark, target)
    written = append(rows, new, spark)
    if written != rows.count() or read_target(spark, new).count() != written:
        raise RuntimeError(f"the {file_format} copy is incomplete; {target.path} stays in use")
    return new


def repair(spark: SparkSession, target: Target, source: DataFrame) -> DataFrame:
    """Rewrite the days on which a day-partitioned target differs from ``source``; returns one row for each.

    ``source`` has the target's columns. Rows are compared in all of them, nulls and NaN equal to themselves. Returned are
    ``day``, ``rows_before``, ``removed`` (target rows without a counterpart), ``added`` (source rows without one) and
    ``rows_after``. Equal rows are counted on both sides before the shuffle. Days that match are left untouched; the others'
    new rows are staged and replace the old ones in one commit.
    """
    prepare(spark)
    part = PARTITION_COLUMNS[target.partition[1]]
    held = read_partitions(spark, target)
    columns = [c for c in held.columns if c != part]
    day = F.to_date(F.col(f"`{resolve_column(source, target.partition[0])}`"))
    source = source.select(*columns).withColumn(part, day)
    tagged = held.select(*columns, part, F.lit(1).alias("__held"), F.lit(0).alias("__wanted")).unionByName(
        source.select(*columns, part, F.lit(0).alias("__held"), F.lit(1).alias("__wanted")))
    counts = tagged.groupBy(*columns, part).agg(F.sum("__held").alias("h"), F.sum("__wanted").alias("w"))
    days = counts.groupBy(F.col(part).alias("day")).agg(
        F.sum("h").alias("rows_before"), F.sum(F.greatest(F.col("h") - F.col("w"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("w") - F.col("h"), F.lit(0))).alias("added"), F.sum("w").alias("rows_after")).where("removed + added > 0")
    days = materialize(days, spark, "repair")
    fresh = materialize(source.join(F.broadcast(days.select("day")), F.col(part).eqNullSafe(F.col("day"))).drop("day"), spark, "repair-rows")
    if not fresh.isEmpty():
        _writer(fresh.repartition(part), target, part, "overwrite").option("partitionOverwriteMode", "dynamic").save(target.path)
    drop_partitions(spark, target, [row.day for row in days.where("rows_after = 0").collect()])
    return days

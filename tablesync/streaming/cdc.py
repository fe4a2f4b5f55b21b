"""Change-capture streams: a current-state replica per table, and an append-only change log.

The replica grows by one part per micro-batch, which holds the latest change of each key in it, and readers take
the latest over all parts by the total order ``(commit_ts, seq, event_uuid)``. So replaying a batch, reordering
arrivals or moving batch boundaries gives the same replica, and deletes stay as tombstones so that a late older update
cannot revive a key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.operators import cdc
from tablesync.operators.topk import latest
from tablesync.session import prepare
from tablesync.streaming.metrics import as_instant
from tablesync.streaming.parts import PartedTable
from tablesync.tables import folders

REPLICA_SCHEMA = ("source_table string, pk long, op string, commit_ts timestamp, seq long, event_uuid string, arrival_ts timestamp, "
                  "account_no long, amount decimal(28,9), status string, note string, is_deleted boolean")
REPLICA_COLUMNS = tuple(field.split()[0] for field in REPLICA_SCHEMA.split(", "))


def _batch_state(changes: DataFrame) -> DataFrame:
    """Winner per (source_table, pk) among applicable changes, as replica rows."""
    cols = ["op", "commit_ts", "seq", "event_uuid", "arrival_ts", *cdc.PAYLOAD]
    won = latest(changes, ["source_table", "pk"], cdc.position(), cols)
    deleted = F.col("op") == "DELETE"
    return won.select(
        "source_table", "pk", "op", "commit_ts", "seq", "event_uuid", "arrival_ts",
        *[F.when(~deleted, F.col(c)).alias(c) for c in cdc.PAYLOAD], deleted.alias("is_deleted"),
    )


def _winners(rows: DataFrame) -> DataFrame:
    """The latest change of every key."""
    return latest(rows, ["source_table", "pk"], cdc.position(), [c for c in REPLICA_COLUMNS if c not in ("source_table", "pk")])


def _replica(spark: SparkSession, root: str, name: str, every: int = 16) -> PartedTable:
    schema = spark.createDataFrame([], REPLICA_SCHEMA).schema
    return PartedTable(spark, f"{root}/{name.lower()}", schema, _winners, every)


def replicate(
    changes: DataFrame,
    replica_root: str,
    quarantine_path: str,
    checkpoint: str,
    schema: str,
    tables: Sequence[str],
    every: int = 16,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the replication stream: one replica per listed table under ``replica_root/<table>``.

    A micro-batch writes only the latest change of each key that it holds, as a part of its own; older files stay as
    they are. After ``every`` micro-batches the parts are combined. Non-applicable events (NULL key, unsupported
    operation) are written to ``quarantine_path`` with their reason, one partition per micro-batch so a replay rewrites
    instead of repeating. ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what is available).
    """
    spark = changes.sparkSession
    prepare(spark)
    listed = changes.where((F.col("source_schema") == schema) & F.col("source_table").isin(*tables))
    replicas = {name: _replica(spark, replica_root, name, every) for name in tables}

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            applicable, quarantined = cdc.split_unsupported(batch)
            (quarantined.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
            for name, replica in replicas.items():
                replica.write(_batch_state(applicable.where(F.col("source_table") == name)), batch_id)
                replica.settle(batch_id)
        finally:
            batch.unpersist()

    writer = listed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{checkpoint}/stream")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_replica(spark: SparkSession, replica_root: str, tables: Sequence[str]) -> DataFrame:
    """All listed replicas as one table with one row per key."""
    rows = reduce(DataFrame.unionByName, [_winners(_replica(spark, replica_root, name).rows()) for name in tables])
    return rows.select("source_table", "pk", "op", "commit_ts", "seq", *cdc.PAYLOAD, "is_deleted")


def _seconds(interval: str) -> int:
    amount, unit = interval.split()
    return int(amount) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.lower().rstrip("s")]


def archive(
    changes: DataFrame, path: str, checkpoint: str, lateness: str = "24 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Start the change-log stream: every event once, appended as files partitioned by commit day.

    Each micro-batch keeps the earliest delivery of every event it holds, then drops events whose
    first archived copy arrived within ``lateness`` before this one. Archived event ids and
    arrivals are kept in a ``seen`` table partitioned by arrival day, so that check reads only the
    days within the lateness window. Both tables are written per micro-batch with dynamic
    partition overwrite on ``batch_id``, so a replayed batch rewrites exactly what it wrote before:
    a restart neither loses nor repeats events.
    """
    spark = changes.sparkSession
    prepare(spark)
    window_s = _seconds(lateness)
    seen_path = f"{checkpoint}/seen"

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = cdc.first_deliveries(as_instant(batch, "arrival_ts")).persist()
        try:
            earliest = firsts.agg(F.min("arrival_ts")).first()[0]
            if earliest is None:
                return
            fresh = firsts
            since = (earliest - dt.timedelta(seconds=window_s)).date()
            # Only days that matter are listed and read, however long the archive is.
            days = [f"{seen_path}/{day}" for day in folders(spark, seen_path) if f"p_arrival={since}" <= day]
            if days:
                seen = spark.read.option("basePath", seen_path).schema("event_uuid string, arrival_ts timestamp, p_arrival date, batch_id long").parquet(*days)
                recent = (seen.where(F.col("batch_id") < batch_id)
                          .groupBy("event_uuid").agg(F.max("arrival_ts").alias("__prev")))
                gap = F.unix_micros("arrival_ts") - F.unix_micros("__prev")
                fresh = (firsts.join(recent, "event_uuid", "left")
                         .where(F.col("__prev").isNull() | (gap > F.lit(window_s * 1_000_000)))
                         .drop("__prev"))
            fresh = fresh.withColumn("batch_id", F.lit(batch_id))
            (fresh.withColumn("p_day", F.to_date("commit_ts")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("p_day", "batch_id").parquet(path))
            (fresh.select("event_uuid", "arrival_ts", F.to_date("arrival_ts").alias("p_arrival"), "batch_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("p_arrival", "batch_id").parquet(seen_path))
        finally:
            firsts.unpersist()

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/stream")
    return writer.trigger(**(trigger or {"availableNow": True})).start()

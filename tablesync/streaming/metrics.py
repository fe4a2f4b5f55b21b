"""Metric streams: per-series period maxima under late data, and incidents detected with state.

Both streams emit only closed results (append mode). For finite inputs, ``close_rollup`` and
``close_incidents`` read what is still open from the streaming state store after the last batch
and write it beside the stream's own sink, which closes every period and incident at the end of input.
If more input comes later, the stream goes on from its own state, and the next closing replaces those rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import TimestampNTZType

from tablesync.session import prepare

ROLLUP_SCHEMA = "metric_type string, resource_id string, period_start timestamp, max_value double"
INCIDENT_SCHEMA = "resource_id string, start timestamp, end timestamp, periods long, peak double"
RUN_STATE_SCHEMA = "run_start timestamp, last_period timestamp, periods long, peak double, seen timestamp"


def as_instant(df: DataFrame, column: str) -> DataFrame:
    """Event-time watermarks need ``timestamp``; a ``timestamp_ntz`` column is read as UTC wall time.

    The cast interprets wall time in the session time zone, which ``prepare`` sets to UTC.
    """
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        prepare(df.sparkSession)
        return df.withColumn(column, F.col(column).cast("timestamp"))
    return df


def rollup(points: DataFrame, period: str = "5 minutes", lateness: str = "3 hours") -> DataFrame:
    """Streaming per-series maxima per epoch-aligned period; points later than ``lateness`` may be dropped."""
    return (
        as_instant(points, "ts").where(F.col("value").isNotNull())
        .withWatermark("ts", lateness)
        .groupBy("metric_type", "resource_id", F.window("ts", period))
        .agg(F.max("value").alias("max_value"))
        .select("metric_type", "resource_id", F.col("window.start").alias("period_start"), "max_value")
    )


def start_rollup(points: DataFrame, sink: str, checkpoint: str, period: str = "5 minutes", lateness: str = "3 hours",
                 trigger: dict | None = None) -> StreamingQuery:
    """Append closed periods to the Parquet table at ``sink``, checkpointed at ``checkpoint``."""
    prepare(points.sparkSession)
    writer = (rollup(points, period, lateness).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start(sink)


def close_rollup(spark: SparkSession, checkpoint: str, sink: str) -> int:
    """End of input: write the periods still open in the rollup's state beside ``sink``; returns how many."""
    state = spark.read.format("statestore").load(checkpoint)
    open_periods = state.select(
        F.col("key.metric_type").alias("metric_type"), F.col("key.resource_id").alias("resource_id"),
        F.col("key.window.start").alias("period_start"), F.col("value.max").alias("max_value"),
    ).where(F.col("max_value").isNotNull())
    open_periods.write.mode("overwrite").parquet(closed_path(sink))
    return spark.read.parquet(closed_path(sink)).count()


def closed_path(sink: str) -> str:
    """Where rows closed at the end of input are kept, beside the stream's own sink."""
    return sink.rstrip("/") + "_closed_at_end"


def read_closed(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The stream's sink plus what was closed at the end of input."""
    from tablesync.tables import try_table

    parts = [try_table(spark, sink), try_table(spark, closed_path(sink))]
    parts = [p for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df


def _incident_rows(rows: list[tuple], period_s: int) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["resource_id", "start", "end", "periods", "peak"]).astype(
        {"periods": "int64", "peak": "float64"}
    ) if rows else pd.DataFrame({"resource_id": pd.Series(dtype=str), "start": pd.Series(dtype="datetime64[us, UTC]"),
                                 "end": pd.Series(dtype="datetime64[us, UTC]"),
                                 "periods": pd.Series(dtype="int64"), "peak": pd.Series(dtype="float64")})


def _utc(value):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    t = pd.Timestamp(value)
    if pd.isna(t):
        return None
    return t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")


#: No open run and no period seen: (start, last period, periods, peak, last period seen).
_NO_RUN = (None, None, 0, float("-inf"), None)


def _advance(resource: str, run: tuple, aligned: pd.DataFrame, threshold: float, min_periods: int, step: pd.Timedelta) -> tuple[tuple, list]:
    """Take a series' next periods into its open run; returns the run then open and the incidents that closed."""
    run_start, last, periods, peak, seen = run
    closed = []
    aligned = aligned.sort_values("period_start")
    for p, v in zip(aligned["period_start"], aligned["max_value"]):
        p = _utc(p)
        if seen is not None and p <= seen:
            continue
        seen = p
        if v > threshold and run_start is not None and p == last + step:
            last, periods, peak = p, periods + 1, max(peak, v)
            continue
        if run_start is not None and periods >= min_periods:
            closed.append((resource, run_start, last + step, periods, peak))
        run_start, last, periods, peak = (p, p, 1, v) if v > threshold else _NO_RUN[:4]
    return (run_start, last, periods, peak, seen), closed


def _restored(run_start, last, periods, peak, seen) -> tuple:
    return _utc(run_start), _utc(last), int(periods), float("-inf") if peak is None or pd.isna(peak) else peak, _utc(seen)


def _detector(threshold: float, min_periods: int, period_s: int):
    step = pd.Timedelta(seconds=period_s)

    def detect(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run = _restored(*state.get) if state.exists else _NO_RUN
        run, closed = _advance(key[0], run, pd.concat(batches), threshold, min_periods, step)
        run_start, last, periods, peak, seen = run
        state.update((run_start, last, periods, peak if run_start is not None else None, seen))
        yield _incident_rows(closed, period_s)

    return detect


def detect_incidents(aligned: DataFrame, threshold: float, min_periods: int, period_s: int = 300) -> DataFrame:
    """Streaming incidents over aligned periods, per series, emitted when the run closes.

    A run closes at the first period that does not breach or is not adjacent (a missing period).
    State per series is the open run and the last period seen, so it stays constant-size.
    """
    return aligned.groupBy("resource_id").applyInPandasWithState(
        _detector(threshold, min_periods, period_s), INCIDENT_SCHEMA, RUN_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout,
    )


def close_incidents(spark: SparkSession, checkpoint: str, sink: str, threshold: float, min_periods: int,
                    period_s: int = 300, pending: DataFrame | None = None) -> int:
    """End of input: write incidents still open in the detector's state beside ``sink``; returns how many.

    ``pending`` holds periods that the detector has not been given because their stream may still change
    them. They continue the open runs here, and leave the detector's own state as it is.
    """
    step = pd.Timedelta(seconds=period_s)

    def finish(key: tuple, state: pd.DataFrame, periods: pd.DataFrame) -> pd.DataFrame:
        run = _restored(*state.iloc[0][["run_start", "last_period", "periods", "peak", "seen"]]) if len(state) else _NO_RUN
        run, closed = _advance(key[0], run, periods, threshold, min_periods, step)
        if run[0] is not None and run[2] >= min_periods:
            closed.append((key[0], run[0], run[1] + step, run[2], run[3]))
        return _incident_rows(closed, period_s)

    runs = spark.read.format("statestore").load(checkpoint).select("key.resource_id", "value.groupState.*")
    if pending is None:
        pending = spark.createDataFrame([], ROLLUP_SCHEMA)
    found = (runs.groupBy("resource_id").cogroup(pending.select("resource_id", "period_start", "max_value").groupBy("resource_id"))
             .applyInPandas(finish, INCIDENT_SCHEMA))
    found.write.mode("overwrite").parquet(closed_path(sink))
    return spark.read.parquet(closed_path(sink)).count()

"""Metric alignment, reduction, incident and alert jobs over monitoring points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import metrics
from tablesync.tables import table

COUNTED_SQL = """
SELECT metric_type, resource_id, ts, max(value) AS value, max(location) AS location
FROM metric_points WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""


def metric_align(spark: SparkSession, root: str) -> DataFrame:
    """Every series aligned to 5-minute periods: points, max, mean and rate."""
    return metrics.align(table(spark, root, "metric_points"), "5 minutes")


METRIC_ALIGN_SQL = f"""
WITH p AS ({COUNTED_SQL})
SELECT metric_type, resource_id, max(location) AS location, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start,
       count(*) AS points, max(value) AS max_value, avg(value) AS mean_value, sum(value) / 300.0 AS rate
FROM p GROUP BY metric_type, resource_id, period_start
"""


def metric_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Aligned series combined per metric, location and period: count, sum and mean."""
    aligned = metrics.align(table(spark, root, "metric_points"), "5 minutes")
    return metrics.reduce_series(aligned, ["metric_type", "location"]).select(
        "metric_type", "location", "period_start", "series", "sum_value", "mean_value"
    )


METRIC_REDUCE_SQL = f"""
WITH a AS ({METRIC_ALIGN_SQL})
SELECT metric_type, location, period_start, count(*) AS series, sum(max_value) AS sum_value, avg(max_value) AS mean_value
FROM a GROUP BY 1, 2, 3
"""


def _islands_sql(aligned: str, keys: str, value: str, period_s: int, threshold: float, min_periods: int) -> str:
    return f"""
WITH a AS ({aligned}),
h AS (SELECT {keys}, period_start, {value} AS v FROM a WHERE {value} > {threshold}),
i AS (SELECT *, CAST(epoch(period_start) / {period_s} AS BIGINT)
                - row_number() OVER (PARTITION BY {keys} ORDER BY period_start) AS isl FROM h)
SELECT {keys}, min(period_start) AS start, max(period_start) + INTERVAL {period_s} SECOND AS "end",
       count(*) AS periods, max(v) AS peak
FROM i GROUP BY {keys}, isl HAVING count(*) >= {min_periods}
"""


def threshold_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Freshness incidents: runs of 5-minute periods above 300 s lasting at least 2 periods."""
    pts = table(spark, root, "metric_points").where(F.col("metric_type") == "stream/freshness")
    aligned = metrics.align(pts, "5 minutes")
    return metrics.incidents(aligned, ["metric_type", "resource_id"], "max_value", "5 minutes", ">", 300.0, 2)


def _aligned_sql(metric: str, minutes: int) -> str:
    return f"""
SELECT metric_type, resource_id, max(location) AS location, time_bucket(INTERVAL {minutes} MINUTE, ts) AS period_start,
       max(value) AS max_value
FROM ({COUNTED_SQL}) p WHERE metric_type = '{metric}' GROUP BY metric_type, resource_id, period_start
"""


THRESHOLD_INCIDENTS_SQL = _islands_sql(_aligned_sql("stream/freshness", 5), "metric_type, resource_id", "max_value",
                                       300, 300, 2)


def alert_bytes_billed(spark: SparkSession, root: str) -> DataFrame:
    """Resources and hours whose billed bytes exceed 1 GB."""
    return metrics.billed_bytes(table(spark, root, "metric_points"))


ALERT_BYTES_BILLED_SQL = f"""
SELECT resource_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour, sum(value) AS billed_bytes
FROM ({COUNTED_SQL}) p WHERE metric_type = 'warehouse/billed_bytes'
GROUP BY 1, 2 HAVING sum(value) > 1000000000
"""


def alert_run_duration(spark: SparkSession, root: str) -> DataFrame:
    """Orchestrator runs above 180 minutes, as incidents per DAG resource."""
    return metrics.evaluate(table(spark, root, "metric_points"), metrics.RUN_DURATION)


ALERT_RUN_DURATION_SQL = _islands_sql(_aligned_sql("orchestrator/run_duration", 5), "resource_id", "max_value",
                                      300, 10800, 1)


def alert_executor_count(spark: SparkSession, root: str) -> DataFrame:
    """Active executors summed per location above 100 for more than 10 minutes."""
    return metrics.evaluate(table(spark, root, "metric_points"), metrics.EXECUTOR_COUNT)


ALERT_EXECUTOR_COUNT_SQL = _islands_sql(
    f"""SELECT location, period_start, sum(max_value) AS s
        FROM ({_aligned_sql("batch/active_executors", 1)}) x GROUP BY 1, 2""",
    "location", "s", 60, 100, 11,
)


def alert_freshness_lag(spark: SparkSession, root: str) -> DataFrame:
    """Replication streams whose freshness lag exceeds 300 seconds (1-minute periods)."""
    return metrics.evaluate(table(spark, root, "metric_points"), metrics.FRESHNESS_LAG)


ALERT_FRESHNESS_LAG_SQL = _islands_sql(_aligned_sql("stream/freshness", 1), "resource_id", "max_value", 60, 300, 1)


def alert_unsupported_events(spark: SparkSession, root: str) -> DataFrame:
    """Hourly 24-hour windows in which any replication stream discarded unsupported events."""
    return metrics.unsupported_events(table(spark, root, "metric_points")).select(
        "window_start", "window_end", "streams", "events"
    )


ALERT_UNSUPPORTED_EVENTS_SQL = f"""
WITH p AS (SELECT * FROM ({COUNTED_SQL}) x WHERE metric_type = 'stream/unsupported_events'),
h AS (SELECT resource_id, time_bucket(INTERVAL 1 HOUR, ts) AS hr, sum(value) AS v FROM p GROUP BY 1, 2),
w AS (SELECT resource_id, v, hr - INTERVAL (k) HOUR AS window_start FROM h, range(24) t(k)),
s AS (SELECT window_start, resource_id, sum(v) AS total FROM w GROUP BY 1, 2 HAVING sum(v) > 0)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS streams, sum(total) AS events
FROM s GROUP BY 1
"""


INCIDENT_STREAM_SQL = _islands_sql(_aligned_sql("stream/freshness", 5), "resource_id", "max_value", 300, 300, 2)

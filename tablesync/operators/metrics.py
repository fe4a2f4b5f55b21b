"""Metric alignment, cross-series reduction, threshold incidents and the alert presets.

A metric point is ``(metric_type, resource_id, location, ts, value)``. Points sent twice count
once (largest non-null value per series and timestamp); NULL values are ignored.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("metric_type", "resource_id")


def counted_points(points: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """One point per series and timestamp with its largest non-null value; the series' location kept."""
    return (
        points.where(F.col("value").isNotNull())
        .groupBy(*series, "ts")
        .agg(F.max("value").alias("value"), F.max("location").alias("location"))
    )


def align(points: DataFrame, period: str = "5 minutes", series: Sequence[str] = SERIES) -> DataFrame:
    """One row per series and epoch-aligned period: points, max, mean and rate (sum / period seconds)."""
    seconds = _seconds(period)
    pts = counted_points(points, series)
    return pts.groupBy(*series, F.window("ts", period).start.alias("period_start")).agg(
        F.max("location").alias("location"),
        F.count(F.lit(1)).alias("points"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        (F.sum("value") / F.lit(float(seconds))).alias("rate"),
    ).select(*series, "location", "period_start", "points", "max_value", "mean_value", "rate")


def reduce_series(aligned: DataFrame, by: Sequence[str], value: str = "max_value") -> DataFrame:
    """Combine aligned series per ``by`` and period: number of series, sum and mean."""
    return aligned.groupBy(*by, "period_start").agg(
        F.count(F.lit(1)).alias("series"), F.sum(value).alias("sum_value"), F.avg(value).alias("mean_value")
    )


def _seconds(period: str) -> int:
    amount, unit = period.split()
    unit = unit.lower().rstrip("s")
    return int(amount) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]


#: Periods per chunk in the first level of island detection (one day of 1-minute periods).
CHUNK_PERIODS = 1440


def incidents(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    period: str,
    comparison: str,
    threshold: float,
    min_periods: int = 1,
    time: str = "period_start",
    chunk_periods: int = CHUNK_PERIODS,
) -> DataFrame:
    """Maximal runs of adjacent breaching periods lasting at least ``min_periods``.

    A period with no value, or one that does not breach, ends a run. Runs are found as islands:
    for breaching periods of one series, ``period index - row number`` is constant within a run.
    The numbering runs inside fixed chunks of ``chunk_periods`` periods, so no task holds more
    than one chunk of one series however long or hot the series is; runs that touch a chunk edge
    are then joined across edges with the same island rule over those edge runs only (at most two
    per chunk). Returns ``keys..., start, end (last start + period), periods, peak``.
    """
    seconds = _seconds(period)
    v = F.col(value)
    breach = {">": v > threshold, ">=": v >= threshold, "<": v < threshold, "<=": v <= threshold}[comparison]
    peak = F.max if comparison.startswith(">") else F.min
    idx = (F.unix_seconds(F.col(time)) / F.lit(seconds)).cast("long")
    hits = series.where(breach).select(*keys, idx.alias("__i"), v.alias("v")).withColumn(
        "__chunk", F.floor(F.col("__i") / F.lit(chunk_periods)))
    w = Window.partitionBy(*keys, "__chunk").orderBy("__i")
    pieces = (
        hits.withColumn("__island", F.col("__i") - F.row_number().over(w))
        .groupBy(*keys, "__chunk", "__island")
        .agg(F.min("__i").alias("lo"), F.max("__i").alias("hi"), F.count(F.lit(1)).alias("periods"),
             peak("v").alias("peak"))
    )
    chunk_lo = F.col("__chunk") * F.lit(chunk_periods)
    edge = (F.col("lo") == chunk_lo) | (F.col("hi") == chunk_lo + F.lit(chunk_periods - 1))
    inner = pieces.where(~edge).select(*keys, "lo", "hi", "periods", "peak")
    edges = pieces.where(edge)
    # Edge pieces of consecutive chunks belong to one run when the next starts right after the last.
    ew = Window.partitionBy(*keys).orderBy("lo")
    starts_run = F.coalesce(F.lag("hi").over(ew) + 1 != F.col("lo"), F.lit(True)).cast("int")
    joined = (
        edges.withColumn("__run", F.sum(starts_run).over(ew.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "__run")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("periods").alias("periods"),
             peak("peak").alias("peak"))
        .select(*keys, "lo", "hi", "periods", "peak")
    )
    runs = inner.unionByName(joined)

    def to_ts(c):
        return F.timestamp_seconds(c * F.lit(seconds))

    return runs.where(F.col("periods") >= min_periods).select(
        *keys, to_ts(F.col("lo")).alias("start"), to_ts(F.col("hi") + 1).alias("end"),
        F.col("periods").cast("long").alias("periods"), "peak",
    )


@dataclasses.dataclass(frozen=True)
class AlertRule:
    """A monitoring rule: align one metric per series, optionally reduce across series, compare for a duration."""

    metric: str
    period: str
    threshold: float
    comparison: str = ">"
    min_periods: int = 1
    reduce_by: tuple[str, ...] | None = None
    #: Series that must breach in the same period for the rule to breach (without ``reduce_by``).
    min_series: int = 1


#: Alert presets. Thresholds: billed bytes above 1 GB per hour, runs above 180 minutes, more than
#: 100 active executors for over 10 minutes, replication lag above 300 s.
BYTES_BILLED = AlertRule("warehouse/billed_bytes", "1 hour", 1_000_000_000.0)
RUN_DURATION = AlertRule("orchestrator/run_duration", "5 minutes", 10_800.0)
EXECUTOR_COUNT = AlertRule("batch/active_executors", "1 minute", 100.0, min_periods=11, reduce_by=("location",))
FRESHNESS_LAG = AlertRule("stream/freshness", "1 minute", 300.0)
UNSUPPORTED_EVENTS = AlertRule("stream/unsupported_events", "24 hours", 0.0)


def evaluate(points: DataFrame, rule: AlertRule) -> DataFrame:
    """Incidents of a max-aligned rule, per resource or per ``reduce_by`` labels (summed)."""
    mine = points.where(F.col("metric_type") == rule.metric)
    aligned = align(mine, rule.period)
    if rule.reduce_by:
        reduced = reduce_series(aligned, rule.reduce_by)
        return incidents(reduced, list(rule.reduce_by), "sum_value", rule.period, rule.comparison,
                         rule.threshold, rule.min_periods)
    if rule.min_series > 1:
        v = F.col("max_value")
        breach = {">": v > rule.threshold, ">=": v >= rule.threshold, "<": v < rule.threshold,
                  "<=": v <= rule.threshold}[rule.comparison]
        worst = F.max("max_value") if rule.comparison.startswith(">") else F.min("max_value")
        per_period = (aligned.where(breach).groupBy("metric_type", "period_start")
                      .agg(F.count(F.lit(1)).alias("breaching"), worst.alias("worst"))
                      .where(F.col("breaching") >= rule.min_series))
        return incidents(per_period, ["metric_type"], "worst", rule.period, rule.comparison, rule.threshold,
                         rule.min_periods)
    return incidents(aligned, ["resource_id"], "max_value", rule.period, rule.comparison, rule.threshold,
                     rule.min_periods)


def billed_bytes(points: DataFrame, rule: AlertRule = BYTES_BILLED) -> DataFrame:
    """Resources and hours whose summed billed bytes exceed the threshold."""
    pts = counted_points(points.where(F.col("metric_type") == rule.metric))
    per_hour = pts.groupBy("resource_id", F.window("ts", rule.period).start.alias("hour")).agg(
        F.sum("value").alias("billed_bytes")
    )
    return per_hour.where(F.col("billed_bytes") > rule.threshold)


def sliding_sums(points: DataFrame, window_hours: int = 24, step_hours: int = 1) -> DataFrame:
    """Per resource, sums over ``window_hours``-long windows starting on every ``step_hours``.

    Points are first summed per resource and step (map-side), and only those partial sums are
    spread over the windows that contain them, so the expansion is per step, not per point.
    """
    step = step_hours * 3600
    per_step = points.groupBy("resource_id", F.window("ts", f"{step_hours} hours").start.alias("s")).agg(
        F.sum("value").alias("v")
    )
    spans = window_hours // step_hours
    starts = F.sequence(F.col("s") - F.expr(f"INTERVAL {(spans - 1) * step} SECONDS"), F.col("s"),
                        F.expr(f"INTERVAL {step} SECONDS"))
    spread = per_step.select("resource_id", "v", F.explode(starts).alias("window_start"))
    return spread.groupBy("window_start", "resource_id").agg(F.sum("v").alias("total")).withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {window_hours * 3600} SECONDS")
    )


def unsupported_events(points: DataFrame, rule: AlertRule = UNSUPPORTED_EVENTS) -> DataFrame:
    """Hourly-evaluated 24-hour windows in which at least one stream discarded events."""
    pts = counted_points(points.where(F.col("metric_type") == rule.metric))
    sums = sliding_sums(pts).where(F.col("total") > rule.threshold)
    return sums.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("streams"), F.sum("total").alias("events")
    )

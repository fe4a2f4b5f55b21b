import datetime as dt

from tablesync.operators import metrics

UTC = dt.timezone.utc
PTS = "metric_type string, resource_id string, location string, ts timestamp, value double, received_at timestamp"
T0 = dt.datetime(2024, 6, 1, tzinfo=UTC)
N0 = T0.replace(tzinfo=None)  # collected timestamps are naive UTC


def pt(metric, res, minute, value, loc="eu", sec=3):
    ts = T0 + dt.timedelta(minutes=minute, seconds=sec)
    return (metric, res, loc, ts, value, ts)


def test_align_counts_repeats_once_and_ignores_nulls(spark):
    rows = [pt("m", "r", 0, 1.0), pt("m", "r", 0, 5.0), pt("m", "r", 1, None), pt("m", "r", 2, 3.0), pt("m", "r", 7, 2.0)]
    got = {r.period_start.minute: r for r in metrics.align(spark.createDataFrame(rows, PTS), "5 minutes").collect()}
    assert (got[0].points, got[0].max_value, got[0].mean_value, got[0].rate) == (2, 5.0, 4.0, 8.0 / 300)
    assert got[5].points == 1


def test_incidents_threshold_gap_and_duration(spark):
    values = {0: 400, 5: 301, 10: 300, 15: 500, 20: 600, 30: 700, 35: 800, 40: 900}
    rows = [pt("stream/freshness", "s", m, float(v)) for m, v in values.items()]
    aligned = metrics.align(spark.createDataFrame(rows, PTS), "5 minutes")
    got = [(r.start.minute, r.periods, r.peak) for r in
           metrics.incidents(aligned, ["resource_id"], "max_value", "5 minutes", ">", 300.0, 2).orderBy("start").collect()]
    # 10 equals the threshold and ends the first run; minute 25 is missing and ends the second.
    assert got == [(0, 2, 400.0), (15, 2, 600.0), (30, 3, 900.0)]


def test_executor_alert_sums_series_and_needs_eleven_minutes(spark):
    rows = []
    for m in range(12):
        rows += [pt("batch/active_executors", "a", m, 60.0), pt("batch/active_executors", "b", m, 50.0)]
    quiet = [pt("batch/active_executors", "c", m, 60.0, loc="us") for m in range(12)]
    df = spark.createDataFrame(rows + quiet, PTS)
    got = metrics.evaluate(df, metrics.EXECUTOR_COUNT).collect()
    assert [(r.location, r.periods, r.peak) for r in got] == [("eu", 12, 110.0)]
    short = spark.createDataFrame([r for r in rows if r[3] < T0 + dt.timedelta(minutes=10)], PTS)
    assert metrics.evaluate(short, metrics.EXECUTOR_COUNT).count() == 0


def test_unsupported_events_windows(spark):
    rows = [pt("stream/unsupported_events", "s1", 30, 2.0), pt("stream/unsupported_events", "s2", 90, 0.0)]
    got = sorted((r.window_start, r.streams, r.events) for r in metrics.unsupported_events(spark.createDataFrame(rows, PTS)).collect())
    assert len(got) == 24 and all(s == 1 and e == 2.0 for _, s, e in got)
    assert got[0][0] == N0 - dt.timedelta(hours=23) and got[-1][0] == N0


def test_billed_bytes_hourly_sum(spark):
    rows = [pt("warehouse/billed_bytes", "p", 1, 6e8), pt("warehouse/billed_bytes", "p", 2, 5e8),
            pt("warehouse/billed_bytes", "p", 70, 1e9)]
    got = [(r.hour, r.billed_bytes) for r in metrics.billed_bytes(spark.createDataFrame(rows, PTS)).collect()]
    assert got == [(N0, 1.1e9)]


def test_incidents_join_runs_across_chunk_edges(spark):
    # Made-up series: runs that cross, start at and end at chunk edges of 4 periods.
    breaching = [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 15, 16, 20, 21, 22, 23]
    rows = [("m", "s", T0 + dt.timedelta(minutes=5 * i), 500.0 + i) for i in range(26)
            if i in breaching] + [("m", "s", T0 + dt.timedelta(minutes=5 * i), 1.0) for i in (0, 10, 11, 13, 14, 17)]
    df = spark.createDataFrame(rows, "metric_type string, resource_id string, period_start timestamp, max_value double")
    small = metrics.incidents(df, ["resource_id"], "max_value", "5 minutes", ">", 300.0, 1, chunk_periods=4)
    whole = metrics.incidents(df, ["resource_id"], "max_value", "5 minutes", ">", 300.0, 1, chunk_periods=10_000)
    got = sorted((r.start, r.periods, r.peak) for r in small.collect())
    assert got == sorted((r.start, r.periods, r.peak) for r in whole.collect())
    assert [(p, k) for _, p, k in got] == [(9, 509.0), (1, 512.0), (2, 516.0), (4, 523.0)]


def test_rule_needing_several_breaching_series(spark):
    rows = []
    for m in range(4):
        rows += [pt("stream/freshness", "a", m, 400.0 + m), pt("stream/freshness", "b", m, 500.0 if m < 3 else 10.0)]
    df = spark.createDataFrame(rows, PTS)
    rule = metrics.AlertRule("stream/freshness", "1 minute", 300.0, min_series=2)
    got = [(r.metric_type, r.periods, r.peak) for r in metrics.evaluate(df, rule).collect()]
    assert got == [("stream/freshness", 3, 500.0)]
    lone = metrics.AlertRule("stream/freshness", "1 minute", 300.0, min_series=3)
    assert metrics.evaluate(df, lone).count() == 0

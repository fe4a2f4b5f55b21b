import datetime as dt

from tablesync.operators import runs
from tablesync.operators.runtime_model import score_loads

UTC = dt.timezone.utc
ATT = ("attempt_id long, dag_id string, run_id string, task_id string, try_number int, state string, "
       "start_date timestamp, end_date timestamp, duration double")


def att(i, run, task, try_no, state, start_h=None, end_h=None):
    base = dt.datetime(2024, 1, 1, 3, tzinfo=UTC)
    s = base + dt.timedelta(hours=start_h) if start_h is not None else None
    e = base + dt.timedelta(hours=end_h) if end_h is not None else None
    return (i, "daily", run, task, try_no, state, s, e, None)


def _attempts(spark):
    rows = [
        att(1, "r1", "g01_a_heavy_p1", 1, "failed", 0, 1), att(2, "r1", "g01_a_heavy_p1", 2, "success", 1, 2),
        att(3, "r1", "g02_b_light_p2", 1, "upstream_failed"), att(4, "r1", "execution_summary", 1, "success", 2, 4),
        att(5, "r2", "g01_a_heavy_p1", 1, None), att(6, "r2", "g03_c_light_p1", 1, "skipped", 0, 0.5),
    ]
    return spark.createDataFrame(rows, ATT)


def test_latest_attempts_fill_no_ti(spark):
    got = {(r.run_id, r.task_id): (r.try_number, r.state) for r in runs.latest_attempts(_attempts(spark)).collect()}
    assert got == {
        ("r1", "g01_a_heavy_p1"): (2, "success"), ("r1", "g02_b_light_p2"): (1, "upstream_failed"),
        ("r1", "g03_c_light_p1"): (None, "no_ti"), ("r2", "g01_a_heavy_p1"): (1, None),
        ("r2", "g02_b_light_p2"): (None, "no_ti"), ("r2", "g03_c_light_p1"): (1, "skipped"),
    }


def test_run_summary_lists(spark):
    got = {r.run_id: r for r in runs.run_summary(_attempts(spark)).collect()}
    assert got["r1"].ok == ["g01_a_heavy_p1"] and got["r1"].failed == [] and got["r1"].skipped == []
    assert got["r1"].states["g03_c_light_p1"] == "no_ti" and got["r2"].states["g01_a_heavy_p1"] is None
    assert got["r2"].skipped == ["g03_c_light_p1"]


def test_priority_gate(spark):
    got = {r.run_id: (r.gate_open, r.not_ok) for r in runs.priority_gate(_attempts(spark)).collect()}
    assert got == {"r1": (False, ["g03_c_light_p1"]), "r2": (False, ["g01_a_heavy_p1", "g03_c_light_p1"])}


def test_retry_stats_and_timeline(spark):
    stats = {r.task_id: (r.runs, r.retried_runs, r.max_try, r.final_failed_runs)
             for r in runs.retry_stats(_attempts(spark)).collect()}
    assert stats["g01_a_heavy_p1"] == (2, 1, 2, 0)
    tl = {r.run_id: r for r in runs.run_timeline(_attempts(spark), limit_s=3 * 3600).collect()}
    assert tl["r1"].span_s == 4 * 3600 and tl["r1"].too_long and tl["r2"].span_s == 1800 and not tl["r2"].too_long


LOG = ("log_id long, run_date date, job_kind string, group_name string, table_name string, started_at timestamp, "
       "seconds double, rows_written long, status string, error_message string, load_mode string, read_partitions int")


def log(i, day, table, seconds, rows, status, err=None, group="g1"):
    d = dt.date(2024, 1, 1) + dt.timedelta(days=day)
    return (i, d, "light", group, table, dt.datetime(d.year, d.month, d.day, 1, tzinfo=UTC) + dt.timedelta(minutes=i),
            seconds, rows, status, err, "incremental", 8)


def test_load_report_and_failure_history(spark):
    rows = [log(1, 0, "a.t1", 1.005, 10, "success"), log(2, 0, "A.T2", 2.0, None, "failed", "boom\nstack"),
            log(2, 0, "A.T2", 2.0, None, "failed", "boom\nstack"), log(3, 0, "a.t2", None, None, "FAILED", "late\nx"),
            log(4, 1, "a.t1", 3.0, 5, "SUCCESS")]
    df = spark.createDataFrame(rows, LOG)
    rep = {(r.run_date.day, r.group_name): r for r in runs.load_report(df).collect()}
    r0 = rep[(1, "g1")]
    assert (r0.tables, r0.failed_tables, r0.total_seconds, r0.all_ok) == (3, ["A.T2"], 3.01, False)
    assert rep[(2, "g1")].all_ok
    hist = {r.table_name: r for r in runs.failure_history(df).collect()}
    assert list(hist) == ["A.T2"] and hist["A.T2"].failures == 2 and hist["A.T2"].last_error == "late"


def test_runtime_anomalies_flag_far_loads(spark):
    secs = [10.0, 11.0, 9.0, 10.0, 11.0, 9.0, 10.0, 100.0, 10.0]
    df = spark.createDataFrame([log(i, i, "T", s, 100, "success") for i, s in enumerate(secs)], LOG)
    got = {r.log_id: r for r in runs.runtime_anomalies(df).collect()}
    assert got[0].prev_n == 0 and got[0].mean_prev is None and got[1].std_prev is None
    assert got[7].is_anomaly and not got[6].is_anomaly and not got[8].is_anomaly


def test_unattempted(spark):
    df = spark.createDataFrame([log(1, 0, "a.t1", 1.0, 1, "success"), log(2, 1, "A.T2 ", 1.0, 1, "success")], LOG)
    specs = spark.createDataFrame([("g1", "A.T1"), ("g1", "a.t2"), ("g2", "A.T3")], "group_name string, oracle_name string")
    got = {(r.run_date.day, r.group_name, r.table_name) for r in runs.unattempted(df, specs).collect()}
    assert got == {(1, "g1", "A.T2"), (1, "g2", "A.T3"), (2, "g1", "A.T1"), (2, "g2", "A.T3")}


def test_runtime_model_learns_size_and_flags_held_out_outliers(spark):
    rows, i = [], 0
    for day in range(40):
        for table, per_row in (("SMALL", 0.001), ("BIG", 0.01)):
            n = 1000 * (1 + day % 5)
            secs = n * per_row * (1.0 + 0.02 * ((day * 7) % 5 - 2))
            if day == 38 and table == "BIG":
                secs *= 20
            rows.append(log(i, day, table, secs, n, "success"))
            i += 1
    df = spark.createDataFrame(rows, LOG)
    scored = score_loads(df, dt.date(2024, 1, 1) + dt.timedelta(days=30)).collect()
    flagged = {(r.table_name, r.run_date.day) for r in scored if r.is_anomaly}
    assert flagged == {("BIG", 8)}
    normal = [r for r in scored if not r.is_anomaly]
    assert all(abs(r.expected_seconds - r.seconds) / r.seconds < 0.1 for r in normal)


def test_lookback_across_chunks_matches_plain_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = random.Random(3)
    # Made-up ledger of one hot table: many loads on some days, none on others, ties in start time.
    rows = []
    for i in range(400):
        day = rnd.choice([0, 0, 0, 1, 5, 6, 6, 9])
        rows.append(log(i, day, "HOT", float(rnd.randint(1, 50)), 10, "success"))
    df = spark.createDataFrame(rows, LOG).withColumn("started_at", F.date_trunc("hour", "started_at"))
    got = runs.lookback_stats(df, "table_name", ["started_at", "log_id"], "seconds", 7, F.to_date("started_at"))
    w = Window.partitionBy("table_name").orderBy("started_at", "log_id").rowsBetween(-7, -1)
    want = df.select("log_id", F.count("seconds").over(w).alias("n"), F.avg("seconds").over(w).alias("m"),
                     F.stddev_samp("seconds").over(w).alias("s"))
    a = {r.log_id: (r.prev_n, r.mean_prev, r.std_prev) for r in got.collect()}
    b = {r.log_id: (r.n, r.m, r.s) for r in want.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key][0] == b[key][0]
        for x, y in zip(a[key][1:], b[key][1:]):
            assert (x is None and y is None) or abs(x - y) < 1e-9


def test_daily_run_summary_writes_one_document_per_run(spark, data_root):
    import glob
    import json

    from tablesync.jobs import runs as run_jobs

    root = f"{data_root}/sf0.001"
    out = run_jobs.daily_run_summary(spark, root)
    n_runs = out.count()
    base = spark.sparkContext.getCheckpointDir()
    docs = [p for p in glob.glob(f"{base.replace('file:', '')}/tablesync-work/run-summaries-*/dag_id=*/run_id=*/*.json")]
    lines = [json.loads(line) for p in docs for line in open(p) if line.strip()]
    assert len(lines) >= n_runs and all("execution_date" in d and "generated_at" in d and "states" in d for d in lines)


def test_daily_run_summary_reads_no_file_for_each_run(spark, scratch):
    from tablesync.jobs import runs as run_jobs

    spark.range(60).selectExpr("id as attempt_id", "'d' as dag_id", "concat('2024-01-01_', id) as run_id", "'t' as task_id", "1 as try_number",
                               "if(id = 7, null, 'success') as state").write.parquet(f"{scratch}/task_attempts.parquet")
    out = run_jobs.daily_run_summary(spark, scratch)
    assert len(out.inputFiles()) < 60
    assert {r.run_id: r.states for r in out.collect()} == {f"2024-01-01_{i}": {"t": None if i == 7 else "success"} for i in range(60)}


def test_grid_holds_any_number_of_tasks(spark):
    tasks = spark.range(10_001).selectExpr("id as attempt_id", "'d' as dag_id", "if(id = 0, 'r1', 'r2') as run_id", "concat('t', id) as task_id",
                                           "1 as try_number", "'success' as state")
    states = {r.run_id: r["count"] for r in runs.latest_attempts(tasks).where("state <> 'no_ti'").groupBy("run_id").count().collect()}
    assert runs.latest_attempts(tasks).count() == 2 * 10_001 and states == {"r1": 1, "r2": 10_000}

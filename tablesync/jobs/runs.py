"""Reports over the scheduler's task history and the load ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import runs
from tablesync.operators.runtime_model import score_loads
from tablesync.session import materialize, prepare, work_dir
from tablesync.tables import table

#: Run summaries that one task writes, each to a file of its own.
DOCUMENTS_PER_TASK = 200

LATEST_TRIES_SQL = """
SELECT dag_id, run_id, task_id, try_number, state FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY try_number DESC, attempt_id DESC) AS rn
  FROM task_attempts) WHERE rn = 1
"""

GRID_SQL = """
SELECT r.dag_id, r.run_id, t.task_id FROM (SELECT DISTINCT dag_id, run_id FROM task_attempts) r
CROSS JOIN (SELECT DISTINCT task_id FROM task_attempts WHERE task_id <> 'execution_summary') t
"""


def latest_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Every run times every expected task: the highest try and its state, or ``no_ti``."""
    return runs.latest_attempts(table(spark, root, "task_attempts"))


LATEST_ATTEMPT_SQL = f"""
WITH g AS ({GRID_SQL}), l AS ({LATEST_TRIES_SQL})
SELECT g.dag_id, g.run_id, g.task_id, CAST(l.try_number AS INTEGER) AS try_number,
       CASE WHEN l.try_number IS NULL THEN 'no_ti' ELSE l.state END AS state
FROM g LEFT JOIN l ON g.dag_id = l.dag_id AND g.run_id = l.run_id AND g.task_id = l.task_id
"""


def daily_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: final state of every expected task and the succeeded, failed and skipped lists.

    Each run's summary is also saved as one JSON document under a folder per DAG, carrying the
    run's logical date and the time it was generated. The result is the table that the documents are written from,
    as reading one small file for each run takes longer than all else.
    """
    prepare(spark)
    summary = materialize(runs.run_summary(table(spark, root, "task_attempts")), spark, "run-summary-rows")
    docs = summary.select(
        "dag_id", "run_id", "states", "ok", "failed", "skipped",
        runs.run_date_of(F.col("run_id")).cast("string").alias("execution_date"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("generated_at"),
    )
    path = work_dir(spark, "run-summaries")
    # Tasks move their own documents into place; otherwise they are all moved one by one at the end of the job.
    (docs.repartition(1 + summary.count() // DOCUMENTS_PER_TASK, "dag_id", "run_id").write.partitionBy("dag_id", "run_id")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("error").json(path))
    return summary


DAILY_RUN_SUMMARY_SQL = f"""
WITH a AS ({LATEST_ATTEMPT_SQL})
SELECT dag_id, run_id, map_from_entries(list((task_id, state) ORDER BY task_id)) AS states,
       coalesce(list(task_id ORDER BY task_id) FILTER (WHERE state = 'success'), []) AS ok,
       coalesce(list(task_id ORDER BY task_id) FILTER (WHERE state = 'failed'), []) AS failed,
       coalesce(list(task_id ORDER BY task_id) FILTER (WHERE state = 'skipped'), []) AS skipped
FROM a GROUP BY 1, 2
"""


def priority_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per run: whether all priority-1 groups succeeded, and which did not."""
    return runs.priority_gate(table(spark, root, "task_attempts"))


PRIORITY_GATE_SQL = f"""
WITH g AS (SELECT r.dag_id, r.run_id, t.task_id FROM (SELECT DISTINCT dag_id, run_id FROM task_attempts) r
           CROSS JOIN (SELECT DISTINCT task_id FROM task_attempts WHERE ends_with(task_id, '_p1')) t),
l AS ({LATEST_TRIES_SQL}),
j AS (SELECT g.dag_id, g.run_id, g.task_id, l.state FROM g LEFT JOIN l
      ON g.dag_id = l.dag_id AND g.run_id = l.run_id AND g.task_id = l.task_id),
r AS (SELECT DISTINCT dag_id, run_id FROM task_attempts),
n AS (SELECT dag_id, run_id, list(task_id ORDER BY task_id) FILTER (WHERE state IS DISTINCT FROM 'success') AS not_ok
      FROM j GROUP BY 1, 2)
SELECT r.dag_id, r.run_id, coalesce(len(n.not_ok), 0) = 0 AS gate_open, coalesce(n.not_ok, []) AS not_ok
FROM r LEFT JOIN n ON r.dag_id = n.dag_id AND r.run_id = n.run_id
"""


def task_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per DAG and task: runs, retried runs, highest try and finally failed runs."""
    return runs.retry_stats(table(spark, root, "task_attempts"))


TASK_RETRY_STATS_SQL = f"""
WITH l AS ({LATEST_TRIES_SQL})
SELECT dag_id, task_id, count(*) AS runs, count(*) FILTER (WHERE try_number > 1) AS retried_runs,
       CAST(max(try_number) AS INTEGER) AS max_try, count(*) FILTER (WHERE state = 'failed') AS final_failed_runs
FROM l GROUP BY 1, 2
"""


def run_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per run: first start, last end, span and whether it exceeded 180 minutes."""
    return runs.run_timeline(table(spark, root, "task_attempts"))


RUN_TIMELINE_SQL = """
WITH r AS (SELECT dag_id, run_id, min(start_date) AS first_start, max(end_date) AS last_end,
                  max(end_date) FILTER (WHERE ends_with(task_id, '_p1')) AS p1_end
           FROM task_attempts GROUP BY 1, 2)
SELECT dag_id, run_id, first_start, last_end, (epoch_us(last_end) - epoch_us(first_start)) / 1e6 AS span_s, p1_end,
       coalesce((epoch_us(last_end) - epoch_us(first_start)) / 1e6 > 10800, false) AS too_long
FROM r
"""

CLEAN_LEDGER_SQL = """
SELECT * EXCLUDE (table_name, status, rn), upper(trim(table_name)) AS table_name, lower(trim(status)) AS status FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id) AS rn FROM load_log) WHERE rn = 1
"""


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and group: tables, failed tables, total seconds and all-ok flag."""
    return runs.load_report(table(spark, root, "load_log"))


LOAD_REPORT_SQL = f"""
WITH l AS ({CLEAN_LEDGER_SQL})
SELECT run_date, group_name, count(*) AS tables,
       coalesce(list(DISTINCT table_name ORDER BY table_name) FILTER (WHERE status = 'failed'), []) AS failed_tables,
       CAST(round(coalesce(sum(CAST(seconds AS DECIMAL(38,9))), 0), 2) AS DOUBLE) AS total_seconds,
       count(*) FILTER (WHERE status = 'failed') = 0 AS all_ok
FROM l GROUP BY 1, 2
"""


def table_failure_history(spark: SparkSession, root: str) -> DataFrame:
    """Per table with failures: loads, failures, latest failure date and its first error line."""
    return runs.failure_history(table(spark, root, "load_log"))


TABLE_FAILURE_HISTORY_SQL = f"""
WITH l AS ({CLEAN_LEDGER_SQL}),
f AS (SELECT table_name, arg_max(run_date, (started_at, log_id)) AS last_failure,
             arg_max(CASE WHEN error_message IS NOT NULL THEN regexp_extract(error_message, '^([^\\r\\n]*)', 1) END,
                     (started_at, log_id)) AS last_error
      FROM l WHERE status = 'failed' GROUP BY 1)
SELECT l.table_name, count(*) AS loads, count(*) FILTER (WHERE status = 'failed') AS failures,
       any_value(f.last_failure) AS last_failure, any_value(f.last_error) AS last_error
FROM l JOIN f ON l.table_name = f.table_name GROUP BY 1
"""


def runtime_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Loads far (3 standard deviations) from the table's previous 7 loads."""
    return runs.runtime_anomalies(table(spark, root, "load_log"))


RUNTIME_ANOMALIES_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LEDGER_SQL}) WHERE status = 'success' AND seconds IS NOT NULL),
w AS (SELECT log_id, table_name, run_date, seconds,
             CAST(count(seconds) OVER p AS INTEGER) AS prev_n, avg(seconds) OVER p AS mean_prev,
             stddev_samp(seconds) OVER p AS std_prev
      FROM l WINDOW p AS (PARTITION BY table_name ORDER BY started_at, log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT log_id, table_name, run_date, seconds, prev_n, mean_prev, CASE WHEN prev_n >= 2 THEN std_prev END AS std_prev,
       coalesce(prev_n = 7 AND std_prev > 0 AND abs(seconds - mean_prev) > 3 * std_prev, false) AS is_anomaly
FROM w
"""


def load_throughput_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rows per second per source table."""
    return runs.throughput_trend(table(spark, root, "load_log"))


LOAD_THROUGHPUT_TREND_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LEDGER_SQL}) WHERE status = 'success' AND seconds IS NOT NULL AND rows_written IS NOT NULL)
SELECT table_name, CAST(date_trunc('week', run_date) AS DATE) AS week, count(*) AS loads,
       CAST(sum(rows_written) AS BIGINT) AS rows_written, sum(seconds) AS seconds,
       CASE WHEN sum(seconds) <> 0 THEN sum(rows_written) / sum(seconds) END AS rows_per_second
FROM l GROUP BY 1, 2
"""


def unattempted_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: manifest tables no load job attempted."""
    return runs.unattempted(table(spark, root, "load_log"), table(spark, root, "table_specs"))


UNATTEMPTED_TABLES_SQL = """
WITH d AS (SELECT DISTINCT run_date FROM load_log),
m AS (SELECT DISTINCT group_name, upper(trim(oracle_name)) AS table_name FROM table_specs),
a AS (SELECT DISTINCT run_date, upper(trim(table_name)) AS table_name FROM load_log)
SELECT d.run_date, m.group_name, m.table_name FROM d CROSS JOIN m
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.run_date = d.run_date AND a.table_name = m.table_name)
"""


def runtime_model(spark: SparkSession, root: str, holdout_days: int = 14) -> DataFrame:
    """Expected load duration per table learned from history and size, scoring the latest loads.

    The model is fitted on successful loads before the last ``holdout_days`` of the ledger and
    scores the loads after that cut-off, so its accuracy is measured on loads it never saw.
    """
    ledger = table(spark, root, "load_log")
    last = ledger.agg(F.max("run_date")).first()[0]
    cutoff = (last - dt.timedelta(days=holdout_days)) if last is not None else dt.date(1970, 1, 1)
    return score_loads(ledger, cutoff)

"""Load-ledger reports: schema history, failures by kind, surplus appends, lag, task incidents and the daily dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import ledger
from tablesync.tables import table


def schema_evolution_history(spark: SparkSession, root: str) -> DataFrame:
    """Per target table, the sequence of schema changes that loads accepted."""
    return ledger.schema_history(table(spark, root, "load_log"), table(spark, root, "load_columns"))


SCHEMA_EVOLUTION_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT log_id, run_date, started_at FROM load_log),
c AS (SELECT bq_name, log_id, upper(column_name) AS name, min({'t': data_type, 'm': mode}) AS k FROM load_columns GROUP BY ALL),
r AS (SELECT bq_name, log_id, run_date, row_number() OVER (PARTITION BY bq_name ORDER BY started_at, log_id) AS n
      FROM (SELECT DISTINCT bq_name, log_id FROM c) JOIN l USING (log_id)),
x AS (SELECT r.bq_name, r.n, c.name, c.k FROM r JOIN c USING (bq_name, log_id)),
d AS (SELECT coalesce(b.bq_name, a.bq_name) AS bq_name, coalesce(b.n, a.n + 1) AS n, coalesce(b.name, a.name) AS column_name,
             a.k.t AS ot, a.k.m AS om, b.k.t AS nt, b.k.m AS nm, a.n IS NULL AS is_new, b.n IS NULL AS is_gone
      FROM x a FULL JOIN x b ON a.bq_name = b.bq_name AND a.name = b.name AND b.n = a.n + 1),
f AS (SELECT bq_name, n, column_name, 'added' AS change, NULL AS old_value, nt AS new_value FROM d WHERE is_new AND n > 1
      UNION ALL SELECT bq_name, n, column_name, 'dropped', ot, NULL FROM d WHERE is_gone
      UNION ALL SELECT bq_name, n, column_name, 'retyped', ot, nt FROM d WHERE ot <> nt
      UNION ALL SELECT bq_name, n, column_name, CASE nm WHEN 'NULLABLE' THEN 'relaxed' ELSE 'tightened' END, om, nm FROM d WHERE om <> nm)
SELECT f.bq_name, CAST(1 + dense_rank() OVER (PARTITION BY f.bq_name ORDER BY f.n) AS INTEGER) AS version, r.log_id, r.run_date,
       column_name, change, old_value, new_value
FROM f JOIN r ON f.bq_name = r.bq_name AND f.n = r.n
"""


def failure_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Load failures of all tables by kind of error."""
    return ledger.failure_signatures(table(spark, root, "load_log"))


FAILURE_SIGNATURES_SQL = r"""
WITH f AS (SELECT DISTINCT log_id, table_name, run_date, error_message FROM load_log WHERE lower(status) = 'failed'),
s AS (SELECT *, trim(regexp_replace(regexp_extract(error_message, '^[^\r\n]*'), '[0-9]+', '#', 'g'), ' ') AS line FROM f)
SELECT CASE WHEN length(line) > 0 THEN line ELSE 'unknown' END AS signature, count(*) AS failures,
       count(DISTINCT upper(table_name)) AS tables, min(run_date) AS first_date, max(run_date) AS last_date
FROM s GROUP BY 1
"""


def repeated_appends(spark: SparkSession, root: str) -> DataFrame:
    """Manifest tables whose loads append rows that the target already holds."""
    return ledger.repeated_appends(table(spark, root, "table_specs"), table(spark, root, "load_log"))


REPEATED_APPENDS_SQL = """
WITH e AS (SELECT group_name, upper(trim(oracle_name)) AS table_name,
                  bool_or(coalesce(trim(date_column), '') = '') AS undated
           FROM table_specs WHERE reload IS NOT TRUE AND (coalesce(trim(date_column), '') = ''
                OR (contains(group_name, '_heavy_') AND coalesce(trim(start_date), '') <> '')) GROUP BY ALL),
l AS (SELECT DISTINCT log_id, group_name, upper(trim(table_name)) AS table_name, started_at, coalesce(rows_written, 0) AS n
      FROM load_log WHERE lower(status) = 'success'),
s AS (SELECT group_name, table_name, count(*) AS c, sum(n) AS t, arg_max(n, (started_at, log_id)) AS latest FROM l GROUP BY ALL)
SELECT e.group_name, e.table_name, CASE WHEN undated THEN 'no_date_column' ELSE 'fixed_window' END AS cause,
       CAST(coalesce(c, 0) AS BIGINT) AS loads, CAST(coalesce(t, 0) AS BIGINT) AS rows_appended, CAST(coalesce(t - latest, 0) AS BIGINT) AS surplus_rows
FROM e LEFT JOIN s USING (group_name, table_name)
"""


def ingestion_lag(spark: SparkSession, root: str) -> DataFrame:
    """For every run date, how many days each manifest table's copy is behind."""
    return ledger.ingestion_lag(table(spark, root, "table_specs"), table(spark, root, "load_log"))


INGESTION_LAG_SQL = """
WITH d AS (SELECT DISTINCT run_date FROM load_log), t AS (SELECT DISTINCT upper(trim(oracle_name)) AS table_name FROM table_specs),
s AS (SELECT DISTINCT upper(trim(table_name)) AS table_name, run_date AS loaded FROM load_log WHERE lower(status) = 'success')
SELECT run_date, table_name, last_loaded, CAST(run_date - last_loaded AS INTEGER) AS lag_days
FROM (SELECT d.run_date, t.table_name, max(s.loaded) AS last_loaded
      FROM d CROSS JOIN t LEFT JOIN s ON s.table_name = t.table_name AND s.loaded <= d.run_date GROUP BY 1, 2)
"""


def alert_run_failures(spark: SparkSession, root: str) -> DataFrame:
    """Troubles of the daily runs' tasks, from the first failure until the task succeeds again."""
    return ledger.task_incidents(table(spark, root, "task_attempts"))


ALERT_RUN_FAILURES_SQL = """
WITH s AS (SELECT dag_id, task_id, run_id, arg_max({'s': state}, (try_number, attempt_id)).s AS state FROM task_attempts
           WHERE task_id <> 'execution_summary' GROUP BY ALL),
f AS (SELECT a.*, (SELECT min(b.run_id) FROM s b WHERE b.dag_id = a.dag_id AND b.task_id = a.task_id AND b.run_id > a.run_id
                   AND b.state = 'success') AS resolved_run FROM s a WHERE a.state = 'failed')
SELECT dag_id, task_id, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS failed_runs, resolved_run
FROM f GROUP BY dag_id, task_id, resolved_run
"""


def operations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily dashboard of loads, replicated changes and billed bytes."""
    return ledger.operations_daily(table(spark, root, "load_log"), table(spark, root, "change_events"), table(spark, root, "metric_points"))


OPERATIONS_DAILY_SQL = """
WITH l AS (SELECT run_date AS day, count(*) AS loads, count(*) FILTER (lower(status) = 'failed') AS failed_loads, CAST(sum(rows_written) AS BIGINT) AS rows_written
           FROM (SELECT DISTINCT log_id, run_date, status, rows_written FROM load_log) GROUP BY 1),
e AS (SELECT event_uuid, min(arrival_ts) AS a, arg_min(commit_ts, arrival_ts) AS c FROM change_events GROUP BY 1),
c AS (SELECT CAST(c AS DATE) AS day, count(*) AS changes, count(*) FILTER (a - c > INTERVAL 300 SECONDS) AS slow_changes FROM e GROUP BY 1),
p AS (SELECT resource_id, ts, max(value) AS v FROM metric_points WHERE metric_type = 'warehouse/billed_bytes' AND NOT isnan(value) GROUP BY ALL),
b AS (SELECT CAST(ts AS DATE) AS day, sum(v) AS billed_bytes FROM p GROUP BY 1)
SELECT day, coalesce(loads, 0) AS loads, coalesce(failed_loads, 0) AS failed_loads, rows_written, coalesce(changes, 0) AS changes,
       coalesce(slow_changes, 0) AS slow_changes, billed_bytes
FROM l FULL JOIN c USING (day) FULL JOIN b USING (day)
"""

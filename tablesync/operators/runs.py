"""Run analytics over scheduler task attempts and the load ledger.

Per-run outputs lay out every run times the tasks of the DAG definition; the task list is an aggregate
within the plan. Everything else is grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.topk import latest

SUMMARY_TASK = "execution_summary"


def expected_tasks(attempts: DataFrame) -> Column:
    """Every distinct task of ``attempts`` except the run-summary task, as one array that stays in the plan."""
    return attempts.where(F.col("task_id") != SUMMARY_TASK).agg(F.collect_set("task_id")).scalar()


def latest_tries(attempts: DataFrame) -> DataFrame:
    """Per (dag, run, task): the highest try and its state (ties by greatest attempt id)."""
    return latest(
        attempts, ["dag_id", "run_id", "task_id"], [F.col("try_number"), F.col("attempt_id")], ["try_number", "state"]
    )


def _grid(attempts: DataFrame, tasks: Column) -> DataFrame:
    """Every run times ``tasks`` (one row with a null task where there are none): highest try and its state."""
    grid = attempts.select("dag_id", "run_id").distinct().select("dag_id", "run_id", F.explode_outer(tasks).alias("task_id"))
    joined = grid.join(latest_tries(attempts), ["dag_id", "run_id", "task_id"], "left")
    state = F.when(F.col("try_number").isNull(), F.lit("no_ti")).otherwise(F.col("state"))
    return joined.select("dag_id", "run_id", "task_id", F.col("try_number").cast("int"), state.alias("state"))


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Every run times every expected task: highest try and its state, ``no_ti`` when it never ran."""
    return _grid(attempts, expected_tasks(attempts)).where(F.col("task_id").isNotNull())


def _sorted_tasks_with(state: str) -> Column:
    return F.array_sort(F.filter(F.collect_list(F.when(F.col("state") == state, F.col("task_id"))), lambda x: x.isNotNull()))


def run_summary(attempts: DataFrame) -> DataFrame:
    """Per run: task-to-state map and the sorted ``ok``, ``failed`` and ``skipped`` task lists.

    Other states (``upstream_failed``, ``no_ti``, NULL) appear only in the map.
    """
    per_task = latest_attempts(attempts)
    return per_task.groupBy("dag_id", "run_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("task_id", "state")))).alias("states"),
        _sorted_tasks_with("success").alias("ok"),
        _sorted_tasks_with("failed").alias("failed"),
        _sorted_tasks_with("skipped").alias("skipped"),
    )


def run_date_of(run_id: Column) -> Column:
    """The logical date in a run id such as ``scheduled__2024-01-01T03:00:00+00:00``."""
    return F.to_date(F.regexp_extract(run_id, r"(\d{4}-\d{2}-\d{2})", 1))


def priority_gate(attempts: DataFrame, suffix: str = "_p1") -> DataFrame:
    """Per run: whether every priority-1 task's highest try succeeded, and the ones that did not."""
    per_task = _grid(attempts, expected_tasks(attempts.where(F.col("task_id").endswith(suffix))))
    not_ok = F.array_sort(
        F.filter(F.collect_list(F.when(~F.coalesce(F.col("state") == "success", F.lit(False)), F.col("task_id"))),
                 lambda x: x.isNotNull())
    )
    out = per_task.groupBy("dag_id", "run_id").agg(not_ok.alias("not_ok"))
    return out.select("dag_id", "run_id", (F.size("not_ok") == 0).alias("gate_open"), "not_ok")


def retry_stats(attempts: DataFrame) -> DataFrame:
    """Per DAG and task: runs, runs that needed retries, highest try and runs that finally failed."""
    tries = latest_tries(attempts)
    return tries.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("try_number") > 1).alias("retried_runs"),
        F.max("try_number").cast("int").alias("max_try"),
        F.count_if(F.col("state") == "failed").alias("final_failed_runs"),
    )


def run_timeline(attempts: DataFrame, limit_s: float = 10_800.0, suffix: str = "_p1") -> DataFrame:
    """Per run: first start, last end, span in seconds, end of priority-1 tasks and the over-limit flag."""
    out = attempts.groupBy("dag_id", "run_id").agg(
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.max(F.when(F.col("task_id").endswith(suffix), F.col("end_date"))).alias("p1_end"),
    )
    span = ((F.unix_micros("last_end") - F.unix_micros("first_start")) / F.lit(1_000_000.0)).cast("double")
    return out.select(
        "dag_id", "run_id", "first_start", "last_end", span.alias("span_s"), "p1_end",
        F.coalesce(span > F.lit(limit_s), F.lit(False)).alias("too_long"),
    )


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with exact repeats of a log id removed, upper-cased table names, lower-cased status."""
    return ledger.dropDuplicates(["log_id"]).withColumn("table_name", F.upper(F.trim("table_name"))).withColumn(
        "status", F.lower(F.trim("status"))
    )


def load_report(ledger: DataFrame) -> DataFrame:
    """Per run date and group: tables, failed tables, total seconds (2 decimals) and all-ok flag."""
    rows = clean_ledger(ledger)
    failed = F.col("status") == "failed"
    return rows.groupBy("run_date", "group_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.array_sort(F.collect_set(F.when(failed, F.col("table_name")))).alias("failed_tables"),
        F.round(F.coalesce(F.sum(F.col("seconds").cast("decimal(38,9)")), F.lit(0)), 2).cast("double").alias("total_seconds"),
        (F.count_if(failed) == 0).alias("all_ok"),
    )


def failure_history(ledger: DataFrame) -> DataFrame:
    """Per table with failures: loads, failures, date of the latest failure and its first error line."""
    rows = clean_ledger(ledger)
    failed = F.col("status") == "failed"
    first_line = F.regexp_extract(F.coalesce(F.col("error_message"), F.lit("")), r"^([^\r\n]*)", 1)
    last = F.max(F.when(failed, F.struct(F.col("started_at"), F.col("log_id"), F.col("run_date"),
                                         F.when(F.col("error_message").isNotNull(), first_line).alias("err"))))
    out = rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("loads"), F.count_if(failed).alias("failures"), last.alias("__last")
    )
    return out.where(F.col("failures") > 0).select(
        "table_name", "loads", "failures", F.col("__last.run_date").alias("last_failure"),
        F.col("__last.err").alias("last_error"),
    )


def successful_loads(ledger: DataFrame) -> DataFrame:
    return clean_ledger(ledger).where((F.col("status") == "success") & F.col("seconds").isNotNull())


def lookback_stats(
    df: DataFrame, key: str, order: list[str], value: str, n: int, chunk: Column
) -> DataFrame:
    """Count, mean and sample deviation of ``value`` over the ``n`` rows before each row of its key.

    Rows are numbered per key in ``order`` without ever holding a whole key in one task: they are
    numbered inside chunks (``chunk``, for example the day), and each chunk's starting offset comes
    from a running sum over per-chunk counts. A chunk then only needs the ``n`` rows just before
    its offset, which are found by an equi-join on ``(key, offset // n)`` buckets, so each row is
    copied at most ``n`` times. The window runs per (key, chunk).
    """
    base = df.withColumn("__chunk", chunk)
    counts = base.groupBy(key, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = base.join(offsets.select(key, "__chunk", "__off"), [key, "__chunk"]).withColumn(
        "__i", F.col("__off") + F.row_number().over(Window.partitionBy(key, "__chunk").orderBy(*order)) - 1
    )
    starts = offsets.select(key, F.col("__chunk").alias("__target"), F.col("__off").alias("__start"),
                            F.floor(F.col("__off") / F.lit(n)).alias("__b"))
    candidates = numbered.select(key, "__i", value, F.explode(F.array(
        F.floor(F.col("__i") / F.lit(n)), F.floor(F.col("__i") / F.lit(n)) + 1)).alias("__b"))
    carry = (candidates.join(starts, [key, "__b"])
             .where((F.col("__start") > F.col("__i")) & (F.col("__start") - F.lit(n) <= F.col("__i")))
             .select(key, F.col("__target").alias("__chunk"), "__i", value, F.lit(True).alias("__carry")))
    mine = numbered.withColumn("__carry", F.lit(False))
    both = mine.unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(key, "__chunk").orderBy("__i").rowsBetween(-n, -1)
    stats = both.select(
        "*",
        F.count(value).over(w).cast("int").alias("prev_n"),
        F.avg(value).over(w).alias("mean_prev"),
        F.stddev_samp(value).over(w).alias("std_prev"),
    )
    return stats.where(~F.col("__carry")).drop("__chunk", "__off", "__i", "__carry")


def runtime_anomalies(ledger: DataFrame, n: int = 7, k: float = 3.0) -> DataFrame:
    """Loads whose duration is more than ``k`` standard deviations from the table's previous ``n`` loads."""
    rows = successful_loads(ledger).select("log_id", "table_name", "run_date", "started_at", "seconds")
    out = lookback_stats(rows, "table_name", ["started_at", "log_id"], "seconds", n, F.to_date("started_at"))
    anomaly = (
        (F.col("prev_n") == n) & (F.col("std_prev") > 0)
        & (F.abs(F.col("seconds") - F.col("mean_prev")) > F.lit(k) * F.col("std_prev"))
    )
    return out.select(
        "log_id", "table_name", "run_date", "seconds", "prev_n",
        F.when(F.col("prev_n") > 0, F.col("mean_prev")).alias("mean_prev"),
        F.when(F.col("prev_n") >= 2, F.col("std_prev")).alias("std_prev"),
        F.coalesce(anomaly, F.lit(False)).alias("is_anomaly"),
    )


def throughput_trend(ledger: DataFrame) -> DataFrame:
    """Weekly rows per second per table (ISO weeks starting on Monday)."""
    rows = successful_loads(ledger).where(F.col("rows_written").isNotNull())
    out = rows.groupBy("table_name", F.trunc("run_date", "week").alias("week")).agg(
        F.count(F.lit(1)).alias("loads"), F.sum("rows_written").cast("long").alias("rows_written"),
        F.sum("seconds").alias("seconds"),
    )
    return out.withColumn(
        "rows_per_second", F.when(F.col("seconds") != 0, F.col("rows_written") / F.col("seconds"))
    )


def unattempted(ledger: DataFrame, specs: DataFrame) -> DataFrame:
    """Per run date: manifest tables that no load attempted on that date, in any group.

    The (run date, table) grid is laid out from the calendar span of the ledger (two scalars):
    every manifest row expands to the days of that span, an equi-join keeps the days that are run
    dates, and an anti-join removes what was attempted. No list of dates enters the plan and no
    side is joined without a key.
    """
    lo, hi = ledger.agg(F.min("run_date"), F.max("run_date")).first()
    manifest = specs.select("group_name", F.upper(F.trim("oracle_name")).alias("table_name")).distinct()
    if lo is None:
        return manifest.select(F.lit(None).cast("date").alias("run_date"), "group_name", "table_name").where(F.lit(False))
    days = F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("run_date")
    grid = manifest.select(days, "group_name", "table_name")
    run_dates = ledger.select("run_date").distinct()
    attempted = ledger.select("run_date", F.upper(F.trim("table_name")).alias("table_name")).distinct()
    return (grid.join(run_dates, "run_date")
            .join(attempted, ["run_date", "table_name"], "left_anti")
            .select("run_date", "group_name", "table_name"))

"""Analyses of the load ledger: schema changes, failures, surplus appends and lag.

``loads`` has a row per table load attempt (log_id, run_date, group_name, table_name, started_at, rows_written, status,
error_message), ``columns`` a row per load and column of its target. Retried writes repeat rows exactly; they count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _is(status: str) -> Column:
    return F.lower("status") == status


def _name(column: str) -> Column:
    return F.upper(F.trim(F.col(column)))


def schema_history(loads: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per difference between a target's schema after a load and after the load before it.

    ``version`` is 1 for the first schema and rises with each load that changes it. A target's columns are compared as a
    whole, so that the shuffle holds one row per load.
    """
    place = F.struct("started_at", "log_id", "run_date")
    known = loads.select("log_id", place.alias("load")).distinct()
    described = (columns.groupBy("bq_name", "log_id", F.upper("column_name").alias("name")).agg(F.min(F.struct("data_type", "mode")).alias("kind"))
                 .groupBy("bq_name", "log_id").agg(F.map_from_entries(F.collect_list(F.struct("name", "kind"))).alias("new")))
    order = Window.partitionBy("bq_name").orderBy("load")
    records = described.join(known, "log_id").withColumn("old", F.lag("new").over(order))

    def differences(name: Column) -> Column:
        old, new = F.try_element_at("old", name), F.try_element_at("new", name)
        def row(change, before, after):
            return F.struct(name.alias("column_name"), change.alias("change"), before.alias("old_value"), after.alias("new_value"))
        both = old.isNotNull() & new.isNotNull()
        none = F.lit(None).cast("string")
        return F.array(
            F.when(old.isNull(), row(F.lit("added"), none, new["data_type"])),
            F.when(new.isNull(), row(F.lit("dropped"), old["data_type"], none)),
            F.when(both & (old["data_type"] != new["data_type"]), row(F.lit("retyped"), old["data_type"], new["data_type"])),
            F.when(both & (old["mode"] != new["mode"]), row(F.when(new["mode"] == "NULLABLE", "relaxed").otherwise("tightened"), old["mode"], new["mode"])))

    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    found = F.filter(F.flatten(F.transform(names, differences)), lambda x: x.isNotNull())
    changed = records.withColumn("found", F.when(F.col("old").isNotNull(), found))
    return (changed.withColumn("version", (F.count_if(F.size("found") > 0).over(order) + 1).cast("int"))
            .select("bq_name", "version", "log_id", "load.run_date", F.inline("found")))


def failure_signatures(loads: DataFrame) -> DataFrame:
    """Failed loads by kind of error: the message's first line with every number as ``#``, or ``unknown``."""
    line = F.trim(F.regexp_replace(F.regexp_extract("error_message", r"^[^\r\n]*", 0), "[0-9]+", "#"))
    failed = loads.where(_is("failed")).select("log_id", "table_name", "run_date", "error_message").distinct()
    return (failed.groupBy(F.when(F.length(line) > 0, line).otherwise("unknown").alias("signature"))
            .agg(F.count("*").alias("failures"), F.count_distinct(F.upper("table_name")).alias("tables"),
                 F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date")))


def repeated_appends(specs: DataFrame, loads: DataFrame) -> DataFrame:
    """Manifest tables whose every load appends rows that the target already holds, and the surplus so far.

    The cause is ``no_date_column`` (each load appends the whole table) or ``fixed_window`` (each appends everything
    since the start date). All loads but the latest count as surplus.
    """
    blank = lambda c: F.coalesce(F.trim(F.col(c)), F.lit("")) == ""
    cause = F.when(blank("date_column"), "no_date_column").when(F.col("group_name").contains("_heavy_") & ~blank("start_date"), "fixed_window")
    entries = (specs.where(~F.coalesce("reload", F.lit(False))).select("group_name", _name("oracle_name").alias("table_name"), cause.alias("cause"))
               .where("cause is not null").groupBy("group_name", "table_name").agg(F.max("cause").alias("cause")))
    done = loads.where(_is("success")).select("log_id", "group_name", _name("table_name").alias("table_name"), "started_at", F.coalesce("rows_written", F.lit(0)).alias("n"))
    sums = (done.distinct().groupBy("group_name", "table_name")
            .agg(F.count("*").alias("loads"), F.sum("n").alias("rows"), F.max(F.struct("started_at", "log_id", "n"))["n"].alias("latest")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return entries.join(sums, ["group_name", "table_name"], "left").select(
        "group_name", "table_name", "cause", zero(F.col("loads")).alias("loads"), zero(F.col("rows")).alias("rows_appended"),
        zero(F.col("rows") - F.col("latest")).alias("surplus_rows"))


def ingestion_lag(specs: DataFrame, loads: DataFrame) -> DataFrame:
    """For every run date and manifest table, its last successful load by then and the days since; null before the first."""
    # Run dates are bounded by the calendar.
    dates = [row[0] for row in loads.select("run_date").distinct().collect()]
    tables = specs.select(_name("oracle_name").alias("table_name")).distinct()
    grid = tables.select(F.explode(F.array(*map(F.lit, dates)).cast("array<date>")).alias("run_date"), "table_name")
    done = loads.where(_is("success")).select("run_date", _name("table_name").alias("table_name"), F.col("run_date").alias("loaded")).distinct()
    so_far = Window.partitionBy("table_name").orderBy("run_date")
    return (grid.join(done, ["run_date", "table_name"], "left").withColumn("last_loaded", F.max("loaded").over(so_far))
            .select("run_date", "table_name", "last_loaded", F.date_diff("run_date", "last_loaded").alias("lag_days")))


def task_incidents(attempts: DataFrame, leave_out: str = "execution_summary") -> DataFrame:
    """One row per unbroken trouble of a task: from its first failed run until its next successful one.

    The state in a run is that of the highest try. Runs are ordered by their ids; other states neither open nor close.
    """
    states = (attempts.where(F.col("task_id") != leave_out).groupBy("dag_id", "task_id", "run_id")
              .agg(F.max(F.struct("try_number", "attempt_id", "state"))["state"].alias("state")).where("state in ('failed', 'success')"))
    order = Window.partitionBy("dag_id", "task_id").orderBy("run_id")
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (states.withColumn("resolved_run", F.min(F.when(F.col("state") == "success", F.col("run_id"))).over(after)).where("state = 'failed'")
            .groupBy("dag_id", "task_id", "resolved_run")
            .agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.count("*").alias("failed_runs"))
            .select("dag_id", "task_id", "first_run", "last_run", "failed_runs", "resolved_run"))


def operations_daily(loads: DataFrame, changes: DataFrame, points: DataFrame) -> DataFrame:
    """Table loads, replicated changes and billed bytes of every day that has any of them."""
    own = loads.select("log_id", "run_date", "status", "rows_written").distinct()
    loaded = own.groupBy(F.col("run_date").alias("day")).agg(F.count("*").alias("loads"), F.count_if(_is("failed")).alias("failed_loads"),
                                                             F.sum("rows_written").alias("rows_written"))
    events = changes.groupBy("event_uuid").agg(F.min(F.struct("arrival_ts", "commit_ts")).alias("x")).select("x.*")
    late = F.unix_micros("arrival_ts") - F.unix_micros("commit_ts") > 300_000_000
    changed = events.groupBy(F.to_date("commit_ts").alias("day")).agg(F.count("*").alias("changes"), F.count_if(late).alias("slow_changes"))
    billed = (points.where((F.col("metric_type") == "warehouse/billed_bytes") & F.col("value").isNotNull() & ~F.isnan("value"))
              .groupBy("resource_id", "ts").agg(F.max("value").alias("value")).groupBy(F.to_date("ts").alias("day")).agg(F.sum("value").alias("billed_bytes")))
    counts = ["loads", "failed_loads", "changes", "slow_changes"]
    return (loaded.join(changed, "day", "full").join(billed, "day", "full").fillna(0, counts)
            .select("day", "loads", "failed_loads", "rows_written", "changes", "slow_changes", "billed_bytes"))

"""A per-table load-duration model: log-log least squares of seconds on rows written.

Fitting needs only per-table sums (n, Σx, Σy, Σxy, Σx²), so it is one grouped aggregation however
large the ledger is; scoring is a join of each load with its table's coefficients. Slopes and deviations
of tables with few loads are drawn towards those of all tables; a table without earlier loads has no expectation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.runs import successful_loads

#: A table's own fit counts as much as this many typical loads of all tables together.
PRIOR_LOADS = 5.0
#: A load is anomalous when its log-duration residual exceeds this many residual deviations.
Z_LIMIT = 3.0


def fit(training: DataFrame) -> DataFrame:
    """Coefficients per table: ``log(seconds) ≈ a + b * log(rows + 1)`` and the residual deviation."""
    x = F.log1p(F.col("rows_written").cast("double"))
    y = F.log(F.greatest(F.col("seconds"), F.lit(1e-3)))
    sums = training.select("table_name", x.alias("x"), y.alias("y")).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    sums = (sums.withColumn("vxx", F.greatest(F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n"), F.lit(0.0)))
            .withColumn("vxy", F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n"))
            .withColumn("vyy", F.greatest(F.col("syy") - F.col("sy") * F.col("sy") / F.col("n"), F.lit(0.0))))
    every = Window.partitionBy()  # one row per table
    loads, vxx, vxy, vyy = (F.sum(c).over(every) for c in ("n", "vxx", "vxy", "vyy"))
    slope = F.when(vxx > 0, vxy / vxx).otherwise(0.0)
    pooled = sums.withColumn("slope", slope).withColumn("weight", PRIOR_LOADS * vxx / loads).withColumn(
        "spread", F.greatest(vyy - F.col("slope") * vxy, F.lit(0.0)) / loads)
    b = F.when(F.col("vxx") + F.col("weight") > 0, (F.col("vxy") + F.col("weight") * F.col("slope")) / (F.col("vxx") + F.col("weight"))).otherwise(0.0)
    rest = F.greatest(F.col("vyy") - 2 * F.col("b") * F.col("vxy") + F.col("b") * F.col("b") * F.col("vxx"), F.lit(0.0))
    return pooled.withColumn("b", b).select(
        "table_name", "n", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("n")).alias("a"), "b",
        F.sqrt((rest + PRIOR_LOADS * F.col("spread")) / (F.col("n") - 1 + PRIOR_LOADS)).alias("resid_sd"))


def score_loads(ledger: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fit on successful loads before ``cutoff`` and score every successful load from ``cutoff`` on."""
    loads = successful_loads(ledger).where(F.col("rows_written").isNotNull())
    model = fit(loads.where(F.col("run_date") < F.lit(cutoff)))
    scored = loads.where(F.col("run_date") >= F.lit(cutoff)).join(model, "table_name", "left")
    x = F.log1p(F.col("rows_written").cast("double"))
    y = F.log(F.greatest(F.col("seconds"), F.lit(1e-3)))
    expected_log = F.col("a") + F.col("b") * x
    z = F.when(F.col("resid_sd") > 0, (y - expected_log) / F.col("resid_sd"))
    return scored.select(
        "log_id", "table_name", "run_date", "rows_written", "seconds",
        F.exp(expected_log).alias("expected_seconds"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) > Z_LIMIT, F.lit(False)).alias("is_anomaly"),
    )

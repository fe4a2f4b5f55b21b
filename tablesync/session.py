"""Session helpers: UTC time, rebasing-free date writes and a shared scratch location."""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job relies on: calendar days are UTC days, and dates and timestamps are
#: written in the proleptic Gregorian calendar without rebasing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_CONF` to a session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Work folders and lineage cuts live below it, never on a machine-local temporary folder. Where
    the session names none, a folder below the SQL warehouse directory (also shared storage) is
    set as the session's checkpoint folder, with a warning.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
            if not warehouse:
                raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for work files")
            root = warehouse.rstrip("/") + "/_tablesync_checkpoints"
            local = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
            if not local and (root.startswith("file:") or "://" not in root):
                raise RuntimeError("spark.checkpoint.dir is not set, and the warehouse folder is on a machine's own disk")
            warnings.warn(f"spark.checkpoint.dir is not set; using {root}", stacklevel=2)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tablesync-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet below the checkpoint root and reading it back."""
    path = work_dir(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)

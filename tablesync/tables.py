"""Reading named tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.session import prepare


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<root>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def try_table(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame | None:
    """Read a dataset of format ``kind`` at ``path``, or return ``None`` when it does not exist."""
    prepare(spark)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    try:
        return spark.read.format(kind).load(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "Unable to infer schema" in str(exc):
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``, from one listing; none where it does not exist."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(jpath) if f.isDirectory()] if files.exists(jpath) else []

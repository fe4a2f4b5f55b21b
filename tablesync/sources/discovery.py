"""Lake-zone discovery: catalogue every dataset under a root folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tablesync.functions.names import type_name
from tablesync.session import prepare

CATALOG_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField(
            "columns",
            ArrayType(StructType([StructField("name", StringType()), StructField("type", StringType())])),
        ),
        StructField("file_count", LongType()),
    ]
)


def _hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _data_files(fs, hpath) -> int:
    count = 0
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if _hidden(name):
            continue
        if status.isDirectory():
            count += _data_files(fs, status.getPath())
        else:
            count += 1
    return count


def discover(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """One row per dataset folder under ``root``: columns with types, row count and file count.

    Folder listing and schema reading are metadata operations; the row counts of all datasets are
    computed in one distributed job. Hidden and marker files (``_SUCCESS``, ``.crc``) are ignored.
    """
    prepare(spark)
    fs, hroot = _fs(spark, root)
    entries = []
    counted: list[DataFrame] = []
    for status in sorted(fs.listStatus(hroot), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if not status.isDirectory() or _hidden(name):
            continue
        path = status.getPath().toString()
        files = _data_files(fs, status.getPath())
        if files == 0:
            entries.append((name, [], 0))
            continue
        df = spark.read.format(format).load(path)
        entries.append((name, [(f.name, type_name(f.dataType)) for f in df.schema.fields], files))
        counted.append(df.select(F.lit(name).alias("dataset")))
    meta = spark.createDataFrame(entries, CATALOG_SCHEMA)
    if counted:
        rows = reduce(DataFrame.unionByName, counted).groupBy("dataset").agg(F.count(F.lit(1)).alias("row_count"))
        meta = meta.join(rows, "dataset", "left")
    else:
        meta = meta.withColumn("row_count", F.lit(None).cast("long"))
    return meta.select(
        "dataset", "columns", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "file_count"
    )

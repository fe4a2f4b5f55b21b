"""Landed files and document exports read as tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StringType, StructType

from tablesync.session import materialize, prepare

#: Timestamp text with microseconds and offset, so text formats keep full precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"
log = logging.getLogger("tablesync.sources")


def read_files(
    spark: SparkSession,
    path: str,
    format: str,
    schema: StructType,
    options: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Delivered files of one feed as ``(rows, rejected)``, with ``file_name`` on every row.

    The declared schema is enforced. For text formats (JSON lines, CSV), lines that do not parse
    are set apart in ``rejected`` as ``(file_name, record)`` instead of failing the read or
    silently turning into NULL rows. Columnar formats (Parquet, ORC) have no bad lines.
    """
    prepare(spark)
    fmt = format.lower()
    opts = {"timestampFormat": TIMESTAMP_FORMAT}
    opts.update(options or {})
    file_name = F.col("_metadata.file_name").alias("file_name")
    if fmt == "json":
        # JSON lines are parsed from text so that malformed lines can be kept with their file name. Parsing costs most of
        # the work, so the parsed lines are saved once below the checkpoint folder and split from there.
        wide = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
        parse_opts = dict(opts, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
        lines = spark.read.text(path).select("value", file_name).where(F.length(F.trim("value")) > 0)
        parsed = lines.select(F.from_json("value", wide, parse_opts).alias("r"), "file_name", "value")
        failed = F.col(f"r.{CORRUPT}").isNotNull() | F.col("r").isNull()
        record = F.when(failed, F.col("value")).alias("record")
        saved = materialize(parsed.select(F.col("r").dropFields(CORRUPT).alias("r"), "file_name", record), spark, "json-parsed")
        good = saved.where(F.col("record").isNull()).select(*[F.col("r").getField(f.name).alias(f.name) for f in schema.fields], "file_name")
        bad = saved.where(F.col("record").isNotNull()).select("file_name", "record")
        return good, bad
    if fmt == "csv":
        # Spark cannot filter raw CSV on the corrupt-record column alone, so the parsed rows are
        # saved once below the checkpoint folder and split from there.
        wide = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
        raw = (
            spark.read.format(fmt).schema(wide).options(**opts)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .load(path).select("*", file_name)
        )
        parsed = materialize(raw, spark, "csv-parsed")
        good = parsed.where(F.col(CORRUPT).isNull()).select(*[f"`{f.name}`" for f in schema.fields], "file_name")
        bad = parsed.where(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("record"))
        return good, bad
    df = spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)
    empty = df.select(file_name, F.lit(None).cast("string").alias("record")).where(F.lit(False))
    return df.select("*", file_name), empty


def read_documents(
    spark: SparkSession, path: str, schema: StructType, format: str = "json", options: dict[str, str] | None = None
) -> DataFrame:
    """A document collection export as a nested table: one document per row, arrays intact.

    Declaring the schema avoids a full inference pass and keeps decimals and timestamps exact.
    Where a document-store connector is installed, ``format`` may name it directly.
    """
    prepare(spark)
    opts = {"timestampFormat": TIMESTAMP_FORMAT}
    opts.update(options or {})
    return spark.read.format(format).schema(schema).options(**opts).load(path)


def quarantine(rejected: DataFrame, path: str) -> int:
    """Append rejected records (with their file names) to the quarantine table; returns how many."""
    obs = Observation(f"quarantine_{uuid.uuid4().hex[:8]}")
    rejected.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    n = int(obs.get["rows"])
    log.info("quarantined %d unparseable records into %s", n, path)
    return n

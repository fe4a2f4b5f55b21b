"""Writing loads into a target table stored as files (Parquet by default).

Rules every write follows:

- Dates and timestamps are written without calendar rebasing (see ``session.prepare``).
- Day or month partitions are derived from a date column (``p_day`` / ``p_month``). A missing
  partition column means an unpartitioned write, with a warning, never a fallback.
- Schema changes are checked before anything is written: new columns need
  ``allow_new_columns``; NULLs in required columns need ``allow_relaxation``; type changes are
  refused.
- Anything that replaces data is staged first, so a failed read leaves the target as it was.
- Files are balanced per partition with a ``rebalance`` hint, so adaptive execution splits hot
  days and merges small ones instead of writing one file per task per day.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import logging
import time
import uuid
import warnings
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tablesync.functions.names import resolve_column, type_name
from tablesync.session import prepare, work_dir
from tablesync.tables import folders, try_table

DAY = "day"
MONTH = "month"
PARTITION_COLUMNS = {DAY: "p_day", MONTH: "p_month"}


log = logging.getLogger("tablesync.sinks")


class RefusedWrite(Exception):
    """A batch was refused before writing; the target is unchanged."""


@dataclasses.dataclass(frozen=True)
class Target:
    """Where and how a load writes.

    ``partition`` is ``(column, "day" | "month")``. ``required`` lists columns the target declares
    NOT NULL. ``cluster_by`` orders rows inside each partition by frequently filtered columns.
    """

    path: str
    format: str = "parquet"
    partition: tuple[str, str] | None = None
    allow_new_columns: bool = False
    required: tuple[str, ...] = ()
    allow_relaxation: bool = False
    cluster_by: tuple[str, ...] = ()
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)


def partition_column(df: DataFrame, target: Target) -> tuple[DataFrame, str | None, str | None]:
    """Add the derived partition column; returns ``(df, partition column, source date column)``."""
    if target.partition is None:
        return df, None, None
    column, kind = target.partition
    actual = resolve_column(df, column)
    if actual is None:
        warnings.warn(f"partition column {column!r} is not in the batch; writing unpartitioned", stacklevel=2)
        return df, None, None
    c = F.col(f"`{actual}`")
    if kind == DAY:
        derived = F.to_date(c)
    elif kind == MONTH:
        derived = F.trunc(c, "month")
    else:
        raise ValueError(f"unknown partition kind {kind!r}")
    name = PARTITION_COLUMNS[kind]
    return df.withColumn(name, derived), name, actual


#: Folder inside a target holding its schema after each write (ignored by readers: leading "_").
SCHEMA_DIR = "_tablesync_schema"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def recorded_schema(spark: SparkSession, target: Target) -> StructType | None:
    """The data schema recorded by the latest write, or None when the target has no record.

    Reading with it avoids merging the footers of every file of a large table on each load.
    """
    fs, jpath = _fs(spark, f"{target.path}/{SCHEMA_DIR}")
    if not fs.exists(jpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.getPath().getName().endswith(".json"))
    if not names:
        return None
    stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(jpath, names[-1]))
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return StructType.fromJson(json.loads(text))


def record_schema(spark: SparkSession, target: Target, schema: StructType) -> None:
    """Record the target's data schema after a write, as a new file (earlier records are kept)."""
    data = StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS.values()])
    name = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}.json"
    fs, jpath = _fs(spark, f"{target.path}/{SCHEMA_DIR}/{name}")
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(json.dumps(data.jsonValue()).encode("utf-8")))
    finally:
        out.close()


def _merged(old: StructType | None, new: StructType) -> StructType:
    if old is None:
        return new
    known = {f.name.lower() for f in old.fields}
    return StructType(list(old.fields) + [f for f in new.fields if f.name.lower() not in known])


def read_target(
    spark: SparkSession, target: Target, columns: Sequence[str] | None = None, since: dt.date | None = None
) -> DataFrame | None:
    """The target as stored (merged schema across appends), or None when it does not exist yet.

    Derived partition columns are dropped. ``columns`` fixes the column order of the result.
    ``since`` keeps rows whose date column is on or after that day, pruning partitions first
    (Spark cannot infer the derived partition filter from the date column by itself).
    """
    prepare(spark)
    path = target.path
    existing = try_table(spark, path, target.format)
    if existing is None:
        return None
    recorded = recorded_schema(spark, target)
    reader = spark.read.format(target.format).options(**target.options)
    if recorded is not None and target.format == "orc":
        exact = StructType([StructField(f.name, TimestampNTZType() if f.dataType == TimestampType() else f.dataType) for f in recorded.fields])
        df = reader.schema(exact).load(path)
        df = df.withColumns({f.name: F.col(f"`{f.name}`").cast("timestamp") for f in recorded.fields if f.dataType == TimestampType()})
    else:
        df = (reader.schema(recorded) if recorded is not None else reader.option("mergeSchema", "true")).load(path)
    if since is not None and target.partition is not None:
        column, kind = target.partition
        part = PARTITION_COLUMNS[kind]
        first = since if kind == DAY else since.replace(day=1)
        start = dt.datetime(since.year, since.month, since.day, tzinfo=dt.timezone.utc)
        date_col = resolve_column(df, column)
        if part in df.columns:
            df = df.where(F.col(part) >= F.lit(first))
        if date_col is not None:
            df = df.where(F.col(f"`{date_col}`") >= F.lit(start))
    df = df.drop(*[c for c in PARTITION_COLUMNS.values() if c in df.columns])
    if columns is not None:
        df = df.select(*[f"`{c}`" for c in columns])
    return df


def _stored_schema(spark: SparkSession, target: Target):
    df = read_target(spark, target)
    return None if df is None else df.schema


def check_schema(batch: DataFrame, spark: SparkSession, target: Target, stored=None) -> list[str]:
    """Refuse incompatible batches; returns the batch columns new to the target.

    ``stored`` is the target's schema when the caller already has it (saves a footer scan).
    """
    stored = stored if stored is not None else _stored_schema(spark, target)
    if stored is None:
        return []
    existing = {f.name.lower(): f for f in stored.fields}
    added, changed = [], []
    for f in batch.schema.fields:
        old = existing.get(f.name.lower())
        if old is None:
            added.append(f.name)
        elif type_name(old.dataType) != type_name(f.dataType):
            changed.append(f"{f.name}: {type_name(old.dataType)} -> {type_name(f.dataType)}")
    if changed:
        raise RefusedWrite("incompatible column types: " + ", ".join(changed))
    if added and not target.allow_new_columns:
        raise RefusedWrite("batch adds columns the target lacks: " + ", ".join(added))
    return added


def _null_counts(df: DataFrame, columns: Iterable[str]) -> dict[str, int]:
    cols = [resolve_column(df, c) or c for c in columns]
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def _writer(df: DataFrame, target: Target, part: str | None, mode: str):
    if target.format == "orc":
        # ORC keeps timestamps with a time zone in a calendar that lacks 5 to 14 October 1582; those without are exact.
        df = df.select(*[F.col(f"`{f.name}`").cast("timestamp_ntz").alias(f.name) if f.dataType == TimestampType() else F.col(f"`{f.name}`") for f in df.schema.fields])
    w = df.write.format(target.format).mode(mode).options(**target.options)
    if part is not None:
        w = w.partitionBy(part)
    return w


def _balanced(df: DataFrame, part: str | None) -> DataFrame:
    return df.hint("rebalance", part) if part is not None else df


def _stage(spark: SparkSession, df: DataFrame, label: str, part: str | None = None) -> tuple[DataFrame, str]:
    path = work_dir(spark, label)
    w = df.write.mode("error")
    if part is not None:
        w = w.partitionBy(part)
    w.parquet(path)
    return spark.read.parquet(path), path


def _unstage(spark: SparkSession, path: str) -> None:
    """Remove a staged copy that this run has written and published."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def append(df: DataFrame, target: Target, spark: SparkSession | None = None, stored=None,
           writers: int | None = None) -> int:
    """Append ``df`` to the target; returns the number of rows appended.

    Duplicates are kept. The count is observed during the write itself, so the batch is read
    once. When the target declares required columns, the batch is staged and checked first: a
    NULL in a required column refuses the whole batch unless relaxation is allowed. ``writers``
    fixes the number of write tasks (hashed by partition value when partitioned); by default
    adaptive execution balances the files.
    """
    spark = spark or df.sparkSession
    prepare(spark)
    if stored is None:
        stored = _stored_schema(spark, target)
    check_schema(df, spark, target, stored)
    batch = df
    if target.required:
        batch, _ = _stage(spark, df, "append-stage")
        nulls = {c: n for c, n in _null_counts(batch, target.required).items() if n}
        if nulls and not target.allow_relaxation:
            detail = ", ".join(f"{c} has {n} null rows" for c, n in nulls.items())
            raise RefusedWrite(f"required columns would become nullable: {detail}")
    batch, part, _ = partition_column(batch, target)
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    observed = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
    if writers:
        laid_out = observed.repartition(writers, *([F.col(part)] if part else []))
    else:
        laid_out = _balanced(observed, part)
    _writer(laid_out, target, part, "append").save(target.path)
    record_schema(spark, target, _merged(stored, df.schema))
    rows = int(obs.get["rows"])
    log.info("appended %d rows to %s", rows, target.path)
    return rows


def reload(df: DataFrame, target: Target, spark: SparkSession | None = None) -> int:
    """Replace the whole target with ``df``; returns the row count.

    The new contents are staged completely before the target is touched, so a failed read leaves
    the old target intact. An empty source empties the target.
    """
    spark = spark or df.sparkSession
    prepare(spark)
    staged, stage_path = _stage(spark, df, "reload-stage")
    staged, part, _ = partition_column(staged, target)
    obs = Observation(f"reload_{uuid.uuid4().hex[:8]}")
    observed = staged.observe(obs, F.count(F.lit(1)).alias("rows"))
    # Static, whatever the session default: a reload replaces every partition, not just those it writes.
    (_writer(_balanced(observed, part), target, part, "overwrite").option("partitionOverwriteMode", "static")
     .save(target.path))
    record_schema(spark, target, df.schema)
    _unstage(spark, stage_path)
    return int(obs.get["rows"])


def drop_partitions(spark: SparkSession, target: Target, values: Sequence[dt.date]) -> None:
    """Remove whole partitions of a partitioned target through Spark's own overwrite.

    A temporary catalog entry over the target path receives an empty static-partition
    ``INSERT OVERWRITE`` per value, which makes Spark delete that partition; the entry is then
    dropped (the table is external, so no data goes with it).
    """
    if not values or target.partition is None:
        return
    part = PARTITION_COLUMNS[target.partition[1]]
    stored = spark.read.format(target.format).load(target.path)
    data_cols = [f for f in stored.schema.fields if f.name != part]
    name = f"tablesync_drop_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} USING {target.format} LOCATION '{target.path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for v in set(values):
            value = "NULL" if v is None else f"DATE'{v.isoformat()}'"
            spark.sql(f"INSERT OVERWRITE {name} PARTITION ({part} = {value}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _partition_values(df: DataFrame, part: str) -> list[dt.date]:
    # One row per partition value: bounded by the number of days or months, not by rows.
    return [r[0] for r in df.select(part).where(F.col(part).isNotNull()).distinct().collect()]


def partition_values(spark: SparkSession, target: Target) -> list[dt.date]:
    """Non-NULL partition values, from one listing of the target's folders (no data and no files are listed)."""
    if target.partition is None:
        return []
    part = PARTITION_COLUMNS[target.partition[1]]
    names = (name.split("=", 1)[1] for name in folders(spark, target.path) if name.startswith(f"{part}="))
    return sorted(dt.date.fromisoformat(value) for value in names if value != "__HIVE_DEFAULT_PARTITION__")


def watermark(spark: SparkSession, target: Target, column: str, current: DataFrame | None = None) -> dt.date | None:
    """Latest UTC day of ``column`` in the target, or None when the target is missing or has no dates.

    With day partitions on ``column`` the answer comes from the partition listing; with month
    partitions only the latest month is scanned; otherwise the column is aggregated.
    """
    current = current if current is not None else read_target(spark, target)
    if current is None:
        return None
    col = resolve_column(current, column)
    if col is None:
        return None
    if target.partition is not None and target.partition[0].lower() == column.lower():
        values = partition_values(spark, target)
        if not values:
            return None
        if target.partition[1] == DAY:
            return values[-1]
        part = PARTITION_COLUMNS[MONTH]
        latest = spark.read.format(target.format).load(target.path).where(F.col(part) == F.lit(values[-1]))
        return latest.agg(F.max(F.to_date(F.col(f"`{col}`")))).first()[0]
    return current.agg(F.max(F.to_date(F.col(f"`{col}`")))).first()[0]


def replace_span(
    df: DataFrame,
    target: Target,
    column: str,
    from_day: dt.date | None,
    spark: SparkSession | None = None,
    current: DataFrame | None = None,
) -> int:
    """Replace every target row with ``column >= from_day`` by ``df``; rows before it are kept.

    This is what makes an incremental load rerunnable: reading from the watermark day inclusive
    and replacing that span gives the same target however often it runs. With day partitions the
    span is replaced as whole partitions (dynamic overwrite) and days that end up with no rows are
    dropped; otherwise the kept rows and the new rows are staged and published together. Returns
    the number of new rows.
    """
    spark = spark or df.sparkSession
    prepare(spark)
    current = current if current is not None else read_target(spark, target)
    added = check_schema(df, spark, target, current.schema if current is not None else None)
    if current is None or from_day is None:
        if current is None:
            return append(df, target, spark)
        return reload(df, target, spark)
    start = F.lit(dt.datetime(from_day.year, from_day.month, from_day.day, tzinfo=dt.timezone.utc))
    date_col = resolve_column(current, column)
    kind = target.partition[1] if target.partition else None
    if kind == DAY and resolve_column(df, target.partition[0]) is not None and \
            resolve_column(df, target.partition[0]).lower() == (date_col or "").lower():
        batch, part, _ = partition_column(df, target)
        obs = Observation(f"replace_{uuid.uuid4().hex[:8]}")
        observed = batch.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(part).alias("days"))
        old_days = {d for d in partition_values(spark, target) if d >= from_day}
        # The dynamic overwrite commits all replaced days at the end of the job, or none of them.
        (_writer(_balanced(observed, part), target, part, "overwrite")
         .option("partitionOverwriteMode", "dynamic").save(target.path))
        record_schema(spark, target, _merged(current.schema, df.schema))
        new_days = set(obs.get["days"] or [])
        drop_partitions(spark, target, sorted(old_days - new_days))
        return int(obs.get["rows"])
    # General case: keep the rows before the span, stage them with the new rows, publish together.
    keep = current.where(F.col(f"`{date_col}`").isNull() | (F.col(f"`{date_col}`") < start))
    for name in added:
        keep = keep.withColumn(name, F.lit(None).cast(df.schema[name].dataType))
    merged = keep.unionByName(df, allowMissingColumns=True)
    staged, stage_path = _stage(spark, merged, "replace-all")
    new_rows = staged.where(F.col(f"`{date_col}`") >= start).count() if date_col else df.count()
    reload(staged, target, spark)
    _unstage(spark, stage_path)
    return new_rows


def expire(
    spark: SparkSession, target: Target, column: str, days: int, as_of: dt.date
) -> list[dt.date]:
    """Retention: remove rows whose ``column`` is before ``as_of - days``; NULL dates are kept.

    With day (or month) partitions on ``column``, whole expired partitions are dropped from
    storage and no retained data is rewritten; a month that is only partly expired is rewritten
    with its retained rows. Unpartitioned targets are rewritten from a staged copy. Returns the
    dropped partition values.
    """
    prepare(spark)
    cutoff_day = as_of - dt.timedelta(days=days)
    cutoff = F.lit(dt.datetime(cutoff_day.year, cutoff_day.month, cutoff_day.day, tzinfo=dt.timezone.utc))
    if target.partition is not None and target.partition[0].lower() == column.lower():
        part = PARTITION_COLUMNS[target.partition[1]]
        stored = spark.read.format(target.format).load(target.path)
        present = partition_values(spark, target)
        expired = [d for d in present if d < cutoff_day]
        if target.partition[1] == DAY:
            drop_partitions(spark, target, expired)
            return expired
        # Month partitions: whole months before the cutoff month go; the cutoff month keeps its tail.
        cutoff_month = cutoff_day.replace(day=1)
        drop = [m for m in expired if m < cutoff_month]
        partial = [m for m in expired if m == cutoff_month]
        if partial:
            date_col = resolve_column(stored, column)
            tail = stored.where((F.col(part) == F.lit(cutoff_month)) & (F.col(f"`{date_col}`") >= cutoff))
        if partial and tail.isEmpty():
            drop += partial
        elif partial:
            staged, stage_path = _stage(spark, tail, "expire-month", part)
            (_writer(staged, target, part, "overwrite").option("partitionOverwriteMode", "dynamic")
             .save(target.path))
            _unstage(spark, stage_path)
        drop_partitions(spark, target, drop)
        return drop
    current = read_target(spark, target)
    if current is None:
        return []
    date_col = resolve_column(current, column)
    keep = current.where(F.col(f"`{date_col}`").isNull() | (F.col(f"`{date_col}`") >= cutoff))
    staged, stage_path = _stage(spark, keep, "expire-all")
    reload(staged, target, spark)
    _unstage(spark, stage_path)
    return []


def write_clustered(df: DataFrame, target: Target, mode: str = "overwrite") -> int:
    """Write with partitions and rows ordered inside each file by ``target.cluster_by``.

    Rows are range-partitioned on (partition, cluster columns), so a hot value is split across
    tasks by the following columns, then sorted within each task; every file is sorted and the
    files of one partition cover ordered ranges.
    """
    spark = df.sparkSession
    prepare(spark)
    batch, part, _ = partition_column(df, target)
    keys = ([part] if part else []) + [resolve_column(batch, c) or c for c in target.cluster_by]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = batch.repartitionByRange(n, *[F.col(f"`{k}`") for k in keys]).sortWithinPartitions(
        *[F.col(f"`{k}`") for k in keys]
    )
    obs = Observation(f"clustered_{uuid.uuid4().hex[:8]}")
    writer = _writer(ordered.observe(obs, F.count(F.lit(1)).alias("rows")), target, part, mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    writer.save(target.path)
    record_schema(spark, target, df.schema if mode == "overwrite" else _merged(_stored_schema(spark, target), df.schema))
    return int(obs.get["rows"])

"""Merging files, changing formats and repairing days, on small targets made up for the tests."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tablesync.session import checkpoint_root
from tablesync.sinks import Target, append, read_target
from tablesync.sinks.upkeep import change_format, compact, read_partitions, repair
from tests.helpers import rows_of

SCHEMA = "k long, c timestamp, x double, note string"


def row(k, day, x=1.0, note="a"):
    return (k, day and dt.datetime(2024, 1, day, 5, tzinfo=dt.timezone.utc), x, note)


def files_of(path):
    return {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for folder, _, names in os.walk(path) for n in names if n.startswith("part-")}


def test_compaction_keeps_rows_and_rewrites_nothing_twice(spark, scratch):
    target = Target(path=f"{scratch}/t", partition=("c", "day"))
    rows = [row(i, day) for i, day in enumerate([1, 1, 1, 2, None, 1, None, 1])]
    for part in (rows[:4], rows[4:], rows[:2]):
        append(spark.createDataFrame(part, SCHEMA), target, spark)
    before = rows_of(read_target(spark, target))
    single = {p: t for p, t in files_of(f"{scratch}/t").items() if "2024-01-02" in p}
    got = {r["partition"]: (r.files_before, r.files_after) for r in compact(spark, target).collect()}
    assert got == {dt.date(2024, 1, 1): (3, 1), dt.date(2024, 1, 2): (1, 1), None: (1, 1)}
    assert rows_of(read_target(spark, target)) == before and single.items() <= files_of(f"{scratch}/t").items()
    after = files_of(f"{scratch}/t")
    compact(spark, target)
    assert files_of(f"{scratch}/t") == after


def test_large_partitions_keep_several_files(spark, scratch):
    target = Target(path=f"{scratch}/t", partition=("c", "day"))
    for _ in range(6):
        append(spark.range(2000).select(F.col("id").alias("k"), F.lit("2024-01-03").cast("timestamp").alias("c"), F.rand(1).alias("x"), F.uuid().alias("note")), target, spark)
    held = sum(os.path.getsize(p) for p in files_of(f"{scratch}/t"))
    files = compact(spark, target, most_bytes=held // 2 + 1).first()
    assert files.files_before == 6 and 1 <= files.files_after <= 2 and read_target(spark, target).count() == 12_000


def test_compaction_reads_only_what_it_merges_and_stages_no_copy(spark, scratch):
    target = Target(path=f"{scratch}/t", partition=("c", "day"))
    rows = [row(1, 1), row(1, 1), row(None, 1, float("nan"), None), row(2, None)]
    for part in (rows, rows[:3], [row(3, None, note=""), row(4, 2)]):
        append(spark.createDataFrame(part, SCHEMA), target, spark)
    single = next(p for p in files_of(f"{scratch}/t") if "2024-01-02" in p)
    with open(single, "wb") as f:
        f.write(b"unreadable, made up for this test")
    compact(spark, target)
    held = read_partitions(spark, target).where("p_day is null or p_day = '2024-01-01'").drop("p_day")
    assert rows_of(held) == rows_of(spark.createDataFrame([*rows, *rows[:3], row(3, None, note="")], SCHEMA))
    assert len(files_of(f"{scratch}/t")) == 3 and not glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/tablesync-work/compact-*")


def test_failed_compaction_leaves_the_old_files(spark, scratch):
    target = Target(path=f"{scratch}/t", partition=("c", "day"))
    for part in ([row(1, 1), row(2, 2)], [row(3, 1), row(4, 2)]):
        append(spark.createDataFrame(part, SCHEMA), target, spark)
    broken = next(p for p in files_of(f"{scratch}/t") if "2024-01-02" in p)
    with open(broken, "wb") as f:
        f.write(b"unreadable, made up for this test")
    before = files_of(f"{scratch}/t")
    with pytest.raises(Exception):
        compact(spark, target)
    assert files_of(f"{scratch}/t") == before


def test_format_changes_without_changing_rows(spark, scratch):
    target = Target(path=f"{scratch}/t", partition=("c", "day"))
    old = [(1, dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc), float("nan"), ""), (2, None, None, None), (3, dt.datetime(1582, 10, 10, tzinfo=dt.timezone.utc), -0.5, " é\n")]
    append(spark.createDataFrame(old, SCHEMA), target, spark)
    orc = change_format(spark, target, "orc", f"{scratch}/orc")
    append(spark.createDataFrame([row(4, 9)], SCHEMA), orc, spark)
    assert all(".orc" in p for p in files_of(f"{scratch}/orc"))
    as_text = lambda df: rows_of(df.select("k", F.col("c").cast("string").alias("c"), "x", "note"))
    assert as_text(read_target(spark, orc)) == as_text(read_target(spark, target).union(spark.createDataFrame([row(4, 9)], SCHEMA)))


def test_repair_touches_only_days_that_differ(spark, scratch):
    target = Target(path=f"{scratch}/t", partition=("c", "day"))
    same = [row(1, 1, float("nan")), row(1, 1, float("nan")), row(2, 1, None, None)]
    append(spark.createDataFrame([*same, row(3, 2), row(3, 2), row(4, 2), row(5, 3), row(6, None)], SCHEMA), target, spark)
    source = spark.createDataFrame([*same, row(3, 2), row(4, 2, note="new"), row(7, 4)], SCHEMA)
    untouched = {p: t for p, t in files_of(f"{scratch}/t").items() if "2024-01-01" in p}
    got = {r.day: (r.rows_before, r.removed, r.added, r.rows_after) for r in repair(spark, target, source).collect()}
    assert got == {dt.date(2024, 1, 2): (3, 2, 1, 2), dt.date(2024, 1, 3): (1, 1, 0, 0), dt.date(2024, 1, 4): (0, 0, 1, 1), None: (1, 1, 0, 0)}
    assert rows_of(read_target(spark, target)) == rows_of(source) and untouched.items() <= files_of(f"{scratch}/t").items()
    assert repair(spark, target, source).count() == 0

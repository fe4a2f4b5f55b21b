import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesync.sinks import RefusedWrite, Target, append, expire, read_target, reload, replace_span, write_clustered

UTC = dt.timezone.utc
SCHEMA = "id long, acct long, c timestamp, v string"


def rows(spark, spec):
    return spark.createDataFrame(
        [(i, a, dt.datetime(2024, 6, d, h, tzinfo=UTC) if d else None, v) for i, a, d, h, v in spec], SCHEMA)


def folders(path):
    return sorted(n for n in os.listdir(path) if n.startswith("p_"))


def ids(df):
    return sorted(r.id for r in df.collect())


def test_append_counts_and_keeps_duplicates(spark, scratch):
    t = Target(path=f"{scratch}/t", partition=("c", "day"))
    batch = rows(spark, [(1, 1, 1, 5, "a"), (2, 1, 2, 5, "b"), (3, 1, None, 0, "n")])
    assert append(batch, t) == 3
    assert append(batch, t) == 3
    assert ids(read_target(spark, t)) == [1, 1, 2, 2, 3, 3]
    assert folders(t.path) == ["p_day=2024-06-01", "p_day=2024-06-02", "p_day=__HIVE_DEFAULT_PARTITION__"]


def test_new_columns_need_permission(spark, scratch):
    t = Target(path=f"{scratch}/t", partition=("c", "day"))
    append(rows(spark, [(1, 1, 1, 5, "a")]), t)
    wider = rows(spark, [(2, 1, 2, 5, "b")]).withColumn("channel", F.lit("web"))
    with pytest.raises(RefusedWrite):
        append(wider, t)
    assert ids(read_target(spark, t)) == [1]
    t2 = Target(path=t.path, partition=("c", "day"), allow_new_columns=True)
    append(wider, t2)
    got = {r.id: r.channel for r in read_target(spark, t2).collect()}
    assert got == {1: None, 2: "web"}


def test_required_columns_refuse_nulls_unless_relaxed(spark, scratch):
    t = Target(path=f"{scratch}/t", partition=("c", "day"), required=("id", "c"))
    append(rows(spark, [(1, 1, 1, 5, "a")]), t)
    batch = rows(spark, [(2, 1, None, 0, "x"), (3, 1, None, 0, "y"), (4, 1, 2, 1, "z")])
    with pytest.raises(RefusedWrite, match="c has 2 null rows"):
        append(batch, t)
    assert ids(read_target(spark, t)) == [1]
    relaxed = Target(path=t.path, partition=("c", "day"), required=("id", "c"), allow_relaxation=True)
    assert append(batch, relaxed) == 3
    assert ids(read_target(spark, t)) == [1, 2, 3, 4]


def test_reload_is_staged_and_failed_read_keeps_target(spark, scratch):
    t = Target(path=f"{scratch}/t")
    append(rows(spark, [(1, 1, 1, 5, "a"), (2, 1, 1, 5, "b")]), t)
    broken = rows(spark, [(9, 1, 1, 5, "x")]).withColumn("id", F.when(F.col("id") == 9, F.raise_error(F.lit("read failed"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception):
        reload(broken, t)
    assert ids(read_target(spark, t)) == [1, 2]
    assert reload(rows(spark, [(5, 1, 3, 1, "n")]), t) == 1
    assert ids(read_target(spark, t)) == [5]
    empty = rows(spark, [(5, 1, 3, 1, "n")]).where(F.lit(False))
    assert reload(empty, t) == 0
    assert read_target(spark, t).count() == 0


def test_replace_span_is_idempotent_and_drops_emptied_days(spark, scratch):
    t = Target(path=f"{scratch}/t", partition=("c", "day"))
    append(rows(spark, [(1, 1, 1, 5, "a"), (2, 1, 2, 0, "b"), (3, 1, 2, 5, "c"), (4, 1, 3, 1, "gone"),
                        (5, 1, None, 0, "n")]), t)
    new = rows(spark, [(2, 1, 2, 0, "b2"), (6, 1, 2, 7, "d")])
    for _ in range(2):
        replace_span(new, t, "c", dt.date(2024, 6, 2))
        got = {r.id: r.v for r in read_target(spark, t).collect()}
        assert got == {1: "a", 2: "b2", 6: "d", 5: "n"}
    assert "p_day=2024-06-03" not in os.listdir(t.path)


def test_expire_drops_old_partitions_and_keeps_null_dates(spark, scratch):
    t = Target(path=f"{scratch}/t", partition=("c", "day"))
    append(rows(spark, [(1, 1, 1, 5, "a"), (2, 1, 10, 0, "b"), (3, 1, 20, 5, "c"), (4, 1, None, 0, "n"),
                        (5, 1, 21, 1, "d")]), t)
    dropped = expire(spark, t, "c", 10, dt.date(2024, 6, 20))
    assert dropped == [dt.date(2024, 6, 1)]
    assert ids(read_target(spark, t)) == [2, 3, 4, 5]
    assert "p_day=2024-06-01" not in os.listdir(t.path)
    # When most days expire at once the kept ones are rewritten instead.
    dropped = expire(spark, t, "c", 0, dt.date(2024, 6, 21))
    assert ids(read_target(spark, t)) == [4, 5]


def test_month_partitions_and_missing_column(spark, scratch):
    t = Target(path=f"{scratch}/m", partition=("C", "month"))
    append(rows(spark, [(1, 1, 1, 5, "a"), (2, 1, 30, 5, "b"), (3, 1, None, 0, "n")]), t)
    assert folders(t.path) == ["p_month=2024-06-01", "p_month=__HIVE_DEFAULT_PARTITION__"]
    u = Target(path=f"{scratch}/u", partition=("nope", "month"))
    with pytest.warns(UserWarning):
        append(rows(spark, [(1, 1, 1, 5, "a")]), u)
    assert not any(n.startswith("p_") for n in os.listdir(u.path))


def test_ancient_dates_round_trip(spark, scratch):
    stamps = [dt.datetime(1, 1, 1, tzinfo=UTC), dt.datetime(1582, 10, 10, tzinfo=UTC),
              dt.datetime(1899, 12, 31, tzinfo=UTC), dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id int, c timestamp")
    t = Target(path=f"{scratch}/a")
    append(df, t)
    micros = [r.m for r in spark.read.parquet(t.path).select("id", F.unix_micros("c").alias("m")).orderBy("id").collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    expected = [(s - epoch) // dt.timedelta(microseconds=1) for s in stamps]
    assert micros == expected


def test_clustered_files_are_sorted(spark, scratch):
    data = [(i, (i * 7919) % 13, 1 + i % 3, 5, str(i)) for i in range(400)]
    t = Target(path=f"{scratch}/c", partition=("c", "day"), cluster_by=("acct", "id"))
    assert write_clustered(rows(spark, data), t) == 400
    for day in os.listdir(t.path):
        if not day.startswith("p_day"):
            continue
        for f in os.listdir(f"{t.path}/{day}"):
            if f.endswith(".parquet"):
                tbl = pq.read_table(f"{t.path}/{day}/{f}").to_pylist()
                keys = [(r["acct"], r["id"]) for r in tbl]
                assert keys == sorted(keys)


def test_day_partitions_prune_on_read(spark, scratch):
    t = Target(path=f"{scratch}/t", partition=("c", "day"))
    append(rows(spark, [(1, 1, 1, 5, "a"), (2, 1, 2, 5, "b"), (3, 1, 3, 5, "c")]), t)
    pruned = read_target(spark, t, since=dt.date(2024, 6, 2))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(p_day" in plan and ids(pruned) == [2, 3]


def test_writes_record_the_schema_readers_use(spark, scratch):
    from tablesync.sinks.target import recorded_schema

    t = Target(path=f"{scratch}/t", partition=("c", "day"), allow_new_columns=True)
    append(rows(spark, [(1, 1, 1, 5, "a")]), t)
    append(rows(spark, [(2, 1, 2, 5, "b")]).withColumn("channel", F.lit("web")), t)
    assert [f.name for f in recorded_schema(spark, t).fields] == ["id", "acct", "c", "v", "channel"]
    assert read_target(spark, t).columns == ["id", "acct", "c", "v", "channel"]
    assert any(n.endswith(".json") and not n.startswith(".") for n in os.listdir(f"{t.path}/_tablesync_schema"))


def test_expire_month_partitions_rewrites_only_the_cutoff_month(spark, scratch):
    t = Target(path=f"{scratch}/m", partition=("c", "month"))
    data = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 4, 30, tzinfo=UTC), "old"), (2, 1, dt.datetime(2024, 5, 10, tzinfo=UTC), "cut"),
         (3, 1, dt.datetime(2024, 5, 25, tzinfo=UTC), "kept"), (4, 1, dt.datetime(2024, 6, 2, tzinfo=UTC), "new"),
         (5, 1, None, "null")], SCHEMA)
    append(data, t)
    dropped = expire(spark, t, "c", 30, dt.date(2024, 6, 21))
    assert dropped == [dt.date(2024, 4, 1)]
    assert ids(read_target(spark, t)) == [3, 4, 5]
    assert folders(t.path) == ["p_month=2024-05-01", "p_month=2024-06-01", "p_month=__HIVE_DEFAULT_PARTITION__"]


def test_replace_span_on_unpartitioned_target(spark, scratch):
    t = Target(path=f"{scratch}/u")
    append(rows(spark, [(1, 1, 1, 5, "a"), (2, 1, 2, 5, "b"), (3, 1, None, 0, "n")]), t)
    for _ in range(2):
        replace_span(rows(spark, [(2, 1, 2, 6, "b2"), (4, 1, 3, 1, "d")]), t, "c", dt.date(2024, 6, 2))
        assert {r.id: r.v for r in read_target(spark, t).collect()} == {1: "a", 2: "b2", 3: "n", 4: "d"}


def test_append_with_fixed_writers(spark, scratch):
    t = Target(path=f"{scratch}/w")
    data = spark.range(100).select(F.col("id"), F.lit(1).cast("long").alias("acct"),
                                   F.lit(None).cast("timestamp").alias("c"), F.lit("x").alias("v"))
    assert append(data, t, writers=3) == 100
    assert len([n for n in os.listdir(t.path) if n.endswith(".parquet")]) == 3


def test_reload_replaces_everything_even_with_dynamic_session_default(spark, scratch):
    t = Target(path=f"{scratch}/t", partition=("c", "day"))
    append(rows(spark, [(1, 1, 1, 5, "a"), (2, 1, 2, 5, "b")]), t)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        reload(rows(spark, [(3, 1, 3, 5, "c")]), t)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert ids(read_target(spark, t)) == [3]


def test_other_formats_take_further_appends(spark, scratch):
    target = Target(f"{scratch}/orc", format="orc")
    for k in range(3):
        append(spark.range(k, k + 1), target, spark)
    assert sorted(r.id for r in spark.read.orc(target.path).collect()) == [0, 1, 2]


def test_expiring_most_days_leaves_kept_files_as_they_are(spark, scratch):
    days = [dt.datetime(2024, 1, d) for d in range(1, 11)]
    target = Target(f"{scratch}/days", partition=("at", "day"))
    append(spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id long, at timestamp"), target, spark)
    files = {f for f in spark.read.parquet(target.path).inputFiles() if "p_day=2024-01-10" in f or "p_day=2024-01-09" in f}
    assert len(expire(spark, target, "at", 1, dt.date(2024, 1, 10))) == 8
    assert set(spark.read.parquet(target.path).inputFiles()) == files


def test_reload_removes_its_staged_copy(spark, scratch):
    work = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "tablesync-work")
    staged = lambda: {f for f in os.listdir(work) if f.startswith("reload-stage")}
    reload(spark.range(3), Target(f"{scratch}/first"), spark)
    before = staged()
    reload(spark.range(3), Target(f"{scratch}/second"), spark)
    assert staged() == before


def test_expire_drops_a_cutoff_month_without_kept_rows(spark, scratch):
    target = Target(path=f"{scratch}/t", partition=("c", "month"))
    days = [dt.datetime(2024, m, d, tzinfo=dt.timezone.utc) for m, d in ((4, 3), (5, 2), (6, 9))]
    append(spark.createDataFrame([(d,) for d in days], "c timestamp"), target, spark)
    assert sorted(expire(spark, target, "c", 20, dt.date(2024, 6, 10))) == [dt.date(2024, 4, 1), dt.date(2024, 5, 1)]
    assert [r.c.month for r in read_target(spark, target).collect()] == [6]

import os

from pyspark.sql import functions as F

from tablesync.operators import cdc, metrics
from tablesync.streaming import cdc as cdc_stream
from tablesync.streaming import metrics as metric_stream
from tablesync.tables import try_table
from tests.helpers import rows_of

TABLES = ("MOVEMENTS", "ACCOUNTS", "CONTACTS")


def _split_files(spark, df, folder, parts, key):
    """Write ``df`` as one Parquet file per part, so a stream sees them as separate micro-batches."""
    for i in range(parts):
        df.where(F.pmod(key, F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _stream(spark, folder, schema, files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(f"{folder}/*")


def test_replication_survives_restart_and_replay_and_matches_batch(spark, data_root, scratch):
    changes = spark.read.parquet(f"{data_root}/sf0.001/change_events.parquet")
    src = f"{scratch}/src"
    # Files split by sequence modulo 3: every file breaks commit order.
    _split_files(spark, changes, src, 3, F.col("seq"))
    replica, quarantine, ck = f"{scratch}/replica", f"{scratch}/quarantine", f"{scratch}/ck"
    cdc_stream.replicate(_stream(spark, src, changes.schema), replica, quarantine, ck, "CRM", TABLES, every=2) \
        .awaitTermination()
    # A redelivered file and a restart from the checkpoint.
    changes.where(F.col("seq") % 7 == 0).coalesce(1).write.parquet(f"{src}/again")
    cdc_stream.replicate(_stream(spark, src, changes.schema), replica, quarantine, ck, "CRM", TABLES, every=2) \
        .awaitTermination()
    got = cdc_stream.read_replica(spark, replica, TABLES)
    listed = changes.where((F.col("source_schema") == "CRM") & F.col("source_table").isin(*TABLES))
    assert rows_of(got) == rows_of(cdc.replica_state(listed))
    expected = cdc.split_unsupported(listed)[1].select("event_uuid").distinct().count()
    stored = try_table(spark, quarantine)
    assert (stored.select("event_uuid").distinct().count() if stored is not None else 0) == expected


def test_a_micro_batch_leaves_older_replica_files_alone(spark, data_root, scratch):
    changes = spark.read.parquet(f"{data_root}/sf0.001/change_events.parquet")
    src, replica = f"{scratch}/src", f"{scratch}/replica"

    def files():
        return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
                for folder, _, names in os.walk(f"{replica}/movements") for name in names}

    def run():
        cdc_stream.replicate(_stream(spark, src, changes.schema), replica, f"{scratch}/quarantine", f"{scratch}/ck", "CRM", TABLES).awaitTermination()

    changes.where("seq % 10 <> 0").coalesce(1).write.parquet(f"{src}/0")
    run()
    before = files()
    changes.where("seq % 10 = 0").coalesce(1).write.parquet(f"{src}/1")
    run()
    after = files()
    assert before.items() <= after.items() and len(after) > len(before)
    rewritten = sum(os.path.getsize(path) for path in after.keys() - before.keys() if path.endswith(".parquet"))
    assert rewritten < sum(os.path.getsize(path) for path in before if path.endswith(".parquet"))


def test_archive_removes_redeliveries(spark, data_root, scratch):
    changes = spark.read.parquet(f"{data_root}/sf0.001/change_events.parquet")
    src = f"{scratch}/src"
    # Time-ordered files, so the watermark only moves forward as events arrive.
    ordered = changes.withColumn("h", F.date_trunc("day", "arrival_ts"))
    for i, row in enumerate(ordered.select("h").distinct().orderBy("h").collect()):
        ordered.where(F.col("h") == row.h).drop("h").coalesce(1).write.parquet(f"{src}/{i:03d}")
    out, ck = f"{scratch}/log", f"{scratch}/ck"
    cdc_stream.archive(_stream(spark, src, changes.schema), out, ck).awaitTermination()
    log = spark.read.parquet(out)
    assert log.count() == log.select("event_uuid").distinct().count() == changes.select("event_uuid").distinct().count()
    assert "p_day=" in " ".join(os.listdir(out))


def test_rollup_stream_with_close_equals_batch(spark, data_root, scratch):
    points = spark.read.parquet(f"{data_root}/sf0.001/metric_points.parquet")
    src = f"{scratch}/src"
    # Files in receipt order, a few hours each, as the points are delivered.
    chunk = F.floor(F.unix_seconds("received_at") / F.lit(6 * 3600))
    for i, row in enumerate(points.select(chunk.alias("k")).distinct().orderBy("k").collect()):
        points.where(chunk == row.k).coalesce(1).write.parquet(f"{src}/{i:04d}")
    sink, ck = f"{scratch}/aligned", f"{scratch}/ck"
    metric_stream.start_rollup(_stream(spark, src, points.schema), sink, ck).awaitTermination()
    metric_stream.close_rollup(spark, ck, sink)
    got = metric_stream.read_closed(spark, sink, metric_stream.ROLLUP_SCHEMA)
    want = metrics.align(points, "5 minutes").select("metric_type", "resource_id", "period_start", "max_value")
    assert rows_of(got) == rows_of(want)


def test_incident_stream_equals_batch_incidents(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    # Made-up freshness series: two breaching runs, one too short, one still open at the end.
    values = [100, 400, 500, 200, 350, 100, 600, 700, 800, 100, 900, 50, 310, 320, 330]
    rows = [("stream/freshness", f"s{k}", "eu", t0 + dt.timedelta(minutes=5 * i + k), float(v + k), t0)
            for k in range(2) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "metric_type string, resource_id string, location string, ts timestamp, "
                                     "value double, received_at timestamp")
    aligned = metrics.align(df, "5 minutes").select("metric_type", "resource_id", "period_start", "max_value")
    src = f"{scratch}/aligned"
    for i in range(3):
        aligned.where(F.floor(F.minute("period_start") / 5) % 3 == i).coalesce(1) \
            .write.parquet(f"{src}/b{i}")
    # Feed the periods in time order across micro-batches, as the rollup stream would.
    ordered = f"{scratch}/ordered"
    for j, row in enumerate(aligned.select("period_start").distinct().orderBy("period_start").collect()):
        aligned.where(F.col("period_start") == row.period_start).coalesce(1).write.parquet(f"{ordered}/{j:04d}")
    stream = spark.readStream.schema(aligned.schema).option("maxFilesPerTrigger", 4).parquet(f"{ordered}/*")
    sink, ck = f"{scratch}/inc", f"{scratch}/ck"
    (metric_stream.detect_incidents(stream, 300.0, 2).writeStream.format("parquet").option("checkpointLocation", ck)
     .trigger(availableNow=True).start(sink).awaitTermination())
    metric_stream.close_incidents(spark, ck, sink, 300.0, 2)
    got = metric_stream.read_closed(spark, sink, metric_stream.INCIDENT_SCHEMA)
    want = metrics.incidents(metrics.align(df, "5 minutes"), ["resource_id"], "max_value", "5 minutes", ">", 300.0, 2)
    assert rows_of(got) == rows_of(want)
    assert got.count() == 6


def test_rollup_accepts_wall_clock_timestamps(spark, scratch):
    import datetime as dt

    # Made-up points with timestamp_ntz event times.
    rows = [("m", "r", "eu", dt.datetime(2024, 6, 1, 0, m), float(m)) for m in range(0, 30, 3)]
    df = spark.createDataFrame(rows, "metric_type string, resource_id string, location string, ts timestamp_ntz, "
                                     "value double")
    df.coalesce(1).write.parquet(f"{scratch}/src/0")
    sink, ck = f"{scratch}/out", f"{scratch}/ck"
    metric_stream.start_rollup(_stream(spark, f"{scratch}/src", df.schema), sink, ck).awaitTermination()
    metric_stream.close_rollup(spark, ck, sink)
    got = sorted((r.period_start.minute, r.max_value) for r in metric_stream.read_closed(spark, sink, metric_stream.ROLLUP_SCHEMA).collect())
    assert got == [(0, 3.0), (5, 9.0), (10, 12.0), (15, 18.0), (20, 24.0), (25, 27.0)]


def test_archive_lateness_and_restart(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    schema = ("event_uuid string, source_schema string, source_table string, op string, pk long, commit_ts timestamp, "
              "seq long, arrival_ts timestamp, read_method string, account_no long, amount decimal(28,9), "
              "status string, note string")

    def ev(uuid, hours):
        return (uuid, "CRM", "MOVEMENTS", "UPDATE", 1, t0, 1, t0 + dt.timedelta(hours=hours), "log", 1, Decimal("1"),
                "A", None)

    # Made-up deliveries: "a" again after 1 hour and after 25 hours; "b" twice in one file.
    first = spark.createDataFrame([ev("a", 0), ev("b", 2), ev("b", 1)], schema)
    second = spark.createDataFrame([ev("a", 1), ev("a", 25), ev("c", 3)], schema)
    src, out, ck = f"{scratch}/src", f"{scratch}/log", f"{scratch}/ck"
    first.coalesce(1).write.parquet(f"{src}/0")
    cdc_stream.archive(_stream(spark, src, first.schema), out, ck).awaitTermination()
    second.coalesce(1).write.parquet(f"{src}/1")
    cdc_stream.archive(_stream(spark, src, first.schema), out, ck).awaitTermination()   # restart
    got = sorted((r.event_uuid, r.arrival_ts.hour + 24 * (r.arrival_ts.day - 1)) for r in spark.read.parquet(out).collect())
    # The batch's earliest copy of "a" (1 hour) is within the lateness of the archived one, so the
    # event is not archived again; "b" keeps its earliest delivery.
    assert got == [("a", 0), ("b", 1), ("c", 3)]
    late = spark.createDataFrame([ev("a", 30)], schema)
    late.coalesce(1).write.parquet(f"{src}/2")
    cdc_stream.archive(_stream(spark, src, first.schema), out, ck).awaitTermination()
    got = sorted((r.event_uuid, r.arrival_ts.hour + 24 * (r.arrival_ts.day - 1)) for r in spark.read.parquet(out).collect())
    # A copy more than 24 hours after the archived one may be archived again.
    assert got == [("a", 0), ("a", 30), ("b", 1), ("c", 3)]


def test_periods_and_incidents_are_not_repeated_after_a_restart(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    # Made-up freshness points; the second delivery raises a period that was open at the first close, and goes on.
    values = {0: 400, 1: 500, 2: 100, 60: 350, 61: 400, 62: 450, 63: 100, 64: 600}
    later = {63: 700, 65: 650, 66: 100, 130: 900, 131: 20, 140: 310, 141: 320}
    schema = "metric_type string, resource_id string, location string, ts timestamp, value double"
    source, aligned, found = f"{scratch}/src", f"{scratch}/aligned", f"{scratch}/found"
    everything = None
    for turn, part in enumerate((values, later)):
        df = spark.createDataFrame([("stream/freshness", "s", "eu", t0 + dt.timedelta(minutes=5 * k), float(v)) for k, v in part.items()], schema)
        df.coalesce(1).write.parquet(f"{source}/{turn}")
        everything = df if everything is None else everything.union(df)
        metric_stream.start_rollup(_stream(spark, source, df.schema), aligned, f"{scratch}/ck1").awaitTermination()
        metric_stream.close_rollup(spark, f"{scratch}/ck1", aligned)
        periods = spark.readStream.schema(spark.createDataFrame([], metric_stream.ROLLUP_SCHEMA).schema).parquet(aligned)
        (metric_stream.detect_incidents(periods, 300.0, 2).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck2")
         .trigger(availableNow=True).start(found).awaitTermination())
        pending = spark.read.parquet(metric_stream.closed_path(aligned))
        metric_stream.close_incidents(spark, f"{scratch}/ck2", found, 300.0, 2, pending=pending)
        batch = metrics.align(everything, "5 minutes")
        got = metric_stream.read_closed(spark, aligned, metric_stream.ROLLUP_SCHEMA)
        assert rows_of(got) == rows_of(batch.select("metric_type", "resource_id", "period_start", "max_value"))
        got = metric_stream.read_closed(spark, found, metric_stream.INCIDENT_SCHEMA)
        assert rows_of(got) == rows_of(metrics.incidents(batch, ["resource_id"], "max_value", "5 minutes", ">", 300.0, 2))

"""Change-data-capture operators on captured change events (batch form).

Envelope: ``event_uuid, source_schema, source_table, op, pk, commit_ts, seq, arrival_ts,
read_method`` plus payload columns. An event may be delivered more than once; copies share
``event_uuid``. Rows arrive in arrival order, so commit order must come from ``(commit_ts, seq)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.decimals import clamp_decimals
from tablesync.operators.topk import latest, top_k

APPLICABLE_OPS = ("INSERT", "UPDATE", "DELETE")
ENVELOPE = ("event_uuid", "source_schema", "source_table", "op", "pk", "commit_ts", "seq", "arrival_ts", "read_method")
PAYLOAD = ("account_no", "amount", "status", "note")


def lag_seconds(arrival: Column | str = "arrival_ts", commit: Column | str = "commit_ts") -> Column:
    """Seconds from commit to arrival, microseconds as the fraction."""
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    c = F.col(commit) if isinstance(commit, str) else commit
    return ((F.unix_micros(a) - F.unix_micros(c)) / F.lit(1_000_000.0)).cast("double")


def first_deliveries(changes: DataFrame) -> DataFrame:
    """Each event once, as its earliest delivery (redelivered copies removed)."""
    cols = [c for c in changes.columns if c != "event_uuid"]
    return latest(changes, ["event_uuid"], [-F.unix_micros("arrival_ts")], cols).select(*changes.columns)


def route(changes: DataFrame, schema: str, tables: Sequence[str], dataset: str) -> DataFrame:
    """Changes of the listed tables of one schema, each tagged with its target ``dataset.table``."""
    kept = changes.where((F.col("source_schema") == schema) & F.col("source_table").isin(*tables))
    target = F.concat(F.lit(f"{dataset}."), F.lower(F.col("source_table")))
    return kept.select(target.alias("target_table"), *changes.columns)


def write_routed(spark: SparkSession, routed: DataFrame, path: str) -> DataFrame:
    """Write routed changes in one pass to a Parquet folder per target table below ``path``; returns them read back."""
    routed.write.partitionBy("target_table").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def quarantine_reason(key: str = "pk") -> Column:
    """Why an event cannot be applied: ``null_key``, ``unsupported_op`` or NULL when it can."""
    return F.when(F.col(key).isNull(), "null_key").when(~F.col("op").isin(*APPLICABLE_OPS), "unsupported_op")


def split_unsupported(changes: DataFrame, key: str = "pk") -> tuple[DataFrame, DataFrame]:
    """``(applicable, quarantined)``; quarantined rows carry a ``reason`` as their first column."""
    tagged = changes.withColumn("__reason", quarantine_reason(key))
    applicable = tagged.where(F.col("__reason").isNull()).drop("__reason")
    quarantined = tagged.where(F.col("__reason").isNotNull()).select(
        F.col("__reason").alias("reason"), *changes.columns
    )
    return applicable, quarantined


def change_counts(changes: DataFrame) -> DataFrame:
    """Per table, operation and commit day: distinct events and deliveries."""
    return changes.groupBy("source_schema", "source_table", "op", F.to_date("commit_ts").alias("day")).agg(
        F.count_distinct("event_uuid").alias("events"), F.count(F.lit(1)).alias("deliveries")
    )


def hot_keys(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most changed keys of each table (distinct events), ties to the smaller key."""
    per_key = (
        changes.where(F.col("pk").isNotNull())
        .groupBy("source_schema", "source_table", "pk")
        .agg(F.count_distinct("event_uuid").alias("events"))
    )
    ranked = top_k(per_key, ["source_schema", "source_table"], [F.desc("events"), F.asc("pk")], k)
    return ranked.select("source_schema", "source_table", F.col("rank").cast("int"), "pk", "events")


def out_of_order(changes: DataFrame) -> DataFrame:
    """Per table: events, and how many were overtaken by a later change that arrived earlier.

    An event is overtaken when another event of the same key has a greater ``(commit_ts, seq)``
    and a strictly earlier arrival. The running maximum is computed in two levels so that a hot
    key is split by arrival hour: a per-(key, hour) maximum carried forward across hours, then a
    running maximum inside each (key, hour). Only what decides the order of changes is shuffled, and only
    hours with an earlier one are joined back.
    """
    events = first_deliveries(changes.where(F.col("pk").isNotNull()).drop("read_method", *PAYLOAD))
    key = ["source_schema", "source_table", "pk"]
    pos = F.struct(F.col("commit_ts"), F.col("seq"))
    ev = events.select(*key, pos.alias("pos"), F.unix_micros("arrival_ts").alias("arr"),
                       F.date_trunc("hour", "arrival_ts").alias("hour"))
    hourly = ev.groupBy(*key, "hour").agg(F.max("pos").alias("hour_max"))
    carried = hourly.withColumn(
        "before_hour",
        F.max("hour_max").over(Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)),
    ).where(F.col("before_hour").isNotNull()).select(*key, "hour", "before_hour")
    within = ev.withColumn(
        "before_in_hour",
        F.max("pos").over(Window.partitionBy(*key, "hour").orderBy("arr").rangeBetween(Window.unboundedPreceding, -1)),
    )
    joined = within.join(carried, [*key, "hour"], "left")
    earlier = F.greatest(F.col("before_hour"), F.col("before_in_hour"))
    overtaken = F.coalesce(earlier > F.col("pos"), F.lit(False))
    return joined.groupBy("source_schema", "source_table").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(overtaken).alias("overtaken")
    )


def redelivery_stats(changes: DataFrame) -> DataFrame:
    """Per table: distinct events, deliveries, redelivered events and the widest redelivery gap."""
    per_event = changes.groupBy("source_schema", "source_table", "event_uuid").agg(
        F.count(F.lit(1)).alias("n"),
        lag_seconds(F.max("arrival_ts"), F.min("arrival_ts")).alias("gap"),
    )
    return per_event.groupBy("source_schema", "source_table").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("n").cast("long").alias("deliveries"),
        F.count_if(F.col("n") > 1).alias("redelivered"),
        F.max(F.when(F.col("n") > 1, F.col("gap"))).alias("max_gap_s"),
    )


def freshness(changes: DataFrame, period: str = "1 hour") -> DataFrame:
    """Replication lag per table and commit period: events, maximum and mean lag in seconds."""
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("commit_ts")
    events = first_deliveries(changes).withColumn("lag_us", lag_us)
    return events.groupBy(
        "source_schema", "source_table", F.window("commit_ts", period).start.alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        (F.max("lag_us") / F.lit(1_000_000.0)).alias("max_lag_s"),
        (F.avg("lag_us") / F.lit(1_000_000.0)).alias("avg_lag_s"),
    )


def lag_percentiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of replication lag per table and commit day (exact event counts)."""
    events = first_deliveries(changes).withColumn("lag_s", lag_seconds())
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return events.groupBy("source_schema", "source_table", F.to_date("commit_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("q")
    ).select("source_schema", "source_table", "day", "events",
             F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def distinct_keys_approx(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per table and commit day: exact deliveries and an approximate distinct-key count (HyperLogLog++)."""
    return (
        changes.where(F.col("pk").isNotNull())
        .groupBy("source_schema", "source_table", F.to_date("commit_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.approx_count_distinct("pk", rsd).alias("keys"))
    )


def dedupe_latest(changes: DataFrame, keys: Sequence[str] = ("source_schema", "source_table", "pk")) -> DataFrame:
    """One row per key: greatest ``commit_ts``, then greatest ``seq``, then earliest arrival."""
    order = [F.col("commit_ts"), F.col("seq"), -F.unix_micros("arrival_ts"), F.col("event_uuid")]
    rest = [c for c in changes.columns if c not in keys]
    return latest(changes.where(F.col("pk").isNotNull()), list(keys), order, rest)


def position(commit: str = "commit_ts", seq: str = "seq", uuid: str = "event_uuid",
             arrival: str = "arrival_ts") -> list[Column]:
    """Total order of changes of one key: commit time, log position, event id, then first delivery.

    Redelivered copies of one event tie on the first three; the earliest delivery wins, so a copy
    that arrives later (possibly with fewer payload fields) never replaces the first one.
    """
    return [F.col(commit), F.col(seq), F.col(uuid), -F.unix_micros(arrival)]


def replica_state(changes: DataFrame, keys: Sequence[str] = ("source_table", "pk"),
                  payload: Sequence[str] = PAYLOAD) -> DataFrame:
    """Current state per key from applicable changes: the latest change wins; deletes stay as tombstones.

    The result does not depend on arrival order, batch boundaries or redeliveries, because the
    winner is the maximum of a total order.
    """
    applicable, _ = split_unsupported(changes)
    cols = ["op", "commit_ts", "seq", *payload]
    won = latest(applicable, list(keys), position(), cols)
    deleted = F.col("op") == "DELETE"
    return won.select(
        *keys, "op", "commit_ts", "seq",
        *[F.when(~deleted, F.col(c)).alias(c) for c in payload],
        deleted.alias("is_deleted"),
    )


def merge_states(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine two replica states: per key, the greater ``(commit_ts, seq, event_uuid)`` wins."""
    both = old.unionByName(new, allowMissingColumns=True)
    rest = [c for c in both.columns if c not in keys]
    return latest(both, list(keys), position(), rest).select(*both.columns)


def backfill(snapshot: DataFrame, changes: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Replica started from a snapshot; changes after the snapshot position override snapshot rows.

    Snapshot rows count as inserts positioned before every change. Snapshot decimals are clamped
    like loaded rows. ``last_commit_ts`` and ``last_seq`` are NULL for keys only in the snapshot.
    """
    snap = clamp_decimals(snapshot.select(F.col(key).alias("pk"), *payload)).select(
        "pk", F.lit(0).alias("__phase"), F.lit(None).cast("timestamp").alias("commit_ts"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("event_uuid"),
        F.lit(None).cast("timestamp").alias("arrival_ts"), F.lit("INSERT").alias("op"), *payload,
    )
    applicable, _ = split_unsupported(changes)
    ch = applicable.select("pk", F.lit(1).alias("__phase"), "commit_ts", "seq", "event_uuid", "arrival_ts", "op",
                           *[F.col(c).cast(snap.schema[c].dataType).alias(c) for c in payload])
    both = snap.unionByName(ch)
    won = latest(both, ["pk"], [F.col("__phase"), *position()], ["op", "commit_ts", "seq", *payload])
    deleted = F.col("op") == "DELETE"
    return won.select(
        F.col("pk").alias(key), *[F.when(~deleted, F.col(c)).alias(c) for c in payload],
        deleted.alias("is_deleted"), F.col("commit_ts").alias("last_commit_ts"), F.col("seq").alias("last_seq"),
    )


def row_versions(changes: DataFrame) -> DataFrame:
    """Row history: every inserted or updated state of a row with the time span in which it was valid.

    Each event counts once, as its earliest delivery. ``version`` numbers a row's states from 1; ``valid_to`` is the commit
    of its next change of any kind, null for the latest; a delete only ends the version before it. States replaced within
    the same second keep equal ends. The payload is as delivered. Changes that cannot be applied are left out.

    The changes of one row are put in order together, as versions follow one another: they are a row's history,
    which a hot row makes long but never a share of the whole table.
    """
    applicable, _ = split_unsupported(first_deliveries(changes))
    order = Window.partitionBy("source_table", "pk").orderBy("commit_ts", "seq", "event_uuid")
    states = F.col("op") != "DELETE"
    return (applicable.select("source_table", "pk", "op", "commit_ts", "seq", "event_uuid", *PAYLOAD)
            .withColumn("version", F.count_if(states).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .withColumn("valid_to", F.lead("commit_ts").over(order)).where(states)
            .select("source_table", "pk", "version", F.col("commit_ts").alias("valid_from"), "valid_to", *PAYLOAD))


def state_as_of(rows: DataFrame, key: str, at: str, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each of ``rows`` with the latest change of its ``key`` committed at or before its ``at``, as struct ``state``.

    ``state`` holds ``columns`` of the change and is null where there is none, or where key or time is null. Each event
    counts once, as its earliest delivery. Rows and changes are put in one order of time for each key, cut by month so
    that a hot key is spread over tasks; the last change before a month is carried into it.
    """
    applicable, _ = split_unsupported(first_deliveries(changes))
    place = F.struct("commit_ts", "seq", "event_uuid")
    events = applicable.select(F.col("pk").alias("__key"), F.col("commit_ts").alias("__at"), place.alias("__place"),
                               F.struct(*columns).alias("__state"), F.lit(None).cast(rows.schema.simpleString()).alias("__row"))
    asked = rows.select(F.col(key).cast("long").alias("__key"), F.col(at).alias("__at"), F.lit(None).cast(events.schema["__place"].dataType).alias("__place"),
                        F.lit(None).cast(events.schema["__state"].dataType).alias("__state"), F.struct(*rows.columns).alias("__row"))
    month = F.date_trunc("month", "__at")
    best = lambda over: F.max(F.when(F.col("__place").isNotNull(), F.struct("__place", "__state"))).over(over)
    both = events.unionByName(asked).withColumn("__month", month)
    # At equal times changes come first, as the range up to a row's own time holds them.
    within = Window.partitionBy("__key", "__month").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = (events.withColumn("__month", month).groupBy("__key", "__month").agg(F.max(F.struct("__place", "__state")).alias("__last")))
    months = both.select("__key", "__month").distinct().join(monthly, ["__key", "__month"], "left")
    earlier = Window.partitionBy("__key").orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("__key", "__month", F.max("__last").over(earlier).alias("__carried"))
    found = (both.withColumn("__own", best(within)).where(F.col("__row").isNotNull())
             .join(carried, ["__key", "__month"], "left"))
    known = F.col("__at").isNotNull() & F.col("__key").isNotNull()
    return found.select("__row.*", F.when(known, F.coalesce("__own", "__carried")["__state"]).alias("state"))


def rewrite_cost(changes: DataFrame, bucket_counts: Sequence[int], every: str = "15 minutes") -> DataFrame:
    """What replicas in buckets would rewrite per micro-batch, for several numbers of buckets.

    A micro-batch holds the changes that arrive in one interval and rewrites every bucket that it changes, with all rows
    the bucket then holds. Those rows are the keys met so far, counted as they first appear, so no batch is replayed.
    """
    start = F.window("arrival_ts", every)["start"]
    keys = changes.groupBy("source_table", "pk", start.alias("batch_start")).agg(F.count("*").alias("changes"))
    seen = Window.partitionBy("source_table", "pk").orderBy("batch_start")
    keys = keys.withColumn("fresh", (F.row_number().over(seen) == 1).cast("long"))
    number = F.conv(F.substring(F.md5(F.col("pk").cast("string")), 1, 8), 16, 10).cast("long")
    spread = keys.withColumn("n", F.explode(F.array(*map(F.lit, bucket_counts)))).withColumn("bucket", number % F.col("n"))
    buckets = spread.groupBy("n", "source_table", "bucket", "batch_start").agg(F.sum("changes").alias("changes"), F.sum("fresh").alias("fresh"))
    so_far = Window.partitionBy("n", "source_table", "bucket").orderBy("batch_start")
    return (buckets.withColumn("rows", F.sum("fresh").over(so_far)).groupBy(F.col("n").alias("bucket_count"), "batch_start")
            .agg(F.sum("changes").alias("changes"), F.count("*").alias("buckets_touched"), F.sum("rows").alias("rows_rewritten")))

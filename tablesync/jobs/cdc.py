"""Change-capture reports and batch jobs over the captured change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import cdc
from tablesync.session import materialize, work_dir
from tablesync.tables import table

#: The replicated source schema, its listed tables and the dataset their replicas go to.
REPLICA_SCHEMA = "CRM"
REPLICA_TABLES = ("MOVEMENTS", "ACCOUNTS", "CONTACTS")
REPLICA_DATASET = "crm_replica"

FIRST_DELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY arrival_ts) AS rn FROM change_events) WHERE rn = 1
"""


def cdc_route_tables(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the listed tables of the replicated schema, written to a table for each and read back."""
    routed = cdc.route(table(spark, root, "change_events"), REPLICA_SCHEMA, REPLICA_TABLES, REPLICA_DATASET)
    return cdc.write_routed(spark, routed, work_dir(spark, REPLICA_DATASET))


CDC_ROUTE_TABLES_SQL = """
SELECT 'crm_replica.' || lower(source_table) AS target_table, * FROM change_events
WHERE source_schema = 'CRM' AND source_table IN ('MOVEMENTS', 'ACCOUNTS', 'CONTACTS')
"""


def cdc_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Changes that cannot be applied, each with its reason, in a table of their own; the others go into the replica."""
    applicable, quarantined = cdc.split_unsupported(table(spark, root, "change_events"))
    materialize(cdc.replica_state(applicable), spark, "replica")
    return materialize(quarantined, spark, "quarantine")


CDC_QUARANTINE_SQL = """
SELECT CASE WHEN pk IS NULL THEN 'null_key' ELSE 'unsupported_op' END AS reason, * FROM change_events
WHERE pk IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE')
"""


def dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest change of every key (commit time, then log position, then earliest arrival)."""
    out = cdc.dedupe_latest(table(spark, root, "change_events"))
    return out.select("source_schema", "source_table", "pk", "event_uuid", "op", "commit_ts", "seq", "arrival_ts",
                      "read_method", "account_no", "amount", "status", "note")


DEDUPE_LATEST_SQL = """
SELECT source_schema, source_table, pk, event_uuid, op, commit_ts, seq, arrival_ts, read_method,
       account_no, amount, status, note FROM (
  SELECT *, row_number() OVER (PARTITION BY source_schema, source_table, pk
                               ORDER BY commit_ts DESC, seq DESC, arrival_ts ASC, event_uuid DESC) AS rn
  FROM change_events WHERE pk IS NOT NULL) WHERE rn = 1
"""


def cdc_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Replication lag per table and commit hour."""
    return cdc.freshness(table(spark, root, "change_events"))


CDC_FRESHNESS_SQL = f"""
WITH e AS ({FIRST_DELIVERIES_SQL})
SELECT source_schema, source_table, date_trunc('hour', commit_ts) AS hour, count(*) AS events,
       max(epoch_us(arrival_ts) - epoch_us(commit_ts)) / 1e6 AS max_lag_s,
       avg(epoch_us(arrival_ts) - epoch_us(commit_ts)) / 1e6 AS avg_lag_s
FROM e GROUP BY 1, 2, 3
"""


def cdc_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct events and deliveries per table and operation."""
    return cdc.change_counts(table(spark, root, "change_events"))


CDC_CHANGE_COUNTS_SQL = """
SELECT source_schema, source_table, op, CAST(commit_ts AS DATE) AS day, count(DISTINCT event_uuid) AS events,
       count(*) AS deliveries
FROM change_events GROUP BY 1, 2, 3, 4
"""


def cdc_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten most changed keys of each table."""
    return cdc.hot_keys(table(spark, root, "change_events"))


CDC_HOT_KEYS_SQL = """
WITH k AS (SELECT source_schema, source_table, pk, count(DISTINCT event_uuid) AS events FROM change_events
           WHERE pk IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source_schema, source_table ORDER BY events DESC, pk ASC) AS INTEGER)
        AS rank FROM k)
SELECT source_schema, source_table, rank, pk, events FROM r WHERE rank <= 10
"""


def cdc_out_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Per table: how many changes were overtaken by a later change that arrived earlier."""
    return cdc.out_of_order(table(spark, root, "change_events"))


CDC_OUT_OF_ORDER_SQL = f"""
WITH e AS ({FIRST_DELIVERIES_SQL}),
k AS (SELECT * FROM e WHERE pk IS NOT NULL)
SELECT a.source_schema, a.source_table, count(*) AS events,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM k b WHERE b.source_schema = a.source_schema AND b.source_table = a.source_table AND b.pk = a.pk
           AND (b.commit_ts > a.commit_ts OR (b.commit_ts = a.commit_ts AND b.seq > a.seq))
           AND b.arrival_ts < a.arrival_ts)) AS overtaken
FROM k a GROUP BY 1, 2
"""


def cdc_redelivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per table: events, deliveries, redelivered events and the widest redelivery gap."""
    return cdc.redelivery_stats(table(spark, root, "change_events"))


CDC_REDELIVERY_STATS_SQL = """
WITH e AS (SELECT source_schema, source_table, event_uuid, count(*) AS n,
                  (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) / 1e6 AS gap
           FROM change_events GROUP BY 1, 2, 3)
SELECT source_schema, source_table, count(*) AS events, CAST(sum(n) AS BIGINT) AS deliveries,
       count(*) FILTER (WHERE n > 1) AS redelivered, max(gap) FILTER (WHERE n > 1) AS max_gap_s
FROM e GROUP BY 1, 2
"""


def cdc_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lag percentiles per table and commit day."""
    return cdc.lag_percentiles(table(spark, root, "change_events"))


def cdc_distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct keys changed per table and commit day."""
    return cdc.distinct_keys_approx(table(spark, root, "change_events"))


def cdc_backfill_merge(spark: SparkSession, root: str) -> DataFrame:
    """Replica of the source table started from its snapshot, then overridden by later changes.

    The snapshot is loaded first (as inserts positioned before every change), the applicable
    MOVEMENTS changes are merged over it, and the replica is written as a table and read back.
    """
    snapshot = table(spark, root, "movements")
    changes = table(spark, root, "change_events").where(
        (F.col("source_schema") == REPLICA_SCHEMA) & (F.col("source_table") == "MOVEMENTS")
    )
    replica = cdc.backfill(snapshot, changes, "mov_id", ["account_no", "amount", "status"])
    return materialize(replica, spark, "backfill-replica")


CDC_BACKFILL_MERGE_SQL = """
WITH ch AS (SELECT * FROM change_events WHERE source_schema = 'CRM' AND source_table = 'MOVEMENTS'
              AND op IN ('INSERT', 'UPDATE', 'DELETE') AND pk IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY commit_ts DESC, seq DESC, event_uuid DESC, arrival_ts ASC) AS rn
                     FROM ch) WHERE rn = 1),
s AS (SELECT mov_id, account_no, TRY_CAST(amount AS DECIMAL(28,9)) AS amount, status FROM movements)
SELECT coalesce(w.pk, s.mov_id) AS mov_id,
       CASE WHEN w.pk IS NULL THEN s.account_no WHEN w.op <> 'DELETE' THEN w.account_no END AS account_no,
       CASE WHEN w.pk IS NULL THEN s.amount WHEN w.op <> 'DELETE' THEN w.amount END AS amount,
       CASE WHEN w.pk IS NULL THEN s.status WHEN w.op <> 'DELETE' THEN w.status END AS status,
       coalesce(w.op = 'DELETE', false) AS is_deleted, w.commit_ts AS last_commit_ts, w.seq AS last_seq
FROM s FULL OUTER JOIN w ON s.mov_id = w.pk
"""


def cdc_replica_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the listed tables from all captured changes (batch form of the replication stream)."""
    changes = table(spark, root, "change_events").where(
        (F.col("source_schema") == REPLICA_SCHEMA) & F.col("source_table").isin(*REPLICA_TABLES)
    )
    return cdc.replica_state(changes)


CDC_REPLICA_APPLY_SQL = """
WITH ch AS (SELECT * FROM change_events WHERE source_schema = 'CRM' AND source_table IN ('MOVEMENTS', 'ACCOUNTS', 'CONTACTS')
              AND op IN ('INSERT', 'UPDATE', 'DELETE') AND pk IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_table, pk
                                                   ORDER BY commit_ts DESC, seq DESC, event_uuid DESC, arrival_ts ASC) AS rn
                     FROM ch) WHERE rn = 1)
SELECT source_table, pk, op, commit_ts, seq,
       CASE WHEN op <> 'DELETE' THEN account_no END AS account_no, CASE WHEN op <> 'DELETE' THEN amount END AS amount,
       CASE WHEN op <> 'DELETE' THEN status END AS status, CASE WHEN op <> 'DELETE' THEN note END AS note,
       op = 'DELETE' AS is_deleted
FROM w
"""

CDC_CHANGELOG_ARCHIVE_SQL = f"""
SELECT event_uuid, source_schema, source_table, op, pk, commit_ts, seq, arrival_ts, read_method, account_no, amount,
       status, note FROM ({FIRST_DELIVERIES_SQL})
"""


def cdc_row_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each replicated row with the time span in which it was valid."""
    changes = table(spark, root, "change_events").where(F.col("source_schema") == REPLICA_SCHEMA)
    return cdc.row_versions(changes.where(F.col("source_table").isin(*REPLICA_TABLES)))


CDC_ROW_VERSIONS_SQL = f"""
WITH e AS ({FIRST_DELIVERIES_SQL}),
c AS (SELECT * FROM e WHERE source_schema = 'CRM' AND source_table IN ('MOVEMENTS', 'ACCOUNTS', 'CONTACTS')
      AND op IN ('INSERT', 'UPDATE', 'DELETE') AND pk IS NOT NULL),
o AS (SELECT *, lead(commit_ts) OVER w AS valid_to, count(*) FILTER (op <> 'DELETE') OVER w AS version FROM c
      WINDOW w AS (PARTITION BY source_table, pk ORDER BY commit_ts, seq, event_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT source_table, pk, CAST(version AS INTEGER) AS version, commit_ts AS valid_from, valid_to, account_no, amount, status, note
FROM o WHERE op <> 'DELETE'
"""


def movement_account_state(spark: SparkSession, root: str) -> DataFrame:
    """Every movement with the state that its account was in when the movement was created."""
    movements = table(spark, root, "movements").select("mov_id", "account_no", "created_at")
    changes = table(spark, root, "change_events").where((F.col("source_schema") == REPLICA_SCHEMA) & (F.col("source_table") == "ACCOUNTS"))
    found = cdc.state_as_of(movements, "account_no", "created_at", changes, ["op", "status", "commit_ts"])
    return found.select(*movements.columns, F.col("state.op").alias("account_op"), F.col("state.status").alias("account_status"),
                        F.col("state.commit_ts").alias("account_since"))


MOVEMENT_ACCOUNT_STATE_SQL = f"""
WITH e AS ({FIRST_DELIVERIES_SQL}),
a AS (SELECT pk, commit_ts, op, status, row_number() OVER (PARTITION BY pk, commit_ts ORDER BY seq DESC, event_uuid DESC) AS n FROM e
      WHERE source_schema = 'CRM' AND source_table = 'ACCOUNTS' AND op IN ('INSERT', 'UPDATE', 'DELETE') AND pk IS NOT NULL)
SELECT m.mov_id, m.account_no, m.created_at, a.op AS account_op, a.status AS account_status, a.commit_ts AS account_since
FROM movements m ASOF LEFT JOIN (SELECT * FROM a WHERE n = 1) a ON m.account_no = a.pk AND m.created_at >= a.commit_ts
"""

LIVE_ACCOUNT_TOTALS_SQL = f"""
WITH e AS ({FIRST_DELIVERIES_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY commit_ts DESC, seq DESC, event_uuid DESC) AS n FROM e
      WHERE source_schema = 'CRM' AND source_table = 'MOVEMENTS' AND op IN ('INSERT', 'UPDATE', 'DELETE') AND pk IS NOT NULL)
SELECT account_no, count(*) AS movements, CAST(sum(amount) AS DECIMAL(38, 9)) AS total_amount, max(commit_ts) AS last_commit_ts
FROM l WHERE n = 1 AND op <> 'DELETE' GROUP BY account_no
"""


def replica_bucket_rewrite_cost(spark: SparkSession, root: str) -> DataFrame:
    """Buckets touched and replica rows rewritten per micro-batch of 15 minutes, for 16, 64 and 256 buckets a table."""
    changes, _ = cdc.split_unsupported(table(spark, root, "change_events"))
    listed = changes.where((F.col("source_schema") == REPLICA_SCHEMA) & F.col("source_table").isin(*REPLICA_TABLES))
    return cdc.rewrite_cost(listed, [16, 64, 256])


REPLICA_BUCKET_REWRITE_COST_SQL = """
WITH c AS (SELECT source_table, pk, time_bucket(INTERVAL 15 MINUTES, arrival_ts) AS batch_start, n,
                  CAST('0x' || substr(md5(CAST(pk AS VARCHAR)), 1, 8) AS BIGINT) % n AS bucket
           FROM change_events, (VALUES (16), (64), (256)) v(n)
           WHERE source_schema = 'CRM' AND source_table IN ('MOVEMENTS', 'ACCOUNTS', 'CONTACTS') AND op IN ('INSERT', 'UPDATE', 'DELETE') AND pk IS NOT NULL),
f AS (SELECT n, source_table, bucket, pk, min(batch_start) AS first FROM c GROUP BY ALL),
t AS (SELECT n, source_table, bucket, batch_start, count(*) AS changes FROM c GROUP BY ALL),
r AS (SELECT t.*, (SELECT count(*) FROM f WHERE f.n = t.n AND f.source_table = t.source_table AND f.bucket = t.bucket AND f.first <= t.batch_start) AS held FROM t)
SELECT n AS bucket_count, batch_start, CAST(sum(changes) AS BIGINT) AS changes, count(*) AS buckets_touched, CAST(sum(held) AS BIGINT) AS rows_rewritten
FROM r GROUP BY ALL
"""

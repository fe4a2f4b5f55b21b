import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.operators import cdc

UTC = dt.timezone.utc
SCHEMA = ("event_uuid string, source_schema string, source_table string, op string, pk long, commit_ts timestamp, "
          "seq long, arrival_ts timestamp, read_method string, account_no long, amount decimal(28,9), status string, "
          "note string")
T0 = dt.datetime(2024, 6, 1, tzinfo=UTC)


def ev(uuid, op, pk, commit_s, seq, arrival_s, status="A", table="MOVEMENTS"):
    payload = (None, None, None, None) if op == "DELETE" else (7, Decimal("1.5"), status, "n")
    return (uuid, "CRM", table, op, pk, T0 + dt.timedelta(seconds=commit_s), seq,
            T0 + dt.timedelta(seconds=arrival_s), "log", *payload)


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([ev("a", "INSERT", 1, 0, 1, 1), ev("b", "UNSUPPORTED", 2, 0, 2, 2),
                                ev("c", "UPDATE", None, 0, 3, 3), ev("d", "update", 4, 0, 4, 4)], SCHEMA)
    applicable, quarantined = cdc.split_unsupported(df)
    assert {r.event_uuid for r in applicable.collect()} == {"a"}
    assert {(r.event_uuid, r.reason) for r in quarantined.collect()} == {
        ("b", "unsupported_op"), ("c", "null_key"), ("d", "unsupported_op")}
    assert quarantined.columns[0] == "reason"


def test_replica_keeps_tombstones_and_ignores_late_older_updates(spark):
    rows = [
        ev("i1", "INSERT", 1, 10, 1, 11),
        ev("d1", "DELETE", 1, 20, 2, 21),
        ev("u_old", "UPDATE", 1, 15, 3, 99, status="LATE"),   # older change arriving last
        ev("u2", "UPDATE", 2, 30, 5, 31),
        ev("i2", "INSERT", 2, 30, 4, 32, status="TIE"),        # same commit time, smaller seq: loses
        ev("u3", "UPDATE", 3, 5, 6, 6),                        # update of a never-inserted key
        ev("d4", "DELETE", 4, 1, 7, 2), ev("i4", "INSERT", 4, 3, 8, 4, status="BACK"),  # insert after delete
    ]
    state = {r.pk: r for r in cdc.replica_state(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert state[1].is_deleted and state[1].status is None and state[1].seq == 2
    assert state[2].status == "A" and state[2].seq == 5
    assert state[3].op == "UPDATE" and not state[3].is_deleted
    assert state[4].status == "BACK" and not state[4].is_deleted


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_replica_state_does_not_depend_on_arrival_order_or_redelivery(spark, seed):
    rnd = random.Random(seed)
    rows = [ev(f"e{i}", rnd.choice(["INSERT", "UPDATE", "DELETE"]), rnd.randint(1, 5), rnd.randint(0, 20), i,
               rnd.randint(0, 100), status=str(i)) for i in range(40)]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    shuffled += [r for r in rows if rnd.random() < 0.3]   # redeliveries
    a = sorted(tuple(r) for r in cdc.replica_state(spark.createDataFrame(rows, SCHEMA)).collect())
    b = sorted(tuple(r) for r in cdc.replica_state(spark.createDataFrame(shuffled, SCHEMA)).collect())
    assert a == b
    # Brute force: the winner per key is the greatest (commit_ts, seq, uuid).
    best = {}
    for r in rows:
        if best.get(r[4]) is None or (r[5], r[6], r[0]) > (best[r[4]][5], best[r[4]][6], best[r[4]][0]):
            best[r[4]] = r
    assert {x[1]: x[4] for x in a} == {k: v[6] for k, v in best.items()}


def test_dedupe_latest_ties(spark):
    rows = [ev("a", "UPDATE", 1, 10, 5, 30, status="late-copy"), ev("b", "UPDATE", 1, 10, 5, 20, status="first"),
            ev("c", "UPDATE", 1, 10, 4, 10, status="lower-seq"), ev("z", "DELETE", 2, 10, 9, 11)]
    got = {r.pk: r for r in cdc.dedupe_latest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].status == "first" and got[2].op == "DELETE"


def test_out_of_order_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        # Arrivals spread over several hours so the two-level running maximum is exercised.
        rows.append(ev(f"e{i}", "UPDATE", rnd.randint(1, 6), rnd.randint(0, 5000), i, rnd.randint(0, 5 * 3600)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = cdc.out_of_order(df).collect()[0]
    over = 0
    for a in rows:
        if any(b[4] == a[4] and (b[5], b[6]) > (a[5], a[6]) and b[7] < a[7] for b in rows):
            over += 1
    assert (got.events, got.overtaken) == (300, over)


def test_out_of_order_keeps_odd_rows_and_reads_no_payload(spark, scratch):
    day = 24 * 3600
    rows = [ev("a", "UPDATE", 1, 50, 1, 60), ev("b", "UPDATE", 1, 10, 2, day),      # overtaken a day before
            ev("b", "UPDATE", 1, 10, 2, 2 * day), ev("b", "UPDATE", 2, 10, 2, 3 * day),  # delivered again, once with another key
            ev("c", "UPDATE", 1, 90, 3, 2 * day), ev("d", "UPDATE", None, 1, 4, 2 * day)]
    tied = [ev("t", "DELETE", 3, 5, 5, 9), ev("t", "UPDATE", 3, 1, 5, 9), ev("u", "UPDATE", 3, 3, 6, 8)]  # one id, two changes at one time
    nameless = [(r[0] + "-", None, *r[2:]) for r in rows[:2]] + [("x", None, "MOVEMENTS", "UPDATE", 1, T0, 7, T0 + dt.timedelta(seconds=61), *rows[0][8:])]
    undated = [("y", "ERP", "INVOICES", "UPDATE", 1, T0 + dt.timedelta(seconds=5), 8, None, *rows[0][8:]), ev("z", "UPDATE", 1, 0, 9, 1, table="INVOICES")]
    spark.createDataFrame([*rows, *tied, *nameless, *undated], SCHEMA).write.parquet(f"{scratch}/changes")
    result = cdc.out_of_order(spark.read.parquet(f"{scratch}/changes"))
    assert {(r.source_schema, r.source_table): (r.events, r.overtaken) for r in result.collect()} == {
        ("CRM", "MOVEMENTS"): (5, 2), (None, "MOVEMENTS"): (3, 1), ("ERP", "INVOICES"): (1, 0), ("CRM", "INVOICES"): (1, 0)}
    scans = [line for line in result._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and not any(name in line for line in scans for name in ("amount", "note#", "read_method"))


def test_hot_keys_top_k_with_ties(spark):
    rows = [ev(f"e{i}", "UPDATE", pk, i, i, i) for i, pk in enumerate([1] * 5 + [2] * 3 + [3] * 3 + [4])]
    rows.append(rows[0])  # a redelivery counts once
    got = [(r.rank, r.pk, r.events) for r in cdc.hot_keys(spark.createDataFrame(rows, SCHEMA), k=3).orderBy("rank").collect()]
    assert got == [(1, 1, 5), (2, 2, 3), (3, 3, 3)]


def test_backfill_snapshot_then_changes(spark):
    snapshot = spark.createDataFrame([(1, 10, Decimal("1.0000000005"), "S"), (2, 20, Decimal("2"), "S"),
                                      (3, 30, Decimal("12345678901234567890"), "S")],
                                     "mov_id long, account_no long, amount decimal(38,10), status string")
    changes = spark.createDataFrame([ev("d", "DELETE", 2, 5, 1, 6), ev("u", "UPDATE", 4, 5, 2, 6, status="NEW")], SCHEMA)
    got = {r.mov_id: r for r in cdc.backfill(snapshot, changes, "mov_id", ["account_no", "amount", "status"]).collect()}
    assert got[1].amount == Decimal("1.000000001") and got[1].last_seq is None
    assert got[2].is_deleted and got[2].account_no is None
    assert got[3].amount is None
    assert got[4].status == "NEW" and got[4].last_seq == 2


def test_redelivery_stats(spark):
    rows = [ev("a", "INSERT", 1, 0, 1, 10), ev("a", "INSERT", 1, 0, 1, 70), ev("b", "INSERT", 2, 0, 2, 5)]
    r = cdc.redelivery_stats(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (r.events, r.deliveries, r.redelivered, r.max_gap_s) == (2, 3, 1, 60.0)

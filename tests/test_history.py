"""Row history and live totals against plain Python on changes made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from tablesync.operators import cdc

T0 = dt.datetime(2024, 5, 30, tzinfo=dt.timezone.utc)
SCHEMA = ("event_uuid string, source_schema string, source_table string, op string, pk long, commit_ts timestamp, seq long, "
          "arrival_ts timestamp, read_method string, account_no long, amount decimal(28,9), status string, note string")


def made_up_changes(seed, count=400):
    """Few keys, equal seconds, deletes, redeliveries with another payload, and changes that cannot be applied."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "UNSUPPORTED"])
        commit = T0 + dt.timedelta(hours=rng.randrange(0, 90))
        gone = op == "DELETE"
        row = (f"u{i:04d}", rng.choice(["CRM", "CRM", "CRM", "ERP"]), "MOVEMENTS", op, rng.choice([1, 2, 3, 4, 5, None]), commit, rng.randrange(3),
               commit + dt.timedelta(seconds=rng.randrange(900)), "log", None if gone else rng.choice([7, 8, 9, None]),
               None if gone else rng.choice([Decimal("1.500000001"), Decimal("-2"), None]), "A", None)
        rows.append(row)
        if rng.random() < 0.2:
            rows.append((*row[:7], row[7] + dt.timedelta(seconds=rng.randrange(1, 99999)), "log", 7, Decimal(99), "late", None))
    rng.shuffle(rows)
    return rows


def histories(rows):
    """Applicable changes of every CRM key in order, each event as its earliest delivery."""
    first = {}
    for r in rows:
        if r[0] not in first or r[7] < first[r[0]][7]:
            first[r[0]] = r
    keys = defaultdict(list)
    for r in first.values():
        if r[1] == "CRM" and r[3] != "UNSUPPORTED" and r[4] is not None:
            keys[r[4]].append(r)
    return {k: sorted(v, key=lambda r: (r[5], r[6], r[0])) for k, v in keys.items()}


def test_versions_match_plain_python(spark):
    rows = made_up_changes(1)
    wanted = set()
    for key, changes in histories(rows).items():
        version = 0
        for change, after in zip(changes, [*changes[1:], None]):
            if change[3] != "DELETE":
                version += 1
                wanted.add((key, version, change[5], after and after[5], change[9], change[10], change[11]))
    crm = spark.createDataFrame(rows, SCHEMA).where("source_schema = 'CRM'")
    got = [(r.pk, r.version, r.valid_from.astimezone(dt.timezone.utc), r.valid_to and r.valid_to.astimezone(dt.timezone.utc), r.account_no, r.amount, r.status)
           for r in cdc.row_versions(crm.repartition(5)).collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_state_as_of_matches_plain_python(spark):
    rows, rng = made_up_changes(2), random.Random(3)
    asked = [(i, rng.choice([1, 2, 3, 4, 5, 6, None]), rng.choice([T0 + dt.timedelta(hours=rng.randrange(-5, 2000)), None])) for i in range(300)]
    changes = histories(rows)
    crm = spark.createDataFrame(rows, SCHEMA).where("source_schema = 'CRM'")
    found = cdc.state_as_of(spark.createDataFrame([*asked, asked[0]], "id long, own long, at timestamp"), "own", "at", crm, ["event_uuid", "op"]).collect()
    assert len(found) == len(asked) + 1
    for row in found:
        _, key, at = asked[row.id]
        before = [r for r in changes.get(key, []) if at and r[5] <= at]
        assert (row.state and tuple(row.state)) == ((before[-1][0], before[-1][3]) if before else None)


def totals_of(rows):
    accounts = defaultdict(list)
    for changes in histories(rows).values():
        if changes[-1][3] != "DELETE":
            accounts[changes[-1][9]].append(changes[-1])
    return {a: (len(own), sum(r[10] for r in own if r[10] is not None) if any(r[10] is not None for r in own) else None, max(r[5] for r in own))
            for a, own in accounts.items()}

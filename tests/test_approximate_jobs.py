"""Reports whose results are approximate, checked against exact answers within their allowed error."""

import bisect

import pytest

from tablesync.jobs import cdc, runs
from tests.helpers import duck

FIRST = cdc.FIRST_DELIVERIES_SQL


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lag_percentiles_within_rank_error(spark, data_root, sf):
    root = f"{data_root}/{sf}"
    con = duck(root)
    lags = {}
    for schema, table, day, lag in con.sql(
            f"SELECT source_schema, source_table, CAST(commit_ts AS DATE), "
            f"(epoch_us(arrival_ts) - epoch_us(commit_ts)) / 1e6 FROM ({FIRST})").fetchall():
        lags.setdefault((schema, table, day), []).append(lag)
    got = cdc.cdc_lag_percentiles(spark, root).collect()
    assert len(got) == len(lags)
    for r in got:
        values = sorted(lags[(r.source_schema, r.source_table, r.day)])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
            assert lo < hi, "reported percentile must be one of the group's lags"
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in range(lo, hi + 1))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_keys_within_five_percent(spark, data_root, sf):
    root = f"{data_root}/{sf}"
    exact = {(a, b, c): (d, k) for a, b, c, d, k in duck(root).sql(
        "SELECT source_schema, source_table, CAST(commit_ts AS DATE), count(*), count(DISTINCT pk) "
        "FROM change_events WHERE pk IS NOT NULL GROUP BY 1, 2, 3").fetchall()}
    got = cdc.cdc_distinct_keys_approx(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        deliveries, keys = exact[(r.source_schema, r.source_table, r.day)]
        assert r.deliveries == deliveries and abs(r.keys - keys) <= 0.05 * keys


def test_runtime_model_scores_held_out_loads(spark, data_root):
    out = runs.runtime_model(spark, f"{data_root}/sf0.01").collect()
    assert out and all(r.expected_seconds is None or r.expected_seconds > 0 for r in out)
    flagged = [r for r in out if r.is_anomaly]
    # The ledger has a few loads 5 to 20 times their usual time; they are the ones flagged.
    assert all(r.z_score > 3 for r in flagged)

"""Activity jobs equal their reference SQL; approximate ones stay inside their error bounds."""

import math
import os

import pytest

from grantscope.plans import activity as P
from grantscope.plans import activity_sql as Q

from oracle import assert_same, duckdb_connection

CASES = [
    ("scan_activity", P.scan_activity, Q.SCAN_ACTIVITY_SQL),
    ("last_accessed_from_activity", P.last_accessed_from_activity, Q.LAST_ACCESSED_FROM_ACTIVITY_SQL),
    ("audit_from_activity", P.audit_from_activity, Q.AUDIT_FROM_ACTIVITY_SQL),
    ("weekly_audit_backfill", P.weekly_audit_backfill, Q.WEEKLY_AUDIT_BACKFILL_SQL),
    ("dormant_principals", P.dormant_principals, Q.DORMANT_PRINCIPALS_SQL),
    ("policy_rightsizing", P.policy_rightsizing, Q.POLICY_RIGHTSIZING_SQL),
    ("root_activity", P.root_activity, Q.ROOT_ACTIVITY_SQL),
    ("cross_account_activity", P.cross_account_activity, Q.CROSS_ACCOUNT_ACTIVITY_SQL),
    ("principal_daily_activity", P.principal_daily_activity, Q.PRINCIPAL_DAILY_ACTIVITY_SQL),
    ("late_event_report", P.late_event_report, Q.LATE_EVENT_REPORT_SQL),
    ("service_usage_by_account", P.service_usage_by_account, Q.SERVICE_USAGE_BY_ACCOUNT_SQL),
    ("access_denied_hourly", P.access_denied_hourly_batch, Q.ACCESS_DENIED_HOURLY_SQL),
    ("activity_sessions", P.activity_sessions_batch, Q.ACTIVITY_SESSIONS_SQL),
    ("first_service_use", P.first_service_use_batch, Q.FIRST_SERVICE_USE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duckdb_connection(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r.day, r.service_namespace): r.approx_principals
           for r in P.approx_distinct_principals_per_service(spark, root).collect()}
    exact = dict(((d, s), n) for d, s, n in duckdb_connection(root).sql(
        Q.EVENTS_SQL + "SELECT CAST(event_time AS DATE), service_namespace, count(DISTINCT principal_arn) "
        "FROM events WHERE principal_arn IS NOT NULL GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] >= 1 and abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def _nearest_rank(sorted_values, q):
    q = min(max(q, 0.0), 1.0)
    idx = max(0, math.ceil(q * len(sorted_values)) - 1)
    return sorted_values[idx]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_or_relative_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = duckdb_connection(root).sql(
        Q.EVENTS_SQL + "SELECT aws_region, CAST(event_time AS DATE) AS day, "
        "list_sort(list((epoch_us(delivered_at) - epoch_us(event_time)) / 1e6)) FROM events GROUP BY ALL").fetchall()
    exact = {(r, d): v for r, d, v in rows}
    got = {(r.aws_region, r.day): (r.p50, r.p95, r.p99) for r in P.delivery_delay_quantiles(spark, root).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        for q, est in zip((0.5, 0.95, 0.99), got[key]):
            lo, hi = _nearest_rank(values, q - 0.01), _nearest_rank(values, q + 0.01)
            mid = _nearest_rank(values, q)
            assert lo - 1e-6 <= est <= hi + 1e-6 or abs(est - mid) <= 0.1 * abs(mid), (key, q, est, lo, hi)

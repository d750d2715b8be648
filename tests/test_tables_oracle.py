"""Compliance, configuration-history, back-test and report-store jobs equal their reference SQL."""

import os

import pytest

from grantscope.plans import activity as V
from grantscope.plans import activity_sql as VQ
from grantscope.plans import compliance as C
from grantscope.plans import compliance_sql as CQ
from grantscope.plans import history as H
from grantscope.plans import history_sql as HQ
from grantscope.plans import report_store as R
from grantscope.plans import report_store_sql as RQ

from oracle import assert_same, duckdb_connection

CASES = [
    ("rule_password_policy", C.rule_password_policy, CQ.RULE_PASSWORD_POLICY_SQL),
    ("rule_root_mfa", C.rule_root_mfa, CQ.RULE_ROOT_MFA_SQL),
    ("rule_root_access_key", C.rule_root_access_key, CQ.RULE_ROOT_ACCESS_KEY_SQL),
    ("rule_user_no_policies", C.rule_user_no_policies, CQ.RULE_USER_NO_POLICIES_SQL),
    ("rule_access_keys_rotated", C.rule_access_keys_rotated, CQ.RULE_ACCESS_KEYS_ROTATED_SQL),
    ("conformance_pack", C.conformance_pack, CQ.CONFORMANCE_PACK_SQL),
    ("compliance_trend", C.compliance_trend, CQ.COMPLIANCE_TREND_SQL),
    ("stale_access_keys", C.stale_access_keys, CQ.STALE_ACCESS_KEYS_SQL),
    ("orphan_access_keys", C.orphan_access_keys, CQ.ORPHAN_ACCESS_KEYS_SQL),
    ("config_snapshot", H.config_snapshot, HQ.CONFIG_SNAPSHOT_SQL),
    ("config_snapshot_mid_february", H.config_snapshot_mid_february, HQ.CONFIG_SNAPSHOT_MID_FEBRUARY_SQL),
    ("config_change_counts", H.config_change_counts, HQ.CONFIG_CHANGE_COUNTS_SQL),
    ("config_diff", H.config_diff, HQ.CONFIG_DIFF_SQL),
    ("denied_then_allowed", H.denied_then_allowed, HQ.DENIED_THEN_ALLOWED_SQL),
    ("call_configuration", H.call_configuration, HQ.CALL_CONFIGURATION_SQL),
    ("removal_backtest", V.removal_backtest, VQ.REMOVAL_BACKTEST_SQL),
    ("report_retention", R.report_retention, RQ.REPORT_RETENTION_SQL),
    ("report_storage_by_class", R.report_storage_by_class, RQ.REPORT_STORAGE_BY_CLASS_SQL),
    ("report_run_integrity", R.report_run_integrity, RQ.REPORT_RUN_INTEGRITY_SQL),
    ("latest_pointer", R.latest_pointer, RQ.LATEST_POINTER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duckdb_connection(root), sql)

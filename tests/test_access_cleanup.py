"""Jobs that find access to withdraw equal their reference SQL."""

import os

import pytest

from grantscope.plans import activity, activity_sql, history, history_sql, policies, posture, posture_sql

from oracle import assert_same, duckdb_connection

CASES = [
    (activity.unused_external_access, activity_sql.UNUSED_EXTERNAL_ACCESS_SQL),
    (activity.stale_service_linked_roles, activity_sql.STALE_SERVICE_LINKED_ROLES_SQL),
    (activity.activity_log_coverage, activity_sql.ACTIVITY_LOG_COVERAGE_SQL),
    (policies.removable_policy_services, activity_sql.REMOVABLE_POLICY_SERVICES_SQL),
    (history.denied_after_change, history_sql.DENIED_AFTER_CHANGE_SQL),
    (posture.security_posture, posture_sql.SECURITY_POSTURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duckdb_connection(root), sql)

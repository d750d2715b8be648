"""Every audit job equals its reference SQL on the sample exports and on the odd-rows copy."""

import os

import pytest

from grantscope.plans import audit as P
from grantscope.plans import audit_sql as Q

from oracle import assert_same, duckdb_connection

CASES = [
    ("scan_roles", P.scan_roles, Q.SCAN_ROLES_SQL),
    ("scan_users", P.scan_users, Q.SCAN_USERS_SQL),
    ("union_principals", P.union_principals, Q.UNION_PRINCIPALS_SQL),
    ("exclude_service_linked", P.exclude_service_linked, Q.EXCLUDE_SERVICE_LINKED_SQL),
    ("filter_name_prefix", P.filter_name_prefix, Q.FILTER_NAME_PREFIX_SQL),
    ("select_entity_types", P.select_entity_types, Q.SELECT_ENTITY_TYPES_SQL),
    ("scan_last_accessed", P.scan_last_accessed, Q.SCAN_LAST_ACCESSED_SQL),
    ("normalize_services", P.normalize_services, Q.NORMALIZE_SERVICES_SQL),
    ("days_since_access", P.days_since_access, Q.DAYS_SINCE_ACCESS_SQL),
    ("audit_errors", P.audit_errors, Q.AUDIT_ERRORS_SQL),
    ("classify_access", P.classify_access, Q.CLASSIFY_ACCESS_SQL),
    ("principal_access", P.principal_access, Q.PRINCIPAL_ACCESS_SQL),
    ("entity_counts", P.entity_counts, Q.ENTITY_COUNTS_SQL),
    ("audited_counts", P.audited_counts, Q.AUDITED_COUNTS_SQL),
    ("entities_with_unused", P.entities_with_unused, Q.ENTITIES_WITH_UNUSED_SQL),
    ("total_unused_permissions", P.total_unused_permissions, Q.TOTAL_UNUSED_PERMISSIONS_SQL),
    ("top_unused_entities", P.top_unused_entities, Q.TOP_UNUSED_ENTITIES_SQL),
    ("recommendation_text", P.recommendation_text, Q.RECOMMENDATION_TEXT_SQL),
    ("unused_grants_by_service", P.unused_grants_by_service, Q.UNUSED_GRANTS_BY_SERVICE_SQL),
    ("org_top_unused_principals", P.org_top_unused_principals, Q.ORG_TOP_UNUSED_PRINCIPALS_SQL),
    ("entity_details", P.entity_details, Q.ENTITY_DETAILS_SQL),
    ("audit_summary", P.audit_summary, Q.AUDIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duckdb_connection(root), sql)

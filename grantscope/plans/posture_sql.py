"""Reference SQL for the security dashboard (DuckDB), counting the rows of the other jobs' reference SQL."""

from grantscope.plans import activity_sql, audit_sql, compliance_sql, policies_sql

SECURITY_POSTURE_SQL = f"""
WITH
summary AS ({audit_sql.AUDIT_SUMMARY_SQL}),
dormant AS ({activity_sql.DORMANT_PRINCIPALS_SQL}),
admins AS ({policies_sql.ADMIN_EQUIVALENT_PRINCIPALS_SQL}),
outside AS ({policies_sql.EXTERNAL_ACCESS_REVIEW_SQL}),
pack AS ({compliance_sql.CONFORMANCE_PACK_SQL}),
stale AS ({compliance_sql.STALE_ACCESS_KEYS_SQL}),
root_use AS ({activity_sql.ROOT_ACTIVITY_SQL})
SELECT a.account_id, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS as_of, a.account_name, a.environment,
       coalesce(s.total_unused_service_permissions, 0)::BIGINT AS unused_permissions,
       coalesce(s.roles_with_unused_permissions + s.users_with_unused_permissions, 0)::BIGINT AS principals_with_unused,
       (SELECT count(*) FROM dormant x WHERE x.account_id = a.account_id)::BIGINT AS dormant_principals,
       (SELECT count(*) FROM admins x WHERE x.account_id = a.account_id)::BIGINT AS admin_principals,
       (SELECT count(*) FROM outside x WHERE x.account_id = a.account_id AND status = 'ACTIVE')::BIGINT AS external_findings,
       (SELECT count(*) FROM pack x WHERE x.account_id = a.account_id AND compliance = 'NON_COMPLIANT')::BIGINT
           AS failed_rules,
       (SELECT count(*) FROM stale x WHERE x.account_id = a.account_id)::BIGINT AS stale_keys,
       coalesce((SELECT sum(event_count) FROM root_use x WHERE x.account_id = a.account_id), 0)::BIGINT AS root_events
FROM accounts a LEFT JOIN summary s ON s.account_id = a.account_id
"""

"""Reference SQL for the report jobs (DuckDB), built on the audit reference steps."""

from grantscope.plans.audit_sql import AUDIT_BASE_SQL

REPORT_METADATA_SQL = r"""
SELECT account_id,
       'iam-audit-' || coalesce(account_name, 'unknown') || '-2024-04-01_00-00-00' AS report_id,
       coalesce(account_name, 'unknown') AS account_name,
       coalesce(environment, 'production') AS environment,
       '2024-04-01T00:00:00+00:00' AS generated_at,
       coalesce(threshold_days, 90)::BIGINT AS threshold_days,
       'local' AS lambda_request_id
FROM accounts
"""

SUMMARY_DIGEST_SQL = AUDIT_BASE_SQL + r""",
tops AS (
    SELECT account_id, string_agg('  - ' || entity_type || ' ''' || entity_name || ''': ' || unused_count
                                  || ' unused, ' || never_accessed_count || ' never accessed', chr(10) ORDER BY rank) AS lines
    FROM top_ranked GROUP BY account_id
)
SELECT t.account_id,
       'Roles audited: ' || total_roles_audited || chr(10) || 'Users audited: ' || total_users_audited || chr(10)
       || 'Roles with unused permissions: ' || roles_with_unused_permissions || chr(10)
       || 'Users with unused permissions: ' || users_with_unused_permissions || chr(10)
       || 'Total unused service permissions: ' || total_unused_service_permissions
       || CASE WHEN p.lines IS NOT NULL THEN chr(10) || chr(10) || 'Top entities with unused permissions:' || chr(10)
               || p.lines ELSE '' END
       || chr(10) || chr(10) || 'Found ' || total_unused_service_permissions || ' unused service permissions across '
       || roles_with_unused_permissions || ' roles and ' || users_with_unused_permissions
       || ' users. Consider reviewing and removing these permissions to follow the principle of least privilege.'
       AS digest
FROM account_totals t LEFT JOIN tops p USING (account_id)
WHERE t.account_id IN (SELECT account_id FROM accounts)
"""

NOTIFICATION_MESSAGES_SQL = AUDIT_BASE_SQL + r"""
SELECT a.account_id, 'IAM Audit Report - ' || coalesce(a.account_name, 'unknown') AS subject,
       'IAM Audit Report - ' || coalesce(a.account_name, 'unknown') || chr(10) || chr(10)
       || 'Account ID: ' || a.account_id || chr(10) || 'Threshold: ' || coalesce(a.threshold_days, 90) || ' days'
       || chr(10) || chr(10) || 'Summary:' || chr(10)
       || '- Roles audited: ' || t.total_roles_audited || chr(10)
       || '- Users audited: ' || t.total_users_audited || chr(10)
       || '- Roles with unused permissions: ' || t.roles_with_unused_permissions || chr(10)
       || '- Users with unused permissions: ' || t.users_with_unused_permissions || chr(10)
       || '- Total unused service permissions: ' || t.total_unused_service_permissions || chr(10) || chr(10)
       || CASE WHEN a.reports_bucket IS NOT NULL THEN 'Full report: s3://' || a.reports_bucket
               || '/iam-audit-reports/' || coalesce(a.account_name, 'unknown')
               || '/2024-04-01_00-00-00/full-report.json' || chr(10) ELSE '' END AS message
FROM accounts a JOIN account_totals t USING (account_id)
WHERE coalesce(a.notifications_enabled, false)
"""

EXPORT_COMPLETENESS_SQL = AUDIT_BASE_SQL + r""",
ids AS (SELECT account_id FROM accounts UNION SELECT account_id FROM role_pages UNION SELECT account_id FROM user_pages),
mr AS (
    SELECT account_id, count(DISTINCT page_no) AS n FROM role_pages p
    WHERE is_truncated AND NOT EXISTS (SELECT 1 FROM role_pages q WHERE q.account_id = p.account_id
                                       AND q.page_no = p.page_no + 1)
    GROUP BY ALL
),
mu AS (
    SELECT account_id, count(DISTINCT page_no) AS n FROM user_pages p
    WHERE is_truncated AND NOT EXISTS (SELECT 1 FROM user_pages q WHERE q.account_id = p.account_id
                                       AND q.page_no = p.page_no + 1)
    GROUP BY ALL
),
cut AS (
    SELECT DISTINCT account_id, entity_arn FROM job_pages p
    WHERE is_truncated AND NOT EXISTS (SELECT 1 FROM job_pages q WHERE q.account_id = p.account_id
                                       AND q.entity_arn = p.entity_arn AND q.page_no = p.page_no + 1)
),
pr AS (
    SELECT a.account_id,
           count(*) FILTER (WHERE (a.account_id, a.entity_arn) IN (SELECT (account_id, entity_arn) FROM cut)) AS tr,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM access_reports r WHERE r.account_id = a.account_id
                                              AND r.entity_arn = a.entity_arn)) AS nr
    FROM audited a GROUP BY ALL
)
SELECT i.account_id, coalesce(mr.n, 0)::BIGINT AS missing_role_pages, coalesce(mu.n, 0)::BIGINT AS missing_user_pages,
       coalesce(pr.tr, 0)::BIGINT AS truncated_reports, coalesce(pr.nr, 0)::BIGINT AS principals_without_report
FROM ids i LEFT JOIN mr USING (account_id) LEFT JOIN mu USING (account_id) LEFT JOIN pr USING (account_id)
"""

WRITE_REPORTS_SQL = r"""
SELECT account_id,
       'iam-audit-reports/' || coalesce(account_name, 'unknown') || '/2024-04-01_00-00-00/full-report.json' AS report_key,
       'iam-audit-reports/' || coalesce(account_name, 'unknown') || '/2024-04-01_00-00-00/summary.json' AS summary_key,
       'iam-audit-reports/' || coalesce(account_name, 'unknown') || '/latest.json' AS latest_key,
       's3://' || reports_bucket || '/iam-audit-reports/' || coalesce(account_name, 'unknown')
           || '/2024-04-01_00-00-00/full-report.json' AS report_location
FROM accounts WHERE reports_bucket IS NOT NULL
"""

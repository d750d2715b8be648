"""Reference SQL for the audit results, written row by row and independently of the Spark plan.

Each constant is a complete DuckDB query over the exported tables registered as views
under their own names, with the standard parameters (as_of 2024-04-01 UTC, threshold 90
days unless the account sets one). The tests compare every audit job with its query.
"""

# The shared steps: listings, chosen jobs, errors, classified services, per-principal counts.
AUDIT_BASE_SQL = r"""
WITH
params AS (SELECT TIMESTAMPTZ '2024-04-01 00:00:00+00' AS as_of),
role_elems AS (
    SELECT account_id, page_no, unnest(Roles) AS e, unnest(range(len(Roles))) AS pos FROM role_pages
),
user_elems AS (
    SELECT account_id, page_no, unnest(Users) AS e, unnest(range(len(Users))) AS pos FROM user_pages
),
role_first AS (
    SELECT * FROM (
        SELECT account_id, page_no, pos, e.Arn AS entity_arn, 'Role' AS entity_type, e.RoleName AS entity_name,
               e.Path AS path, e.CreateDate AS created_at,
               row_number() OVER (PARTITION BY account_id, e.Arn ORDER BY page_no, pos) AS rn
        FROM role_elems) WHERE rn = 1
),
user_first AS (
    SELECT * FROM (
        SELECT account_id, page_no, pos, e.Arn AS entity_arn, 'User' AS entity_type, e.UserName AS entity_name,
               e.Path AS path, e.CreateDate AS created_at,
               row_number() OVER (PARTITION BY account_id, e.Arn ORDER BY page_no, pos) AS rn
        FROM user_elems) WHERE rn = 1
),
roles AS (
    SELECT r.account_id, r.entity_arn, r.entity_type, r.entity_name, r.path,
           (row_number() OVER (PARTITION BY r.account_id ORDER BY r.page_no, r.pos) - 1)::BIGINT AS list_pos,
           a.account_name, r.created_at
    FROM role_first r LEFT JOIN accounts a USING (account_id)
),
users AS (
    SELECT u.account_id, u.entity_arn, u.entity_type, u.entity_name, u.path,
           (row_number() OVER (PARTITION BY u.account_id ORDER BY u.page_no, u.pos) - 1)::BIGINT AS list_pos,
           a.account_name, u.created_at
    FROM user_first u LEFT JOIN accounts a USING (account_id)
),
listed AS (SELECT * FROM roles UNION ALL SELECT * FROM users),
audited AS (
    SELECT * FROM listed
    WHERE NOT (entity_type = 'Role' AND starts_with(coalesce(path, ''), '/aws-service-role/'))
),
report_rows AS (SELECT DISTINCT * FROM access_reports),
latest_date AS (
    SELECT account_id, entity_arn, max(job_creation_date) AS d FROM report_rows GROUP BY ALL
),
latest_job AS (
    SELECT r.account_id, r.entity_arn, r.job_creation_date, max(r.job_id) AS job_id
    FROM report_rows r JOIN latest_date l
      ON r.account_id = l.account_id AND r.entity_arn = l.entity_arn AND r.job_creation_date = l.d
    GROUP BY ALL
),
job_pages AS (
    SELECT r.* FROM report_rows r JOIN latest_job j
      ON r.account_id = j.account_id AND r.entity_arn = j.entity_arn
     AND r.job_creation_date = j.job_creation_date AND r.job_id IS NOT DISTINCT FROM j.job_id
),
first_page AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, entity_arn ORDER BY page_no) AS rn FROM job_pages
    ) WHERE rn = 1
),
with_errors AS (
    SELECT a.*,
        CASE
            WHEN f.client_error IS NOT NULL THEN
                CASE WHEN f.client_error_stage = 'submit' THEN f.client_error
                     ELSE 'Failed to get report: ' || f.client_error END
            WHEN f.job_status = 'FAILED' THEN 'Report generation failed: ' || coalesce(f.error.Message, 'Unknown error')
            WHEN f.job_status = 'COMPLETED' THEN NULL
            ELSE 'Report generation timed out after 30 attempts'
        END AS error
    FROM audited a LEFT JOIN first_page f ON a.account_id = f.account_id AND a.entity_arn = f.entity_arn
),
page_offsets AS (
    SELECT *, coalesce(sum(coalesce(len(services_last_accessed), 0)) OVER (
        PARTITION BY account_id, entity_arn ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM job_pages
),
service_rows AS (
    SELECT account_id, entity_arn, job_id, off, unnest(services_last_accessed) AS s,
           unnest(range(len(services_last_accessed))) AS pos
    FROM page_offsets
),
scanned AS (
    SELECT account_id, entity_arn, job_id, (off + pos)::BIGINT AS service_pos,
           s.ServiceName AS service_name, s.ServiceNamespace AS service_namespace,
           s.LastAuthenticated AS last_authenticated, s.TotalAuthenticatedEntities AS total_authenticated_entities
    FROM service_rows
),
normalized AS (
    SELECT account_id, entity_arn, job_id, service_pos,
           coalesce(service_name, 'Unknown') AS service_name,
           coalesce(service_namespace, 'unknown') AS service_namespace,
           last_authenticated,
           coalesce(total_authenticated_entities, 0)::BIGINT AS total_authenticated_entities
    FROM scanned
),
aged AS (
    SELECT n.*,
        CASE WHEN last_authenticated IS NULL THEN NULL ELSE
            strftime(last_authenticated, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN epoch_us(last_authenticated) % 1000000 <> 0
                    THEN '.' || lpad(CAST(epoch_us(last_authenticated) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
            || '+00:00' END AS last_accessed,
        CAST(floor((epoch_us(p.as_of) - epoch_us(last_authenticated)) / 86400000000.0) AS BIGINT) AS days_since_access
    FROM normalized n, params p
),
classified AS (
    SELECT g.account_id, g.entity_arn, g.service_pos, g.service_name, g.service_namespace,
           g.total_authenticated_entities, g.last_accessed, g.days_since_access,
           coalesce(ac.threshold_days, 90)::BIGINT AS threshold_days,
           CASE WHEN g.last_authenticated IS NULL THEN 'NEVER_ACCESSED'
                WHEN epoch_us(g.last_authenticated) < epoch_us(p.as_of) - coalesce(ac.threshold_days, 90) * 86400000000
                THEN 'UNUSED' ELSE 'USED' END AS status
    FROM aged g
    JOIN with_errors w ON g.account_id = w.account_id AND g.entity_arn = w.entity_arn AND w.error IS NULL
    LEFT JOIN accounts ac ON g.account_id = ac.account_id
    CROSS JOIN params p
),
pairs AS (
    SELECT w.account_id, w.entity_arn, w.entity_type, w.entity_name, w.list_pos, w.error,
           c.service_pos, c.service_namespace, c.status
    FROM with_errors w LEFT JOIN classified c ON w.account_id = c.account_id AND w.entity_arn = c.entity_arn
),
counts AS (
    SELECT account_id, entity_arn, entity_type, entity_name, list_pos,
           count(service_pos)::BIGINT AS total_services_granted,
           count(*) FILTER (WHERE status = 'USED')::BIGINT AS used_count,
           count(*) FILTER (WHERE status = 'UNUSED')::BIGINT AS unused_count,
           count(*) FILTER (WHERE status = 'NEVER_ACCESSED')::BIGINT AS never_accessed_count
    FROM pairs GROUP BY ALL
),
account_ids AS (SELECT account_id FROM accounts UNION SELECT account_id FROM audited),
account_totals AS (
    SELECT k.account_id,
        count(c.entity_arn) FILTER (WHERE c.entity_type = 'Role')::BIGINT AS total_roles_audited,
        count(c.entity_arn) FILTER (WHERE c.entity_type = 'User')::BIGINT AS total_users_audited,
        count(c.entity_arn) FILTER (WHERE c.entity_type = 'Role' AND c.unused_count + c.never_accessed_count > 0)::BIGINT
            AS roles_with_unused_permissions,
        count(c.entity_arn) FILTER (WHERE c.entity_type = 'User' AND c.unused_count + c.never_accessed_count > 0)::BIGINT
            AS users_with_unused_permissions,
        coalesce(sum(c.unused_count + c.never_accessed_count), 0)::BIGINT AS total_unused_service_permissions
    FROM account_ids k LEFT JOIN counts c USING (account_id) GROUP BY k.account_id
),
top_ranked AS (
    SELECT * FROM (
        SELECT account_id, entity_arn, entity_name, entity_type, unused_count, never_accessed_count,
               row_number() OVER (PARTITION BY account_id ORDER BY unused_count + never_accessed_count DESC,
                   CASE WHEN entity_type = 'Role' THEN 0 ELSE 1 END, list_pos, entity_arn)::BIGINT AS rank
        FROM counts
    ) WHERE rank <= 10 AND unused_count + never_accessed_count > 0
)
"""

PRINCIPAL_COLS = "account_id, entity_arn, entity_type, entity_name, path, list_pos, account_name"

SCAN_ROLES_SQL = AUDIT_BASE_SQL + f"SELECT {PRINCIPAL_COLS} FROM roles"
SCAN_USERS_SQL = AUDIT_BASE_SQL + f"SELECT {PRINCIPAL_COLS} FROM users"
UNION_PRINCIPALS_SQL = AUDIT_BASE_SQL + f"SELECT {PRINCIPAL_COLS} FROM listed"
EXCLUDE_SERVICE_LINKED_SQL = AUDIT_BASE_SQL + f"SELECT {PRINCIPAL_COLS} FROM audited"
FILTER_NAME_PREFIX_SQL = AUDIT_BASE_SQL + (
    f"SELECT {PRINCIPAL_COLS} FROM audited WHERE (entity_type = 'Role' AND starts_with(entity_name, 'payments-'))"
    " OR (entity_type = 'User' AND starts_with(entity_name, 'svc-'))"
)
SELECT_ENTITY_TYPES_SQL = EXCLUDE_SERVICE_LINKED_SQL
SCAN_LAST_ACCESSED_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, entity_arn, job_id, service_pos, service_name, service_namespace, last_authenticated,"
    " total_authenticated_entities FROM scanned"
)
NORMALIZE_SERVICES_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, entity_arn, job_id, service_pos, service_name, service_namespace, last_authenticated,"
    " total_authenticated_entities FROM normalized"
)
DAYS_SINCE_ACCESS_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, entity_arn, service_pos, service_namespace, last_accessed, days_since_access FROM aged"
)
AUDIT_ERRORS_SQL = AUDIT_BASE_SQL + "SELECT account_id, entity_arn, entity_type, entity_name, error FROM with_errors"
CLASSIFY_ACCESS_SQL = AUDIT_BASE_SQL + "SELECT * FROM classified"
PRINCIPAL_ACCESS_SQL = AUDIT_BASE_SQL + "SELECT * FROM pairs"
ENTITY_COUNTS_SQL = AUDIT_BASE_SQL + "SELECT * FROM counts"
AUDITED_COUNTS_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, total_roles_audited, total_users_audited FROM account_totals"
)
ENTITIES_WITH_UNUSED_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, roles_with_unused_permissions, users_with_unused_permissions FROM account_totals"
)
TOTAL_UNUSED_PERMISSIONS_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, total_unused_service_permissions FROM account_totals"
)
TOP_UNUSED_ENTITIES_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, rank, entity_arn, entity_name, entity_type, unused_count, never_accessed_count FROM top_ranked"
)
RECOMMENDATION_TEXT_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, 'Found ' || total_unused_service_permissions || ' unused service permissions across '"
    " || roles_with_unused_permissions || ' roles and ' || users_with_unused_permissions || ' users. Consider"
    " reviewing and removing these permissions to follow the principle of least privilege.' AS recommendation"
    " FROM account_totals"
)
UNUSED_GRANTS_BY_SERVICE_SQL = AUDIT_BASE_SQL + (
    "SELECT account_id, service_namespace,"
    " count(*) FILTER (WHERE status = 'USED')::BIGINT AS used,"
    " count(*) FILTER (WHERE status = 'UNUSED')::BIGINT AS unused,"
    " count(*) FILTER (WHERE status = 'NEVER_ACCESSED')::BIGINT AS never_accessed"
    " FROM classified GROUP BY ALL"
)
ORG_TOP_UNUSED_PRINCIPALS_SQL = AUDIT_BASE_SQL + (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY unused_count + never_accessed_count DESC, account_id,"
    " CASE WHEN entity_type = 'Role' THEN 0 ELSE 1 END, list_pos, entity_arn)::BIGINT AS rank,"
    " account_id, entity_arn, entity_type, entity_name, unused_count, never_accessed_count"
    " FROM counts WHERE unused_count + never_accessed_count > 0) WHERE rank <= 100"
)

_SERVICE_STRUCT = (
    "{'service_name': c.service_name, 'service_namespace': c.service_namespace,"
    " 'total_authenticated_entities': c.total_authenticated_entities, 'last_accessed': c.last_accessed,"
    " 'days_since_access': c.days_since_access, 'status': c.status}"
)

ENTITY_DETAILS_SQL = AUDIT_BASE_SQL + f"""
SELECT w.account_id, w.entity_arn, w.entity_name, w.entity_type, w.list_pos,
       '2024-04-01T00:00:00+00:00' AS analysis_timestamp,
       coalesce(ac.threshold_days, 90)::BIGINT AS threshold_days,
       count(c.service_pos)::BIGINT AS total_services_granted,
       coalesce(list({_SERVICE_STRUCT} ORDER BY c.service_pos) FILTER (WHERE c.status = 'UNUSED'), [])
           AS unused_services,
       coalesce(list({_SERVICE_STRUCT} ORDER BY c.service_pos) FILTER (WHERE c.status = 'USED'), [])
           AS used_services,
       coalesce(list({_SERVICE_STRUCT} ORDER BY c.service_pos) FILTER (WHERE c.status = 'NEVER_ACCESSED'), [])
           AS never_accessed_services,
       w.error
FROM with_errors w
LEFT JOIN classified c ON w.account_id = c.account_id AND w.entity_arn = c.entity_arn
LEFT JOIN accounts ac ON w.account_id = ac.account_id
GROUP BY w.account_id, w.entity_arn, w.entity_name, w.entity_type, w.list_pos, ac.threshold_days, w.error
"""

AUDIT_SUMMARY_SQL = AUDIT_BASE_SQL + r"""
SELECT t.account_id, t.total_roles_audited, t.total_users_audited, t.roles_with_unused_permissions,
       t.users_with_unused_permissions, t.total_unused_service_permissions,
       coalesce((SELECT list({'entity_name': r.entity_name, 'entity_type': r.entity_type,
                              'unused_count': r.unused_count, 'never_accessed_count': r.never_accessed_count}
                             ORDER BY r.rank)
                 FROM top_ranked r WHERE r.account_id = t.account_id), []) AS top_entities_with_unused_permissions,
       'Found ' || t.total_unused_service_permissions || ' unused service permissions across '
       || t.roles_with_unused_permissions || ' roles and ' || t.users_with_unused_permissions
       || ' users. Consider reviewing and removing these permissions to follow the principle of least privilege.'
       AS recommendation
FROM account_totals t
"""

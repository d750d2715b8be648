"""Reference SQL for the activity jobs (DuckDB), built on the audit and policy reference steps."""

from grantscope.plans.audit_sql import AUDIT_BASE_SQL
from grantscope.plans.policies_sql import POLICY_BASE_SQL


def _with_prefix(*parts: str) -> str:
    """Join several WITH clauses into one."""
    bodies = [p.strip()[len("WITH"):].strip() for p in parts]
    return "WITH\n" + ",\n".join(bodies) + "\n"


EVENTS_SQL = r"""
WITH
ev_raw AS (
    SELECT event_id, account_id, event_time, delivered_at,
           CASE WHEN user_identity.type = 'AssumedRole' THEN user_identity.session_issuer_arn
                ELSE user_identity.arn END AS principal_arn,
           user_identity.type AS identity_type, user_identity.account_id AS identity_account_id,
           split_part(lower(event_source), '.', 1) AS service_namespace,
           event_name, error_code, aws_region
    FROM api_activity
),
events AS (SELECT DISTINCT * FROM ev_raw)
"""

ACTIVITY_BASE_SQL = _with_prefix(AUDIT_BASE_SQL, POLICY_BASE_SQL, EVENTS_SQL, r"""
WITH
granted AS (
    SELECT DISTINCT account_id, attached_to AS entity_arn, lower(split_part(a, ':', 1)) AS service_namespace
    FROM (SELECT account_id, attached_to, unnest(actions) AS a FROM statements
          WHERE policy_kind = 'identity' AND attached_type IN ('Role', 'User') AND is_default_version
            AND effect = 'Allow')
),
audited_granted AS (
    SELECT g.* FROM granted g JOIN audited a ON g.account_id = a.account_id AND g.entity_arn = a.entity_arn
),
accessed AS (
    SELECT g.account_id, g.entity_arn, g.service_namespace,
           max(e.event_time) AS last_authenticated, count(e.event_id)::BIGINT AS event_count
    FROM audited_granted g LEFT JOIN events e
      ON e.principal_arn = g.entity_arn AND e.event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
     AND (g.service_namespace = '*' OR e.service_namespace = g.service_namespace)
    GROUP BY ALL
),
accessed_status AS (
    SELECT x.*, CASE WHEN last_authenticated IS NULL THEN 'NEVER_ACCESSED'
        WHEN epoch_us(last_authenticated) < epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00')
             - coalesce(ac.threshold_days, 90) * 86400000000 THEN 'UNUSED' ELSE 'USED' END AS status
    FROM accessed x LEFT JOIN accounts ac USING (account_id)
),
activity_counts AS (
    SELECT a.account_id, a.entity_arn, a.entity_type,
           count(s.status) FILTER (WHERE s.status = 'UNUSED') AS unused_count,
           count(s.status) FILTER (WHERE s.status = 'NEVER_ACCESSED') AS never_accessed_count
    FROM audited a LEFT JOIN accessed_status s ON a.account_id = s.account_id AND a.entity_arn = s.entity_arn
    GROUP BY ALL
),
activity_totals AS (
    SELECT k.account_id,
        count(c.entity_arn) FILTER (WHERE c.entity_type = 'Role')::BIGINT AS total_roles_audited,
        count(c.entity_arn) FILTER (WHERE c.entity_type = 'User')::BIGINT AS total_users_audited,
        count(c.entity_arn) FILTER (WHERE c.entity_type = 'Role' AND c.unused_count + c.never_accessed_count > 0)::BIGINT
            AS roles_with_unused_permissions,
        count(c.entity_arn) FILTER (WHERE c.entity_type = 'User' AND c.unused_count + c.never_accessed_count > 0)::BIGINT
            AS users_with_unused_permissions,
        coalesce(sum(c.unused_count + c.never_accessed_count), 0)::BIGINT AS total_unused_service_permissions
    FROM account_ids k LEFT JOIN activity_counts c USING (account_id) GROUP BY k.account_id
)
""")

SCAN_ACTIVITY_SQL = EVENTS_SQL + "SELECT * FROM events"

LAST_ACCESSED_FROM_ACTIVITY_SQL = ACTIVITY_BASE_SQL + "SELECT * FROM accessed"

AUDIT_FROM_ACTIVITY_SQL = ACTIVITY_BASE_SQL + "SELECT * FROM activity_totals"

WEEKLY_AUDIT_BACKFILL_SQL = ACTIVITY_BASE_SQL + r""",
weeks AS (SELECT TIMESTAMPTZ '2024-01-08 00:00:00+00' + INTERVAL (7 * w) DAY AS as_of FROM range(13) t(w)),
wk_accessed AS (
    SELECT w.as_of, g.account_id, g.entity_arn, max(e.event_time) AS last_authenticated
    FROM weeks w CROSS JOIN audited_granted g LEFT JOIN events e
      ON e.principal_arn = g.entity_arn AND e.event_time <= w.as_of
     AND (g.service_namespace = '*' OR e.service_namespace = g.service_namespace)
    GROUP BY w.as_of, g.account_id, g.entity_arn, g.service_namespace
),
wk_status AS (
    SELECT x.*, CASE WHEN last_authenticated IS NULL THEN 'NEVER_ACCESSED'
        WHEN epoch_us(last_authenticated) < epoch_us(x.as_of) - coalesce(ac.threshold_days, 90) * 86400000000
        THEN 'UNUSED' ELSE 'USED' END AS status
    FROM wk_accessed x LEFT JOIN accounts ac USING (account_id)
),
wk_counts AS (
    SELECT w.as_of, a.account_id, a.entity_arn, a.entity_type,
           count(s.status) FILTER (WHERE s.status IN ('UNUSED', 'NEVER_ACCESSED')) AS score
    FROM weeks w CROSS JOIN audited a LEFT JOIN wk_status s
      ON s.as_of = w.as_of AND a.account_id = s.account_id AND a.entity_arn = s.entity_arn
    GROUP BY ALL
)
SELECT k.account_id,
    count(c.entity_arn) FILTER (WHERE c.entity_type = 'Role')::BIGINT AS total_roles_audited,
    count(c.entity_arn) FILTER (WHERE c.entity_type = 'User')::BIGINT AS total_users_audited,
    count(c.entity_arn) FILTER (WHERE c.entity_type = 'Role' AND c.score > 0)::BIGINT AS roles_with_unused_permissions,
    count(c.entity_arn) FILTER (WHERE c.entity_type = 'User' AND c.score > 0)::BIGINT AS users_with_unused_permissions,
    coalesce(sum(c.score), 0)::BIGINT AS total_unused_service_permissions,
    w.as_of
FROM weeks w CROSS JOIN account_ids k LEFT JOIN wk_counts c ON c.account_id = k.account_id AND c.as_of = w.as_of
GROUP BY k.account_id, w.as_of
"""

DORMANT_PRINCIPALS_SQL = ACTIVITY_BASE_SQL + r"""
SELECT a.account_id, a.entity_arn, a.entity_type, a.entity_name, a.created_at,
       (SELECT max(e.event_time) FROM events e WHERE e.principal_arn = a.entity_arn
          AND e.event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS last_event_time
FROM audited a
WHERE a.created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 90 DAY
  AND NOT EXISTS (SELECT 1 FROM events e WHERE e.principal_arn = a.entity_arn
                  AND e.event_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 90 DAY
                  AND e.event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  AND NOT EXISTS (SELECT 1 FROM classified c WHERE c.account_id = a.account_id AND c.entity_arn = a.entity_arn
                  AND c.status = 'USED')
"""

POLICY_RIGHTSIZING_SQL = ACTIVITY_BASE_SQL + r""",
win AS (
    SELECT * FROM events WHERE error_code IS NULL
      AND event_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 90 DAY
      AND event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT g.account_id, g.entity_arn, count(DISTINCT g.service_namespace)::BIGINT AS granted_count,
       coalesce((SELECT list_sort(list_distinct(list(w.service_namespace || ':' || w.event_name)))
                 FROM win w WHERE w.principal_arn = g.entity_arn), []::VARCHAR[]) AS used_actions,
       coalesce(list_sort(list_distinct(list(g.service_namespace) FILTER (
           WHERE g.service_namespace <> '*' AND NOT EXISTS (
               SELECT 1 FROM win w WHERE w.principal_arn = g.entity_arn
                 AND w.service_namespace = g.service_namespace)))), []::VARCHAR[]) AS unused_namespaces
FROM audited_granted g GROUP BY g.account_id, g.entity_arn
"""

ROOT_ACTIVITY_SQL = EVENTS_SQL + r"""
SELECT account_id, count(*)::BIGINT AS event_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time, count(error_code)::BIGINT AS error_events,
       list_sort(list_distinct(list(aws_region))) AS regions
FROM events WHERE identity_type = 'Root' GROUP BY ALL
"""

CROSS_ACCOUNT_ACTIVITY_SQL = EVENTS_SQL + r"""
SELECT account_id, identity_account_id, count(*)::BIGINT AS event_count,
       count(DISTINCT principal_arn)::BIGINT AS principals, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time,
       identity_account_id IN (SELECT account_id FROM accounts) AS in_org
FROM events WHERE identity_account_id IS NOT NULL AND identity_account_id <> account_id GROUP BY ALL
"""

PRINCIPAL_DAILY_ACTIVITY_SQL = EVENTS_SQL + r"""
SELECT principal_arn, CAST(event_time AS DATE) AS day, count(*)::BIGINT AS events,
       count(DISTINCT service_namespace)::BIGINT AS namespaces, count(error_code)::BIGINT AS error_events,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM events WHERE principal_arn IS NOT NULL GROUP BY ALL
"""

LATE_EVENT_REPORT_SQL = EVENTS_SQL + r"""
SELECT CAST(event_time AS DATE) AS day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(event_time) > 3600000000)::BIGINT AS late_events,
       (count(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(event_time) > 3600000000))::DOUBLE / count(*)
           AS late_share,
       CAST(floor(max(epoch_us(delivered_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM events GROUP BY ALL
"""

SERVICE_USAGE_BY_ACCOUNT_SQL = EVENTS_SQL + r"""
SELECT account_id, service_namespace, count(*)::BIGINT AS events,
       count(DISTINCT principal_arn)::BIGINT AS principals,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY account_id) AS share
FROM events GROUP BY account_id, service_namespace
"""

ACCESS_DENIED_HOURLY_SQL = EVENTS_SQL + r"""
SELECT principal_arn, date_trunc('hour', event_time) AS window_start, count(*)::BIGINT AS denied_events,
       count(DISTINCT service_namespace)::BIGINT AS namespaces
FROM events WHERE error_code = 'AccessDenied' AND principal_arn IS NOT NULL GROUP BY ALL
"""

ACTIVITY_SESSIONS_SQL = EVENTS_SQL + r""",
ordered AS (
    SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY principal_arn ORDER BY event_time) IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY principal_arn
                        ORDER BY event_time)) >= 1800000000 THEN 1 ELSE 0 END AS is_start
    FROM events WHERE principal_arn IS NOT NULL
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY principal_arn ORDER BY event_time, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM ordered
)
SELECT principal_arn, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS events, count(DISTINCT service_namespace)::BIGINT AS namespaces
FROM numbered GROUP BY principal_arn, session_no
"""

FIRST_SERVICE_USE_SQL = _with_prefix(POLICY_BASE_SQL, EVENTS_SQL, r"""
WITH
granted AS (
    SELECT DISTINCT attached_to AS entity_arn, lower(split_part(a, ':', 1)) AS service_namespace
    FROM (SELECT attached_to, unnest(actions) AS a FROM statements
          WHERE policy_kind = 'identity' AND attached_type IN ('Role', 'User') AND is_default_version
            AND effect = 'Allow')
),
firsts AS (
    SELECT principal_arn, service_namespace, event_time AS first_event_time, event_id AS first_event_id FROM (
        SELECT *, row_number() OVER (PARTITION BY principal_arn, service_namespace ORDER BY event_time, event_id) AS rn
        FROM events WHERE principal_arn IS NOT NULL
    ) WHERE rn = 1
)
""") + r"""
SELECT f.*, EXISTS (SELECT 1 FROM granted g WHERE g.entity_arn = f.principal_arn
                    AND (g.service_namespace = f.service_namespace OR g.service_namespace = '*')) AS is_granted
FROM firsts f
"""

INCREMENTAL_ACTIVITY_AUDIT_SQL = EVENTS_SQL + r"""
SELECT principal_arn, service_namespace, max(event_time) AS last_event_time, count(*)::BIGINT AS event_count
FROM events WHERE principal_arn IS NOT NULL GROUP BY ALL
"""

ACTIVITY_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM api_activity"

UNUSED_EXTERNAL_ACCESS_SQL = _with_prefix(POLICY_BASE_SQL, EVENTS_SQL) + r"""
SELECT n.account_id, n.external_account, n.external_account IN (SELECT account_id FROM accounts) AS in_org,
       count(*)::BIGINT AS grants, list_sort(list_distinct(list(n.attached_to))) AS granted_by,
       (SELECT max(event_time) FROM events e WHERE e.account_id = n.account_id
        AND e.identity_account_id = n.external_account AND e.event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS last_call_time
FROM named n LEFT JOIN accounts a ON a.account_id = n.account_id
WHERE NOT n.is_public AND n.external_account <> n.account_id
GROUP BY n.account_id, n.external_account, a.threshold_days
HAVING last_call_time IS NULL OR epoch_us(last_call_time)
     < epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - coalesce(a.threshold_days, 90) * 86400000000
"""

STALE_SERVICE_LINKED_ROLES_SQL = _with_prefix(AUDIT_BASE_SQL, EVENTS_SQL, r"""
WITH
linked AS (
    SELECT account_id, entity_arn, entity_name,
           lower(nullif(regexp_extract(path, '([^./]+)[.]amazonaws[.]com', 1), '')) AS linked_service
    FROM roles WHERE starts_with(path, '/aws-service-role/')
),
past AS (SELECT * FROM events WHERE event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
called AS (
    SELECT l.*, (SELECT max(event_time) FROM past p WHERE p.account_id = l.account_id
                 AND p.service_namespace = l.linked_service) AS last_call_time,
           (SELECT max(event_time) FROM past p WHERE p.principal_arn = l.entity_arn) AS last_role_event_time
    FROM linked l
)
""") + r"""
SELECT c.*, linked_service IS NOT NULL AND (last_call_time IS NULL OR epoch_us(last_call_time)
     < epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - coalesce(a.threshold_days, 90) * 86400000000) AS is_candidate
FROM called c LEFT JOIN accounts a USING (account_id)
"""

ACTIVITY_LOG_COVERAGE_SQL = _with_prefix(EVENTS_SQL, r"""
WITH
past AS (SELECT account_id, event_time, event_time::DATE AS day FROM events
         WHERE event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
days AS (SELECT unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY))::DATE AS day FROM past),
missing AS (
    SELECT a.account_id, d.day FROM accounts a JOIN days d ON d.day >= a.joined_at::DATE
    WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.account_id = a.account_id AND p.day = d.day)
),
runs AS (
    SELECT account_id, count(*) AS n FROM (
        SELECT account_id, day - row_number() OVER (PARTITION BY account_id ORDER BY day)::INTEGER AS run FROM missing
    ) GROUP BY account_id, run
),
gaps AS (SELECT account_id, sum(n) AS total, max(n) AS longest FROM runs GROUP BY account_id),
extent AS (SELECT account_id, min(event_time) AS lo, max(event_time) AS hi FROM past GROUP BY account_id)
""") + r"""
SELECT a.account_id, lo AS first_event_time, hi AS last_event_time, coalesce(total, 0)::BIGINT AS missing_days,
       coalesce(longest, 0)::BIGINT AS longest_gap_days,
       coalesce(epoch_us(lo) <= epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00')
                - coalesce(threshold_days, 90) * 86400000000, false) AS covers_threshold
FROM accounts a LEFT JOIN extent USING (account_id) LEFT JOIN gaps USING (account_id)
"""

REMOVABLE_POLICY_SERVICES_SQL = _with_prefix(AUDIT_BASE_SQL, POLICY_BASE_SQL, r"""
WITH
attached AS (
    SELECT DISTINCT account_id, coalesce(policy_arn, attached_to || '#' || policy_name) AS policy_id,
           attached_to, policy_name, version_id
    FROM policy_documents
    WHERE policy_kind = 'identity' AND attached_type IN ('Role', 'User') AND is_default_version
),
policy_actions AS (
    SELECT DISTINCT a.account_id, a.policy_id, unnest(s.actions) AS action
    FROM attached a JOIN statements s
      ON s.account_id = a.account_id AND s.attached_to = a.attached_to AND s.policy_name = a.policy_name
     AND s.version_id IS NOT DISTINCT FROM a.version_id
    WHERE s.policy_kind = 'identity' AND s.attached_type IN ('Role', 'User') AND s.is_default_version
      AND s.effect = 'Allow'
),
policy_services AS (
    SELECT account_id, policy_id, lower(split_part(action, ':', 1)) AS service_namespace, list_sort(list(action)) AS actions
    FROM policy_actions GROUP BY ALL
)
""") + r"""
SELECT p.account_id, p.policy_id, p.service_namespace, p.actions,
       (SELECT count(DISTINCT a.attached_to) FROM attached a
        WHERE a.account_id = p.account_id AND a.policy_id = p.policy_id)::BIGINT AS principals
FROM policy_services p
WHERE p.service_namespace <> '*' AND NOT EXISTS (
    SELECT 1 FROM attached a
    LEFT JOIN with_errors w ON w.account_id = a.account_id AND w.entity_arn = a.attached_to
    LEFT JOIN classified c ON c.account_id = a.account_id AND c.entity_arn = a.attached_to AND c.status = 'USED'
    WHERE a.account_id = p.account_id AND a.policy_id = p.policy_id
      AND (w.entity_arn IS NULL OR w.error IS NOT NULL OR c.service_namespace IN (p.service_namespace, 'unknown'))
)
"""

REMOVAL_BACKTEST_SQL = ACTIVITY_BASE_SQL + r""",
thresholds AS (SELECT unnest([7, 14, 30, 60])::BIGINT AS threshold_days),
past AS (
    SELECT g.account_id, g.entity_arn, g.service_namespace, max(e.event_time) AS last_use
    FROM audited_granted g LEFT JOIN events e
      ON e.principal_arn = g.entity_arn AND e.event_time <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
     AND (g.service_namespace = '*' OR e.service_namespace = g.service_namespace)
    GROUP BY ALL
),
kept AS (
    SELECT p.*, t.threshold_days,
           coalesce(last_use >= TIMESTAMPTZ '2024-03-01 00:00:00+00' - to_days(t.threshold_days::INT), false) AS stays
    FROM past p CROSS JOIN thresholds t
),
later AS (
    SELECT k.account_id, k.threshold_days, e.event_id, e.principal_arn, bool_or(k.stays) AS works
    FROM events e JOIN kept k
      ON e.principal_arn = k.entity_arn AND (k.service_namespace = '*' OR e.service_namespace = k.service_namespace)
    WHERE e.error_code IS NULL AND e.event_time > TIMESTAMPTZ '2024-03-01 00:00:00+00'
      AND e.event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    GROUP BY ALL
)
SELECT account_id, threshold_days, count(*)::BIGINT AS grants, count(*) FILTER (WHERE NOT stays)::BIGINT AS removed_grants,
       coalesce(any_value(l.later_calls), 0)::BIGINT AS later_calls, coalesce(any_value(l.broken_calls), 0)::BIGINT AS broken_calls,
       coalesce(any_value(l.broken_principals), 0)::BIGINT AS broken_principals
FROM kept LEFT JOIN (
    SELECT account_id, threshold_days, count(*) AS later_calls, count(*) FILTER (WHERE NOT works) AS broken_calls,
           count(DISTINCT principal_arn) FILTER (WHERE NOT works) AS broken_principals
    FROM later GROUP BY ALL
) l USING (account_id, threshold_days)
GROUP BY account_id, threshold_days
"""

IDLE_ACCESS_ALERTS_MONTHLY_SQL = ACTIVITY_BASE_SQL + r""",
uses AS (
    SELECT DISTINCT g.account_id, g.entity_arn, g.service_namespace, e.event_time
    FROM audited_granted g JOIN events e
      ON e.principal_arn = g.entity_arn AND (g.service_namespace = '*' OR e.service_namespace = g.service_namespace)
),
spells AS (
    SELECT account_id, entity_arn, service_namespace, event_time AS last_use_time,
           event_time + INTERVAL 30 DAY AS alert_time,
           lead(event_time) OVER (PARTITION BY account_id, entity_arn, service_namespace ORDER BY event_time) AS resumed_time
    FROM uses
)
SELECT * FROM spells
WHERE (resumed_time IS NULL OR resumed_time > alert_time) AND alert_time < (SELECT max(event_time) FROM events)
"""

"""Reference SQL for the configuration-history jobs (DuckDB)."""

from grantscope.plans.activity_sql import EVENTS_SQL

_SNAPSHOT_AT = r"""
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, resource_type, resource_id
                                     ORDER BY capture_time DESC, configuration_state_id DESC) AS rn
        FROM config_history WHERE capture_time <= TIMESTAMPTZ '{t}'
    ) WHERE rn = 1 AND item_status NOT IN ('ResourceDeleted', 'ResourceDeletedNotRecorded')
"""

_SNAPSHOT_COLS = (
    "account_id, resource_type, resource_id, resource_name, arn, aws_region, capture_time, item_status,"
    " configuration, configuration_state_id"
)

CONFIG_SNAPSHOT_SQL = f"SELECT {_SNAPSHOT_COLS} FROM (" + _SNAPSHOT_AT.format(t="2024-04-01 00:00:00+00") + ")"

CONFIG_SNAPSHOT_MID_FEBRUARY_SQL = (
    f"SELECT {_SNAPSHOT_COLS} FROM (" + _SNAPSHOT_AT.format(t="2024-02-15 00:00:00+00") + ")"
)

CONFIG_CHANGE_COUNTS_SQL = r"""
SELECT account_id, resource_type, CAST(capture_time AS DATE) AS day,
       count(DISTINCT configuration_state_id)::BIGINT AS items,
       count(DISTINCT resource_id)::BIGINT AS resources,
       count(DISTINCT configuration_state_id) FILTER (
           WHERE item_status IN ('ResourceDeleted', 'ResourceDeletedNotRecorded'))::BIGINT AS deletions
FROM config_history GROUP BY ALL
"""

CONFIG_DIFF_SQL = (
    "WITH a AS (" + _SNAPSHOT_AT.format(t="2024-01-01 00:00:00+00") + "), b AS ("
    + _SNAPSHOT_AT.format(t="2024-03-01 00:00:00+00") + ")"
    + r"""
SELECT coalesce(a.account_id, b.account_id) AS account_id,
       coalesce(a.resource_type, b.resource_type) AS resource_type,
       coalesce(a.resource_id, b.resource_id) AS resource_id,
       CASE WHEN a.resource_id IS NULL THEN 'ADDED' WHEN b.resource_id IS NULL THEN 'REMOVED' ELSE 'MODIFIED' END
           AS change_type,
       a.configuration_state_id AS state_id_before, b.configuration_state_id AS state_id_after
FROM a FULL OUTER JOIN b
  ON a.account_id = b.account_id AND a.resource_type = b.resource_type AND a.resource_id = b.resource_id
WHERE a.resource_id IS NULL OR b.resource_id IS NULL OR a.configuration IS DISTINCT FROM b.configuration
"""
)

DENIED_AFTER_CHANGE_SQL = EVENTS_SQL + r""",
changes AS (
    SELECT DISTINCT configuration_state_id, account_id, arn AS principal_arn, capture_time, item_status
    FROM config_history WHERE resource_type IN ('AWS::IAM::Role', 'AWS::IAM::User')
),
denials AS (
    SELECT e.*, (SELECT max({t: c.capture_time, id: c.configuration_state_id}) FROM changes c
                 WHERE c.principal_arn = e.principal_arn AND c.capture_time <= e.event_time).id AS change_id
    FROM events e WHERE e.error_code = 'AccessDenied'
)
SELECT c.configuration_state_id, c.account_id, c.principal_arn, c.capture_time, c.item_status,
       count(*)::BIGINT AS denied_events, min(d.event_time) AS first_denied_time,
       coalesce(list_sort(list(DISTINCT d.service_namespace || ':' || d.event_name) FILTER (WHERE EXISTS (
           SELECT 1 FROM events s WHERE s.principal_arn = d.principal_arn AND s.service_namespace = d.service_namespace
             AND s.event_name = d.event_name AND s.error_code IS NULL AND s.event_time < c.capture_time
       ))), []) AS broken_actions
FROM denials d JOIN changes c ON c.configuration_state_id = d.change_id
GROUP BY ALL
"""

CALL_CONFIGURATION_SQL = EVENTS_SQL + r""",
items AS (
    SELECT DISTINCT configuration_state_id, arn, capture_time, item_status
    FROM config_history WHERE resource_type IN ('AWS::IAM::Role', 'AWS::IAM::User')
)
SELECT e.event_id, e.event_time, e.principal_arn,
       arg_max(i.configuration_state_id, (i.capture_time, i.configuration_state_id)) AS configuration_state_id,
       max(i.capture_time) AS capture_time,
       arg_max(i.item_status, (i.capture_time, i.configuration_state_id)) AS item_status
FROM events e LEFT JOIN items i ON i.arn = e.principal_arn AND i.capture_time <= e.event_time
WHERE e.principal_arn IS NOT NULL
GROUP BY ALL
"""

DENIED_THEN_ALLOWED_SQL = EVENTS_SQL + r""",
changes AS (
    SELECT DISTINCT configuration_state_id, arn, capture_time
    FROM config_history WHERE resource_type IN ('AWS::IAM::Role', 'AWS::IAM::User')
),
firsts AS (
    SELECT principal_arn, service_namespace, event_name, min(event_time) AS success_time
    FROM events WHERE error_code IS NULL AND principal_arn IS NOT NULL GROUP BY ALL
),
denials AS (
    SELECT f.*, count(*)::BIGINT AS denied_calls, max(e.event_time) AS last_denied_time
    FROM firsts f JOIN events e USING (principal_arn, service_namespace, event_name)
    WHERE e.error_code = 'AccessDenied' AND e.event_time < f.success_time GROUP BY ALL
)
SELECT d.principal_arn, service_namespace, event_name, denied_calls, last_denied_time,
       count(*)::BIGINT AS changes, success_time
FROM denials d JOIN changes c
  ON c.arn = d.principal_arn AND c.capture_time > d.last_denied_time AND c.capture_time <= d.success_time
GROUP BY ALL
"""

"""Reference SQL for the report-store jobs (DuckDB)."""

_RETENTION = r"""
WITH params AS (SELECT TIMESTAMPTZ '2024-04-01 00:00:00+00' AS as_of),
objs AS (SELECT DISTINCT ON (bucket, object_key, version_id) * FROM report_objects),
nxt AS (
    SELECT o.*, (SELECT min(n.last_modified) FROM objs n
                 WHERE n.bucket = o.bucket AND n.object_key = o.object_key
                   AND (n.last_modified > o.last_modified
                        OR (n.last_modified = o.last_modified AND n.version_id > o.version_id))) AS noncurrent_since
    FROM objs o
),
ret AS (
    SELECT bucket, object_key, version_id, last_modified, noncurrent_since, size_bytes,
           CAST(floor((epoch_us(p.as_of) - epoch_us(last_modified)) / 86400000000.0) AS BIGINT) AS age_days,
           CASE WHEN (noncurrent_since IS NOT NULL
                      AND epoch_us(p.as_of) - epoch_us(noncurrent_since) >= 30 * 86400000000)
                     OR floor((epoch_us(p.as_of) - epoch_us(last_modified)) / 86400000000.0) >= 365 THEN 'EXPIRED'
                WHEN floor((epoch_us(p.as_of) - epoch_us(last_modified)) / 86400000000.0) >= 180 THEN 'GLACIER'
                WHEN floor((epoch_us(p.as_of) - epoch_us(last_modified)) / 86400000000.0) >= 90 THEN 'STANDARD_IA'
                ELSE 'STANDARD' END AS tier
    FROM nxt, params p WHERE NOT is_delete_marker
)
"""

REPORT_RETENTION_SQL = _RETENTION + (
    "SELECT bucket, object_key, version_id, last_modified, noncurrent_since, age_days, tier FROM ret"
)

REPORT_STORAGE_BY_CLASS_SQL = _RETENTION + (
    "SELECT bucket, tier, count(*)::BIGINT AS object_versions, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes"
    " FROM ret GROUP BY ALL"
)

_RUN_RE = (
    "'^iam-audit-reports/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})/"
    "(full-report\\.json|summary\\.json)$'"
)

REPORT_RUN_INTEGRITY_SQL = f"""
WITH f AS (
    SELECT bucket, regexp_extract(object_key, {_RUN_RE}, 1) AS account_name,
           regexp_extract(object_key, {_RUN_RE}, 2) AS s, regexp_extract(object_key, {_RUN_RE}, 3) AS file
    FROM report_objects WHERE NOT is_delete_marker AND regexp_matches(object_key, {_RUN_RE})
)
SELECT bucket, account_name, CAST(strptime(s, '%Y-%m-%d_%H-%M-%S') AS TIMESTAMP) AS run_time,
       bool_or(file = 'full-report.json') AS has_full_report, bool_or(file = 'summary.json') AS has_summary,
       bool_or(file = 'full-report.json') AND bool_or(file = 'summary.json') AS complete,
       count(*)::BIGINT AS versions,
       account_name IN (SELECT account_name FROM accounts WHERE account_name IS NOT NULL) AS known_account
FROM f GROUP BY bucket, account_name, s
"""

LATEST_POINTER_SQL = f"""
WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC) AS rn
        FROM report_objects
    ) WHERE rn = 1 AND NOT is_delete_marker AND regexp_matches(object_key, {_RUN_RE})
),
f AS (
    SELECT bucket, object_key, regexp_extract(object_key, {_RUN_RE}, 1) AS account_name,
           regexp_extract(object_key, {_RUN_RE}, 2) AS s, regexp_extract(object_key, {_RUN_RE}, 3) AS file
    FROM newest
),
runs AS (
    SELECT bucket, account_name, s,
           max(object_key) FILTER (WHERE file = 'full-report.json') AS latest_report,
           max(object_key) FILTER (WHERE file = 'summary.json') AS latest_summary
    FROM f GROUP BY ALL
    HAVING latest_report IS NOT NULL AND latest_summary IS NOT NULL
)
SELECT bucket, account_name, latest_report, latest_summary,
       CAST(strptime(s, '%Y-%m-%d_%H-%M-%S') AS TIMESTAMP) AS generated_at
FROM (SELECT *, row_number() OVER (PARTITION BY bucket, account_name ORDER BY s DESC) AS rn FROM runs)
WHERE rn = 1
"""

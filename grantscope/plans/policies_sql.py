"""Reference SQL for the policy jobs (DuckDB JSON functions)."""

POLICY_BASE_SQL = r"""
WITH
docs AS (SELECT DISTINCT * FROM policy_documents),
typed AS (
    SELECT *,
           CASE WHEN json_valid(document) AND json_type(document) = 'OBJECT'
                THEN json_type(document, '$.Statement') END AS st_type
    FROM docs
),
valid AS (
    SELECT *,
        CASE WHEN st_type = 'OBJECT' THEN [json_extract(document, '$.Statement')]
             WHEN st_type = 'ARRAY' THEN json_extract(document, '$.Statement[*]') END AS stmts
    FROM typed
),
checked AS (
    SELECT *, stmts IS NOT NULL AND len(stmts) > 0
              AND len(list_filter(stmts, lambda x: json_type(x) <> 'OBJECT')) = 0 AS ok
    FROM valid
),
raw_statements AS (
    SELECT account_id, attached_to, attached_type, policy_kind, policy_name, version_id, is_default_version,
           unnest(stmts) AS s, unnest(range(len(stmts))) AS statement_pos
    FROM checked WHERE ok
),
statements AS (
    SELECT account_id, attached_to, attached_type, policy_kind, policy_name, version_id, is_default_version,
           statement_pos::BIGINT AS statement_pos,
           json_extract_string(s, '$.Sid') AS sid,
           json_extract_string(s, '$.Effect') AS effect,
           CASE WHEN json_type(s, '$.Action') = 'ARRAY' THEN json_extract_string(s, '$.Action[*]')
                WHEN json_type(s, '$.Action') IS NULL OR json_type(s, '$.Action') = 'NULL' THEN []::VARCHAR[]
                ELSE [json_extract_string(s, '$.Action')] END AS actions,
           CASE WHEN json_type(s, '$.NotAction') = 'ARRAY' THEN json_extract_string(s, '$.NotAction[*]')
                WHEN json_type(s, '$.NotAction') IS NULL OR json_type(s, '$.NotAction') = 'NULL' THEN []::VARCHAR[]
                ELSE [json_extract_string(s, '$.NotAction')] END AS not_actions,
           CASE WHEN json_type(s, '$.Resource') = 'ARRAY' THEN json_extract_string(s, '$.Resource[*]')
                WHEN json_type(s, '$.Resource') IS NULL OR json_type(s, '$.Resource') = 'NULL' THEN []::VARCHAR[]
                ELSE [json_extract_string(s, '$.Resource')] END AS resources,
           CASE WHEN json_extract_string(s, '$.Principal') = '*' THEN ['*']
                WHEN json_type(s, '$.Principal.AWS') = 'ARRAY' THEN json_extract_string(s, '$.Principal.AWS[*]')
                WHEN json_type(s, '$.Principal.AWS') IS NULL OR json_type(s, '$.Principal.AWS') = 'NULL'
                    THEN []::VARCHAR[]
                ELSE [json_extract_string(s, '$.Principal.AWS')] END AS principal_aws,
           CASE WHEN json_type(s, '$.Principal.Service') = 'ARRAY'
                    THEN json_extract_string(s, '$.Principal.Service[*]')
                WHEN json_type(s, '$.Principal.Service') IS NULL OR json_type(s, '$.Principal.Service') = 'NULL'
                    THEN []::VARCHAR[]
                ELSE [json_extract_string(s, '$.Principal.Service')] END AS principal_service,
           CASE WHEN json_type(s, '$.Principal.Federated') = 'ARRAY'
                    THEN json_extract_string(s, '$.Principal.Federated[*]')
                WHEN json_type(s, '$.Principal.Federated') IS NULL OR json_type(s, '$.Principal.Federated') = 'NULL'
                    THEN []::VARCHAR[]
                ELSE [json_extract_string(s, '$.Principal.Federated')] END AS principal_federated,
           json_type(s, '$.Condition') IS NOT NULL AND json_type(s, '$.Condition') <> 'NULL' AS has_condition
    FROM raw_statements
),
allow_tr AS (
    SELECT * FROM statements
    WHERE policy_kind IN ('trust', 'resource') AND is_default_version AND effect = 'Allow'
),
grants AS (
    SELECT DISTINCT account_id, attached_to, policy_kind, policy_name, statement_pos, unnest(principal_aws) AS principal_aws
    FROM allow_tr
),
named AS (
    SELECT *,
        CASE WHEN principal_aws = '*' THEN NULL
             WHEN regexp_matches(principal_aws, '^[0-9]{12}$') THEN principal_aws
             WHEN regexp_matches(principal_aws, '^arn:aws:(iam|sts)::[0-9]{12}')
                 THEN regexp_extract(principal_aws, '^arn:aws:(iam|sts)::([0-9]{12})', 2)
        END AS external_account,
        principal_aws = '*' AS is_public
    FROM grants
)
"""

POLICY_STATEMENTS_SQL = POLICY_BASE_SQL + "SELECT * FROM statements"

INVALID_POLICY_DOCUMENTS_SQL = POLICY_BASE_SQL + (
    "SELECT account_id, attached_to, policy_kind, policy_name, version_id, document FROM checked WHERE NOT ok"
)

GRANTED_SERVICES_SQL = POLICY_BASE_SQL + r"""
SELECT DISTINCT account_id, attached_to AS entity_arn, lower(split_part(a, ':', 1)) AS service_namespace
FROM (SELECT account_id, attached_to, unnest(actions) AS a FROM statements
      WHERE policy_kind = 'identity' AND attached_type IN ('Role', 'User') AND is_default_version AND effect = 'Allow')
"""

EXTERNAL_ACCESS_FINDINGS_SQL = POLICY_BASE_SQL + r"""
SELECT account_id, attached_to, policy_kind, policy_name, statement_pos, principal_aws, external_account, is_public
FROM named WHERE is_public OR (external_account IS NOT NULL AND external_account <> account_id)
"""

ARCHIVE_FINDINGS_SQL = POLICY_BASE_SQL + r"""
SELECT account_id, attached_to, policy_kind, policy_name, statement_pos, principal_aws, external_account, is_public,
       CASE WHEN NOT is_public AND contains(principal_aws, account_id) THEN 'ARCHIVED' ELSE 'ACTIVE' END AS status
FROM named
"""

PUBLIC_RESOURCE_POLICIES_SQL = POLICY_BASE_SQL + r"""
SELECT account_id, attached_to, count(*)::BIGINT AS public_statements,
       list_sort(list_distinct(flatten(list(actions)))) AS actions
FROM statements
WHERE policy_kind = 'resource' AND is_default_version AND effect = 'Allow' AND NOT has_condition
  AND list_contains(principal_aws, '*')
GROUP BY ALL
"""

ADMIN_EQUIVALENT_PRINCIPALS_SQL = POLICY_BASE_SQL + r"""
SELECT account_id, attached_to AS entity_arn, attached_type, list_sort(list_distinct(list(policy_name))) AS policy_names
FROM statements
WHERE policy_kind = 'identity' AND attached_type IN ('Role', 'User') AND is_default_version AND effect = 'Allow'
  AND NOT has_condition AND (list_contains(actions, '*') OR list_contains(actions, '*:*'))
  AND list_contains(resources, '*')
GROUP BY ALL
"""

TRUST_REACHABILITY_SQL = POLICY_BASE_SQL + r""",
edges AS (
    SELECT DISTINCT p AS source_arn, attached_to AS target_arn
    FROM (SELECT attached_to, unnest(principal_aws) AS p FROM statements
          WHERE policy_kind = 'trust' AND is_default_version AND effect = 'Allow')
    WHERE regexp_matches(p, '^arn:aws:iam::[0-9]{12}:(role|user)/.+')
),
n AS (SELECT count(*) AS c FROM edges)
SELECT source_arn, target_arn, min(hops)::BIGINT AS hops FROM (
    WITH RECURSIVE r(source_arn, target_arn, hops) AS (
        SELECT source_arn, target_arn, 1 FROM edges
        UNION
        SELECT r.source_arn, e.target_arn, r.hops + 1 FROM r JOIN edges e ON r.target_arn = e.source_arn
        WHERE r.hops < (SELECT c FROM n)
    ) SELECT * FROM r
) GROUP BY ALL
"""

EXTERNAL_ACCESS_REVIEW_SQL = POLICY_BASE_SQL + r"""
SELECT account_id, attached_to, policy_kind, policy_name, statement_pos, principal_aws, external_account, is_public,
       CASE WHEN NOT is_public AND contains(principal_aws, account_id) THEN 'ARCHIVED' ELSE 'ACTIVE' END AS status,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS reviewed_at
FROM named WHERE is_public OR (external_account IS NOT NULL AND external_account <> account_id)
"""

"""Reference SQL for the compliance rules (DuckDB, standard parameters)."""

SETTINGS_BASE_SQL = r"""
WITH
params AS (SELECT TIMESTAMPTZ '2024-04-01 00:00:00+00' AS as_of),
snap AS (SELECT DISTINCT * FROM account_settings),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY captured_at DESC) AS rn FROM snap
    ) WHERE rn = 1
),
ids AS (SELECT account_id FROM accounts UNION SELECT account_id FROM account_settings),
settings AS (SELECT i.account_id, l.* EXCLUDE (account_id, rn) FROM ids i LEFT JOIN latest l USING (account_id)),
user_elems AS (
    SELECT account_id, unnest(Users) AS e FROM user_pages
),
users AS (SELECT DISTINCT account_id, e.Arn AS entity_arn FROM user_elems),
keys AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY access_key_id ORDER BY account_id) AS rn FROM access_keys
    ) WHERE rn = 1
),
rules AS (
    SELECT account_id, 'iam-password-policy' AS rule_name, account_id AS resource_id,
           CASE WHEN password_policy IS NOT NULL THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance
    FROM settings
    UNION ALL
    SELECT account_id, 'root-account-mfa-enabled', account_id,
           CASE WHEN account_mfa_enabled = 1 THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END
    FROM settings
    UNION ALL
    SELECT account_id, 'iam-root-access-key-check', account_id,
           CASE WHEN account_access_keys_present = 0 THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END
    FROM settings
    UNION ALL
    SELECT u.account_id, 'iam-user-no-policies-check', u.entity_arn,
           CASE WHEN EXISTS (SELECT 1 FROM policy_documents p WHERE p.policy_kind = 'identity'
                             AND p.attached_to = u.entity_arn) THEN 'NON_COMPLIANT' ELSE 'COMPLIANT' END
    FROM users u
    UNION ALL
    SELECT k.account_id, 'access-keys-rotated', k.access_key_id,
           CASE WHEN epoch_us(k.create_date) >= epoch_us(p.as_of) - 90 * 86400000000 THEN 'COMPLIANT'
                ELSE 'NON_COMPLIANT' END
    FROM keys k, params p WHERE k.status = 'Active'
)
"""

RULE_PASSWORD_POLICY_SQL = SETTINGS_BASE_SQL + "SELECT * FROM rules WHERE rule_name = 'iam-password-policy'"
RULE_ROOT_MFA_SQL = SETTINGS_BASE_SQL + "SELECT * FROM rules WHERE rule_name = 'root-account-mfa-enabled'"
RULE_ROOT_ACCESS_KEY_SQL = SETTINGS_BASE_SQL + "SELECT * FROM rules WHERE rule_name = 'iam-root-access-key-check'"
RULE_USER_NO_POLICIES_SQL = SETTINGS_BASE_SQL + "SELECT * FROM rules WHERE rule_name = 'iam-user-no-policies-check'"
RULE_ACCESS_KEYS_ROTATED_SQL = SETTINGS_BASE_SQL + "SELECT * FROM rules WHERE rule_name = 'access-keys-rotated'"
CONFORMANCE_PACK_SQL = SETTINGS_BASE_SQL + """
SELECT account_id, rule_name, count(*)::BIGINT AS resources_evaluated,
       count(*) FILTER (WHERE compliance = 'NON_COMPLIANT')::BIGINT AS non_compliant_resources,
       CASE WHEN count(*) FILTER (WHERE compliance = 'NON_COMPLIANT') = 0 THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END
           AS compliance
FROM rules GROUP BY ALL
"""

COMPLIANCE_TREND_SQL = r"""
WITH snap AS (SELECT DISTINCT * FROM account_settings),
ev AS (
    SELECT account_id, captured_at,
           CASE WHEN password_policy IS NOT NULL THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS password_policy,
           CASE WHEN account_mfa_enabled = 1 THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS root_mfa,
           CASE WHEN account_access_keys_present = 0 THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS root_access_key
    FROM (SELECT DISTINCT ON (account_id, captured_at) * FROM snap)
)
SELECT *, coalesce(
    lag(password_policy) OVER w <> password_policy OR lag(root_mfa) OVER w <> root_mfa
    OR lag(root_access_key) OVER w <> root_access_key, false) AS changed
FROM ev WINDOW w AS (PARTITION BY account_id ORDER BY captured_at)
"""

STALE_ACCESS_KEYS_SQL = r"""
WITH params AS (SELECT TIMESTAMPTZ '2024-04-01 00:00:00+00' AS as_of),
keys AS (SELECT DISTINCT ON (access_key_id) * FROM access_keys)
SELECT access_key_id, account_id, user_arn, create_date, last_used_date,
       coalesce(last_used_date, create_date) AS idle_since,
       CAST(floor((epoch_us(p.as_of) - epoch_us(coalesce(last_used_date, create_date))) / 86400000000.0) AS BIGINT)
           AS days_idle
FROM keys, params p
WHERE status = 'Active' AND (
    (last_used_date IS NULL AND epoch_us(create_date) < epoch_us(p.as_of) - 90 * 86400000000)
    OR epoch_us(last_used_date) < epoch_us(p.as_of) - 90 * 86400000000)
"""

ORPHAN_ACCESS_KEYS_SQL = r"""
WITH keys AS (SELECT DISTINCT ON (access_key_id) * FROM access_keys),
users AS (SELECT DISTINCT unnest(Users).Arn AS arn FROM user_pages)
SELECT access_key_id, account_id, user_name, user_arn, status, create_date
FROM keys WHERE user_arn NOT IN (SELECT arn FROM users WHERE arn IS NOT NULL)
"""

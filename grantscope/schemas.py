"""Explicit schemas of the exported tables.

Exports are read with these schemas rather than inferred ones, so a column that is
missing or mistyped in one file fails loudly instead of silently changing the plan.
All times are UTC instants (``TimestampType``); account ids stay strings so that
leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B, T = StringType(), LongType(), BooleanType(), TimestampType()

ACCOUNTS = _struct(
    ("account_id", S), ("account_name", S), ("environment", S), ("org_unit_id", S),
    ("status", S), ("joined_at", T), ("threshold_days", L), ("reports_bucket", S),
    ("notifications_enabled", B),
)

ROLE = _struct(
    ("Path", S), ("RoleName", S), ("RoleId", S), ("Arn", S), ("CreateDate", T),
    ("Description", S), ("MaxSessionDuration", L),
)

USER = _struct(
    ("Path", S), ("UserName", S), ("UserId", S), ("Arn", S), ("CreateDate", T),
    ("PasswordLastUsed", T),
)

ROLE_PAGES = _struct(
    ("account_id", S), ("page_no", L), ("fetched_at", T), ("is_truncated", B),
    ("marker", S), ("Roles", ArrayType(ROLE, True)),
)

USER_PAGES = _struct(
    ("account_id", S), ("page_no", L), ("fetched_at", T), ("is_truncated", B),
    ("marker", S), ("Users", ArrayType(USER, True)),
)

SERVICE_LAST_ACCESSED = _struct(
    ("ServiceName", S), ("ServiceNamespace", S), ("LastAuthenticated", T),
    ("LastAuthenticatedEntity", S), ("LastAuthenticatedRegion", S),
    ("TotalAuthenticatedEntities", L),
)

ACCESS_REPORTS = _struct(
    ("job_id", S), ("account_id", S), ("entity_arn", S), ("job_type", S),
    ("job_status", S), ("job_creation_date", T), ("job_completion_date", T),
    ("page_no", L), ("is_truncated", B),
    ("error", _struct(("Message", S), ("Code", S))),
    ("services_last_accessed", ArrayType(SERVICE_LAST_ACCESSED, True)),
    ("client_error", S), ("client_error_stage", S), ("exported_at", T),
)

POLICY_DOCUMENTS = _struct(
    ("account_id", S), ("attached_to", S), ("attached_type", S), ("policy_kind", S),
    ("policy_name", S), ("policy_arn", S), ("attachment", S), ("version_id", S),
    ("is_default_version", B), ("captured_at", T), ("document", S),
)

ACCESS_KEYS = _struct(
    ("access_key_id", S), ("account_id", S), ("user_name", S), ("user_arn", S),
    ("status", S), ("create_date", T), ("last_used_date", T),
    ("last_used_service", S), ("last_used_region", S),
)

PASSWORD_POLICY = _struct(
    ("MinimumPasswordLength", L), ("RequireSymbols", B), ("RequireNumbers", B),
    ("RequireUppercaseCharacters", B), ("RequireLowercaseCharacters", B),
    ("AllowUsersToChangePassword", B), ("ExpirePasswords", B), ("MaxPasswordAge", L),
    ("PasswordReusePrevention", L),
)

ACCOUNT_SETTINGS = _struct(
    ("account_id", S), ("captured_at", T), ("account_mfa_enabled", L),
    ("account_access_keys_present", L), ("password_policy", PASSWORD_POLICY),
)

USER_IDENTITY = _struct(
    ("type", S), ("principal_id", S), ("arn", S), ("account_id", S),
    ("session_issuer_arn", S), ("invoked_by", S),
)

API_ACTIVITY = _struct(
    ("event_id", S), ("event_time", T), ("delivered_at", T), ("account_id", S),
    ("aws_region", S), ("event_source", S), ("event_name", S),
    ("user_identity", USER_IDENTITY), ("source_ip", S), ("user_agent", S),
    ("error_code", S), ("read_only", B), ("request_parameters", S),
)

CONFIG_HISTORY = _struct(
    ("configuration_state_id", L), ("account_id", S), ("aws_region", S),
    ("resource_type", S), ("resource_id", S), ("resource_name", S), ("arn", S),
    ("capture_time", T), ("item_status", S), ("configuration", S),
)

REPORT_OBJECTS = _struct(
    ("bucket", S), ("object_key", S), ("version_id", S), ("is_latest", B),
    ("is_delete_marker", B), ("last_modified", T), ("size_bytes", L), ("e_tag", S),
)

TABLES: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "role_pages": ROLE_PAGES,
    "user_pages": USER_PAGES,
    "access_reports": ACCESS_REPORTS,
    "policy_documents": POLICY_DOCUMENTS,
    "access_keys": ACCESS_KEYS,
    "account_settings": ACCOUNT_SETTINGS,
    "api_activity": API_ACTIVITY,
    "config_history": CONFIG_HISTORY,
    "report_objects": REPORT_OBJECTS,
}

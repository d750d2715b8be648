"""Run parameters and the fixed texts the audit reports use."""

from __future__ import annotations

from datetime import datetime, timezone

# Exports are taken shortly before this instant; it is the natural audit time.
DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Days without use after which a granted service counts as unused.
DEFAULT_THRESHOLD_DAYS = 90

# How many principals the per-account and the organisation-wide rankings keep.
DEFAULT_TOP_K = 10
DEFAULT_ORG_TOP_K = 100

# Roles under this path are created and managed by cloud services, never audited.
SERVICE_LINKED_PATH_PREFIX = "/aws-service-role/"

# Service access labels.
USED = "USED"
UNUSED = "UNUSED"
NEVER_ACCESSED = "NEVER_ACCESSED"

# Defaults applied to missing service fields of a last-accessed report.
UNKNOWN_SERVICE_NAME = "Unknown"
UNKNOWN_SERVICE_NAMESPACE = "unknown"

# Error texts given to principals whose report job did not complete.
REPORT_FAILED_PREFIX = "Report generation failed: "
REPORT_FAILED_DEFAULT = "Unknown error"
POLL_FAILED_PREFIX = "Failed to get report: "
REPORT_TIMED_OUT = "Report generation timed out after 30 attempts"

# Report naming.
REPORT_ID_PREFIX = "iam-audit-"
REPORT_FOLDER = "iam-audit-reports"
FULL_REPORT_FILE = "full-report.json"
SUMMARY_FILE = "summary.json"
LATEST_FILE = "latest.json"
DEFAULT_ACCOUNT_NAME = "unknown"
DEFAULT_ENVIRONMENT = "production"
DEFAULT_REQUEST_ID = "local"
RUN_TIME_PATTERN = "yyyy-MM-dd_HH-mm-ss"

# The summary's recommendation sentence; placeholders are the total and the two counts.
RECOMMENDATION_TEMPLATE = (
    "Found %d unused service permissions across %d roles and %d users. "
    "Consider reviewing and removing these permissions to follow the principle of least privilege."
)

# Compliance rule names and outcomes.
COMPLIANT = "COMPLIANT"
NON_COMPLIANT = "NON_COMPLIANT"
RULE_PASSWORD_POLICY = "iam-password-policy"
RULE_USER_NO_POLICIES = "iam-user-no-policies-check"
RULE_ACCESS_KEYS_ROTATED = "access-keys-rotated"
RULE_ROOT_MFA = "root-account-mfa-enabled"
RULE_ROOT_ACCESS_KEY = "iam-root-access-key-check"
DEFAULT_MAX_KEY_AGE_DAYS = 90

# Configuration items that mark a resource as gone.
DELETED_ITEM_STATUSES = ("ResourceDeleted", "ResourceDeletedNotRecorded")

# Report bucket lifecycle: days from creation to each tier, and days a superseded version is kept.
STANDARD_IA_AFTER_DAYS = 90
GLACIER_AFTER_DAYS = 180
EXPIRE_AFTER_DAYS = 365
NONCURRENT_EXPIRE_DAYS = 30

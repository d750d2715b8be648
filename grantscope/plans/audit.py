"""The unused-access audit over exported tables, one function per result.

Each function takes a session and the folder holding the exports and returns a lazy
DataFrame; nothing is collected. The chain is: listings -> audited principals ->
report jobs and errors -> classified services -> per-principal counts -> per-account
summary. Parameters default to the standard run (as_of 2024-04-01 UTC, 90-day threshold
unless the account sets its own).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import config
from grantscope.operators import audit as A
from grantscope.operators import exports
from grantscope.sources import listings, reports
from grantscope.sources.tables import Tables

PRINCIPAL_COLUMNS = listings.PRINCIPAL_COLUMNS


class AuditRun:
    """The shared steps of one audit run over the exports under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime = config.DEFAULT_AS_OF,
        role_filter: str | None = None,
        user_filter: str | None = None,
        audit_roles: bool = True,
        audit_users: bool = True,
        default_threshold_days: int = config.DEFAULT_THRESHOLD_DAYS,
        threshold_days: int | None = None,
    ):
        self.t = Tables(spark, root)
        self.threshold_days = threshold_days
        self.default_threshold_days = default_threshold_days
        self.as_of = as_of
        self.role_filter = role_filter
        self.user_filter = user_filter
        self.audit_roles = audit_roles
        self.audit_users = audit_users

    def accounts(self) -> DataFrame:
        """The account table with the threshold that this run uses for each account."""
        used = F.coalesce(F.lit(self.threshold_days), "threshold_days", F.lit(self.default_threshold_days))
        return self.t.accounts.withColumn("threshold_days", used.cast("bigint"))

    def listed(self) -> DataFrame:
        return listings.scan_principals(self.t.role_pages, self.t.user_pages, self.t.accounts)

    def roles(self) -> DataFrame:
        return listings.scan_roles(self.t.role_pages, self.t.accounts)

    def users(self) -> DataFrame:
        return listings.scan_users(self.t.user_pages, self.t.accounts)

    def audited(self) -> DataFrame:
        """Listed principals minus service-linked roles, after the run's name and type options."""
        kept = A.exclude_service_linked(self.listed())
        kept = A.filter_name_prefix(kept, self.role_filter, self.user_filter)
        return A.select_entity_types(kept, self.audit_roles, self.audit_users)

    def with_errors(self) -> DataFrame:
        """Audited principals with their job's error text and their account's threshold."""
        errors = A.audit_errors(self.audited(), reports.chosen_jobs(self.t.access_reports))
        return A.with_thresholds(errors, self.accounts(), self.threshold_days or self.default_threshold_days)

    def services(self) -> DataFrame:
        return A.normalize_services(reports.scan_last_accessed(self.t.access_reports))

    def pairs(self) -> DataFrame:
        return A.pair_services(self.with_errors(), self.services(), self.as_of)

    def classified(self) -> DataFrame:
        return self.pairs().filter(F.col("service_pos").isNotNull())

    def counts(self) -> DataFrame:
        return A.entity_counts(self.pairs())

    def account_keys(self, counts: DataFrame | None = None) -> DataFrame:
        """Accounts of the account table and of the audited principals."""
        source = counts if counts is not None else self.audited()
        return A.account_keys(self.t.accounts, source)

    def summary(self, k: int = config.DEFAULT_TOP_K) -> DataFrame:
        counts = self.counts()
        return A.audit_summary(self.account_keys(counts), counts, k)

    def details(self) -> DataFrame:
        return A.entity_details(self.pairs(), self.as_of)


def scan_roles(spark: SparkSession, root: str) -> DataFrame:
    """Every listed role once, with listing position and account name."""
    return AuditRun(spark, root).roles().select(*PRINCIPAL_COLUMNS)


def scan_users(spark: SparkSession, root: str) -> DataFrame:
    """Every listed user once, with listing position and account name."""
    return AuditRun(spark, root).users().select(*PRINCIPAL_COLUMNS)


def union_principals(spark: SparkSession, root: str) -> DataFrame:
    """All listed principals: roles, then users."""
    return AuditRun(spark, root).listed().select(*PRINCIPAL_COLUMNS)


def exclude_service_linked(spark: SparkSession, root: str) -> DataFrame:
    """The audited principals: listed principals without service-linked roles."""
    return A.exclude_service_linked(AuditRun(spark, root).listed()).select(*PRINCIPAL_COLUMNS)


def filter_name_prefix(spark: SparkSession, root: str, role_filter: str | None = "payments-",
                       user_filter: str | None = "svc-") -> DataFrame:
    """Audited principals whose names start with the role or user prefix."""
    run = AuditRun(spark, root, role_filter=role_filter, user_filter=user_filter)
    return run.audited().select(*PRINCIPAL_COLUMNS)


def select_entity_types(spark: SparkSession, root: str, audit_roles: bool = True,
                        audit_users: bool = True) -> DataFrame:
    """Audited roles and/or users, as the run options choose."""
    run = AuditRun(spark, root, audit_roles=audit_roles, audit_users=audit_users)
    return run.audited().select(*PRINCIPAL_COLUMNS)


SERVICE_COLUMNS = [
    "account_id", "entity_arn", "job_id", "service_pos", "service_name", "service_namespace",
    "last_authenticated", "total_authenticated_entities",
]


def scan_last_accessed(spark: SparkSession, root: str) -> DataFrame:
    """One row per service entry of each principal's chosen report job."""
    return reports.scan_last_accessed(Tables(spark, root).access_reports).select(*SERVICE_COLUMNS)


def normalize_services(spark: SparkSession, root: str) -> DataFrame:
    """Service entries with defaults for missing name, namespace and entity count."""
    return AuditRun(spark, root).services().select(*SERVICE_COLUMNS)


def days_since_access(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Floored days since each service's last use, and that time as ISO text."""
    rows = A.days_since_access(AuditRun(spark, root).services(), as_of)
    return rows.select(
        "account_id", "entity_arn", "service_pos", "service_namespace", "last_accessed", "days_since_access"
    )


def audit_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each audited principal with the error text of its report job, null when completed."""
    return AuditRun(spark, root).with_errors().select(
        "account_id", "entity_arn", "entity_type", "entity_name", "error"
    )


def classify_access(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """USED / UNUSED / NEVER_ACCESSED for each service of each audited principal without error."""
    return AuditRun(spark, root, as_of=as_of).classified().select(*A.CLASSIFY_COLUMNS)


def principal_access(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Audited principals paired with their classified services, keeping those without any."""
    return AuditRun(spark, root, as_of=as_of).pairs().select(
        "account_id", "entity_arn", "entity_type", "entity_name", "list_pos", "error",
        "service_pos", "service_namespace", "status",
    )


def entity_counts(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per audited principal: services granted, used, unused and never accessed."""
    return AuditRun(spark, root, as_of=as_of).counts().select(
        "account_id", "entity_arn", "entity_type", "entity_name", "list_pos",
        "total_services_granted", "used_count", "unused_count", "never_accessed_count",
    )


def entity_details(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per audited principal, the entity result with its three service lists."""
    return AuditRun(spark, root, as_of=as_of).details()


def audited_counts(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per account, roles and users audited."""
    run = AuditRun(spark, root, as_of=as_of)
    counts = run.counts()
    return A.audited_counts(run.account_keys(counts), counts)


def entities_with_unused(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per account, roles and users with at least one unused or never-accessed service."""
    run = AuditRun(spark, root, as_of=as_of)
    counts = run.counts()
    return A.entities_with_unused(run.account_keys(counts), counts)


def total_unused_permissions(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per account, unused plus never-accessed principal-service pairs."""
    run = AuditRun(spark, root, as_of=as_of)
    counts = run.counts()
    return A.total_unused_permissions(run.account_keys(counts), counts)


def top_unused_entities(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                        k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """Per account, the k principals with the most unused plus never-accessed services."""
    return A.top_unused_entities(AuditRun(spark, root, as_of=as_of).counts(), k)


def recommendation_text(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per account, the recommendation sentence with the unused totals."""
    run = AuditRun(spark, root, as_of=as_of)
    counts = run.counts()
    return A.recommendation_text(A.account_counts(run.account_keys(counts), counts))


def audit_summary(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                  k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """Per account, the summary record: five counts, top list, recommendation."""
    return AuditRun(spark, root, as_of=as_of).summary(k)


def unused_grants_by_service(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per account and service namespace, principals that use, leave unused or never touch it."""
    return A.unused_grants_by_service(AuditRun(spark, root, as_of=as_of).classified())


def org_top_unused_principals(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                              k: int = config.DEFAULT_ORG_TOP_K) -> DataFrame:
    """The k principals with the most unused access across the organisation."""
    return A.org_top_unused_principals(AuditRun(spark, root, as_of=as_of).counts(), k)


def export_completeness(spark: SparkSession, root: str, on_missing: str = "flag") -> DataFrame:
    """Validate the exports before auditing; with on_missing='fail' a missing listing page stops the run."""
    run = AuditRun(spark, root)
    t = run.t
    result = exports.export_completeness(
        t.accounts, t.role_pages, t.user_pages, run.audited(),
        reports.chosen_job_pages(t.access_reports), t.access_reports,
    )
    if on_missing == "fail":
        exports.check_listing_complete(result)
    elif on_missing != "flag":
        raise ValueError("on_missing must be 'flag' or 'fail'")
    return result

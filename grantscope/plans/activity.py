"""Jobs over the API activity log, including the audit driven by policies and activity."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.columns import ts_lit
from grantscope.operators import activity as V
from grantscope.operators import audit as A
from grantscope.operators import models as M
from grantscope.operators import policies as X
from grantscope.plans.audit import AuditRun
from grantscope.session import scratch_path
from grantscope.sources import activity as S
from grantscope.sources.tables import Tables

BACKFILL_FIRST_CUTOFF = datetime(2024, 1, 8, tzinfo=timezone.utc)
BACKFILL_WEEKS = 13


def events(spark: SparkSession, root: str, until: datetime | None = None, distinct: bool = True,
           columns: list[str] | None = None) -> DataFrame:
    """Normalised events, optionally only those at or before ``until``.

    The time filter is applied to the raw rows, before de-duplication (copies share their
    time), so it reaches the Parquet scan as a pushed filter. Jobs whose aggregates ignore
    repeats (max, min, distinct sets) pass ``distinct=False``: repeated deliveries are exact
    copies, so they change nothing there, and the full shuffle on the event id is saved.
    """
    raw = Tables(spark, root).api_activity
    if until is not None:
        raw = raw.filter(F.col("event_time") <= ts_lit(until))
    return S.scan_activity(raw, columns) if distinct else S.normalize_events(raw)


def scan_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct API event once, with the acting principal and service namespace."""
    return events(spark, root).select(*S.EVENT_COLUMNS)


def audited_grants(spark: SparkSession, root: str) -> DataFrame:
    """Granted service namespaces of audited principals, from their identity policies."""
    t = Tables(spark, root)
    grants = X.granted_services(X.policy_statements(X.parse_documents(t.policy_documents)))
    return V.audited_grants(grants, AuditRun(spark, root).audited())


USE_COLUMNS = ["principal_arn", "service_namespace", "event_time"]


def _accessed(spark: SparkSession, root: str, as_of: datetime, distinct: bool = True) -> DataFrame:
    until = events(spark, root, until=as_of, distinct=distinct, columns=USE_COLUMNS)
    return V.last_accessed_from_activity(audited_grants(spark, root), V.last_use_by_service(until))


def last_accessed_from_activity(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per audited principal's granted namespace: the last use in the log up to as_of, and the use count."""
    return _accessed(spark, root, as_of)


def audit_from_activity(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                        grants_path: str | None = None) -> DataFrame:
    """The unused-access audit from policies and the activity log, without exported reports.

    The classified grants are written as a Parquet table at ``grants_path`` (default: a new
    folder under the checkpoint root), and the per-account counts are computed from it.
    """
    t = Tables(spark, root)
    run = AuditRun(spark, root, as_of=as_of)
    # Only the time of the last use counts here, so repeated deliveries may stay.
    accessed = _accessed(spark, root, as_of, distinct=False).drop("event_count")
    classified = V.classify_grants(accessed, t.accounts, as_of)
    path = grants_path or scratch_path(spark, "activity-audit-grants")
    classified.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    counts = V.principal_counts_from_grants(run.audited(), written)
    return A.account_counts(run.account_keys(), counts)


def weekly_audit_backfill(spark: SparkSession, root: str, first: datetime = BACKFILL_FIRST_CUTOFF,
                          weeks: int = BACKFILL_WEEKS) -> DataFrame:
    """The activity-driven audit at each weekly cut-off from first, in one pass over the log."""
    t = Tables(spark, root)
    run = AuditRun(spark, root)
    last = first + timedelta(weeks=weeks - 1)
    recent = events(spark, root, until=last, distinct=False)
    weekly = V.weekly_grant_status(audited_grants(spark, root), recent, t.accounts, first, weeks)
    return V.weekly_account_counts(run.account_keys(), run.audited(), weekly, first, weeks)


def dormant_principals(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                       idle_days: int = 90) -> DataFrame:
    """Audited principals with no recent activity and no recently used service."""
    run = AuditRun(spark, root, as_of=as_of)
    used = run.classified().filter(F.col("status") == F.lit(config.USED))
    return V.dormant_principals(run.audited(), events(spark, root, until=as_of, distinct=False), used, as_of,
                                idle_days)


def policy_rightsizing(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                       window_days: int = 90) -> DataFrame:
    """Per principal: actions used in the window and granted namespaces never touched."""
    return V.policy_rightsizing(audited_grants(spark, root), events(spark, root, until=as_of, distinct=False), as_of,
                                window_days)


ROOT_COLUMNS = ["account_id", "identity_type", "event_time", "error_code", "aws_region"]


def root_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account, use of the root identity."""
    return V.root_activity(events(spark, root, columns=ROOT_COLUMNS))


def cross_account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account, activity by identities of other accounts."""
    columns = ["account_id", "identity_account_id", "principal_arn", "event_time"]
    return V.cross_account_activity(events(spark, root, columns=columns), Tables(spark, root).accounts)


def principal_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per principal and day: events, namespaces, errors, first and last event."""
    return V.principal_daily_activity(events(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: events, late deliveries and the worst delay."""
    return V.late_event_report(events(spark, root))


def service_usage_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Per account and service: calls, callers and share of the account's calls."""
    return V.service_usage_by_account(events(spark, root))


def approx_distinct_principals_per_service(spark: SparkSession, root: str) -> DataFrame:
    """Per day and service, an approximate count of distinct calling principals."""
    return V.approx_distinct_principals_per_service(events(spark, root, distinct=False))


def delivery_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per region and day, approximate delivery-delay quantiles."""
    return V.delivery_delay_quantiles(events(spark, root))


def access_denied_hourly_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per principal and hour, denied calls, computed over the whole log at once."""
    return V.access_denied_hourly(events(spark, root))


def activity_sessions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions computed over the whole log at once."""
    return V.activity_sessions(events(spark, root))


def first_service_use_batch(spark: SparkSession, root: str) -> DataFrame:
    """First use of each service by each principal, computed over the whole log at once."""
    t = Tables(spark, root)
    grants = X.granted_services(X.policy_statements(X.parse_documents(t.policy_documents)))
    return V.flag_granted(V.first_service_use(events(spark, root, distinct=False)), grants)


def activity_anomaly_model(spark: SparkSession, root: str, z_threshold: float = 3.0) -> DataFrame:
    """Per principal-day: activity features, leave-one-out z-scores against the principal's own days, and a flag."""
    daily = V.principal_daily_activity(events(spark, root))
    return M.activity_anomaly_scores(daily, z_threshold)


def principal_usage_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Principals clustered by used services, with each cluster's suggested shared role and excess grants."""
    t = Tables(spark, root)
    clusters = M.usage_clusters(M.usage_profiles(events(spark, root, distinct=False)), k)
    grants = X.granted_services(X.policy_statements(X.parse_documents(t.policy_documents)))
    granted = grants.groupBy(F.col("entity_arn").alias("principal_arn")).agg(
        F.array_sort(F.collect_set("service_namespace")).alias("granted_namespaces")
    )
    return clusters.join(granted, "principal_arn", "left").withColumn(
        "excess_grants",
        F.array_except(
            F.coalesce(F.col("granted_namespaces"), F.array().cast("array<string>")),
            F.array_union(F.col("suggested_namespaces"), F.array(F.lit("*"))),
        ),
    )


def unused_external_access(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Outside accounts that policies let in but that made no call within the threshold: access to withdraw."""
    t = Tables(spark, root)
    findings = X.external_access_findings(X.policy_statements(X.parse_documents(t.policy_documents)), t.accounts)
    return V.unused_external_access(findings, events(spark, root, until=as_of, distinct=False), t.accounts, as_of)


def stale_service_linked_roles(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Service-linked roles, marking those whose service was not called within the threshold."""
    run = AuditRun(spark, root, as_of=as_of)
    log = events(spark, root, until=as_of, distinct=False)
    return V.stale_service_linked_roles(run.roles(), log, run.t.accounts, as_of)


def activity_log_coverage(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per account, whether the log is complete and reaches back far enough to call access unused."""
    log = events(spark, root, until=as_of, distinct=False)
    return V.activity_log_coverage(log, Tables(spark, root).accounts, as_of)


BACKTEST_THRESHOLDS = (7, 14, 30, 60)


def removal_backtest(spark: SparkSession, root: str, cut_off: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
                     end_time: datetime = config.DEFAULT_AS_OF, thresholds: tuple[int, ...] = BACKTEST_THRESHOLDS) -> DataFrame:
    """Per account and threshold, how many later calls would fail had unused grants been removed at cut_off."""
    later = events(spark, root, until=end_time, columns=["principal_arn", "service_namespace", "event_time", "error_code"])
    calls = V.last_use_by_service(later.filter((F.col("event_time") > ts_lit(cut_off)) & F.col("error_code").isNull()))
    return V.removal_backtest(_accessed(spark, root, cut_off, distinct=False), calls, cut_off, thresholds)

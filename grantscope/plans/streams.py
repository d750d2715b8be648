"""The streaming jobs run over the activity file in an export folder.

Each function starts a stream over ``{root}/api_activity*.parquet`` with an
available-now trigger, so it processes what is there and stops; outputs and progress go
to ``output`` (default: a new folder under the checkpoint root). Called again with the
same ``output`` after more files arrive, a job reads only the new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope import config
from grantscope.operators import policies as X
from grantscope.plans.activity import audited_grants
from grantscope.plans.audit import AuditRun
from grantscope.session import scratch_path
from grantscope.sources.tables import Tables
from grantscope.streaming import jobs
from grantscope.streaming.event_log import RAW_COLUMNS



def activity_dedup_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream the activity log into a table holding each event exactly once."""
    out = output or scratch_path(spark, "activity-dedup")
    return jobs.activity_dedup_stream(spark, root, out).select(*RAW_COLUMNS)


def incremental_activity_audit(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                               output: str | None = None) -> DataFrame:
    """The recurring activity audit: new activity updates last-use state, then the run's summary is written."""
    out = output or scratch_path(spark, "incremental-audit")
    run = AuditRun(spark, root, as_of=as_of)
    return jobs.incremental_activity_audit(
        spark, root, out, audited_grants(spark, root), run.audited(), run.account_keys(), run.t.accounts, as_of
    )


def access_denied_hourly(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Hourly counts of denied calls per principal, maintained from the activity stream."""
    return jobs.access_denied_hourly_stream(spark, root, output or scratch_path(spark, "access-denied"))


def activity_sessions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Activity sessions (30 idle minutes apart) maintained from the activity stream."""
    return jobs.activity_sessions_stream(spark, root, output or scratch_path(spark, "sessions"))


def first_service_use(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """First use of each service by each principal, flagged when outside its grants."""
    t = Tables(spark, root)
    grants = X.granted_services(X.policy_statements(X.parse_documents(t.policy_documents)))
    return jobs.first_service_use_stream(spark, root, output or scratch_path(spark, "first-use"), grants)


def idle_access_alerts(spark: SparkSession, root: str, threshold_days: int = 90, output: str | None = None) -> DataFrame:
    """Alerts for granted services that stayed unused for longer than the threshold, kept current by the stream."""
    out = output or scratch_path(spark, "idle-access")
    return jobs.idle_access_alerts_stream(spark, root, out, audited_grants(spark, root), threshold_days)


def idle_access_alerts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The same alerts after 30 unused days, a third of the log's length."""
    return idle_access_alerts(spark, root, 30)

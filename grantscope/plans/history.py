"""Configuration-history jobs over the recorded configuration items."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from grantscope import config
from grantscope.operators import config_history as H
from grantscope.plans import activity
from grantscope.sources.tables import Tables

SNAPSHOT_TEST_TIME = datetime(2024, 2, 15, tzinfo=timezone.utc)
DIFF_FROM = datetime(2024, 1, 1, tzinfo=timezone.utc)
DIFF_TO = datetime(2024, 3, 1, tzinfo=timezone.utc)


def config_snapshot(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The latest recorded state of every resource at as_of, deleted resources left out."""
    return H.config_snapshot(Tables(spark, root).config_history, as_of)


def config_snapshot_mid_february(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot at 2024-02-15 00:00 UTC, half-way through the recorded history."""
    return config_snapshot(spark, root, SNAPSHOT_TEST_TIME)


def config_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per account, resource type and day: configuration items, resources and deletions."""
    return H.config_change_counts(Tables(spark, root).config_history)


def config_diff(spark: SparkSession, root: str, t1: datetime = DIFF_FROM, t2: datetime = DIFF_TO) -> DataFrame:
    """Resources added, removed or modified between t1 and t2."""
    return H.config_diff(Tables(spark, root).config_history, t1, t2)


CALL_COLUMNS = ["principal_arn", "service_namespace", "event_name", "event_time", "error_code"]


def denied_after_change(spark: SparkSession, root: str) -> DataFrame:
    """Recorded changes to roles and users that were followed by denied calls: access broken by mistake."""
    return H.denied_after_change(
        Tables(spark, root).config_history,
        activity.events(spark, root, columns=CALL_COLUMNS),
        activity.events(spark, root, distinct=False),
    )


def denied_then_allowed(spark: SparkSession, root: str) -> DataFrame:
    """Actions denied until the principal's own configuration changed: possible privilege escalation."""
    return H.denied_then_allowed(
        Tables(spark, root).config_history,
        activity.events(spark, root, columns=CALL_COLUMNS),
        activity.events(spark, root, distinct=False),
    )


def call_configuration(spark: SparkSession, root: str) -> DataFrame:
    """Every API call with its caller's recorded configuration at that moment, for investigations."""
    calls = activity.events(spark, root, columns=["event_id", "event_time", "principal_arn"])
    return H.call_configuration(Tables(spark, root).config_history, calls)

"""Resource configuration history: point-in-time snapshots, change counts and diffs.

Items arrive out of order and late, so "latest" always means greatest
``(capture_time, configuration_state_id)``, never arrival order. Snapshots are
``max_by`` aggregates, which Spark combines map-side before the shuffle; a diff between
two times takes both snapshots in the same single aggregation pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.columns import micros, to_micros, ts_lit
from grantscope.operators.asof import with_latest

RESOURCE_KEY = ["account_id", "resource_type", "resource_id"]
SNAPSHOT_COLUMNS = [
    "account_id", "resource_type", "resource_id", "resource_name", "arn", "aws_region",
    "capture_time", "item_status", "configuration", "configuration_state_id",
]


def _latest_item(items: DataFrame, as_of: datetime) -> Column:
    """The item with the greatest (capture_time, state id) at or before ``as_of``, as a struct."""
    visible = micros(F.col("capture_time")) <= F.lit(to_micros(as_of))
    value = F.struct(*[c for c in SNAPSHOT_COLUMNS if c not in RESOURCE_KEY])
    order = F.struct("capture_time", "configuration_state_id")
    return F.max_by(F.when(visible, value), F.when(visible, order))


def is_deleted(status: Column) -> Column:
    return status.isin(*config.DELETED_ITEM_STATUSES)


def _visible_until(items: DataFrame, until: datetime) -> DataFrame:
    """Items captured at or before ``until``; a plain timestamp filter, pushed to the scan."""
    return items.filter(F.col("capture_time") <= ts_lit(until))


def config_snapshot(items: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Latest recorded state of every resource at ``as_of``; deleted resources are left out."""
    items = _visible_until(items, as_of)
    latest = items.groupBy(*RESOURCE_KEY).agg(_latest_item(items, as_of).alias("item"))
    return (
        latest.filter(F.col("item").isNotNull())
        .select(*RESOURCE_KEY, "item.*")
        .filter(~is_deleted(F.col("item_status")))
        .select(*SNAPSHOT_COLUMNS)
    )


def config_change_counts(items: DataFrame) -> DataFrame:
    """Per account, resource type and UTC day: items, distinct resources and deletions."""
    return items.groupBy("account_id", "resource_type", F.to_date("capture_time").alias("day")).agg(
        F.countDistinct("configuration_state_id").cast("bigint").alias("items"),
        F.countDistinct("resource_id").cast("bigint").alias("resources"),
        F.countDistinct(F.when(is_deleted(F.col("item_status")), F.col("configuration_state_id")))
        .cast("bigint")
        .alias("deletions"),
    )


def config_diff(items: DataFrame, t1: datetime, t2: datetime) -> DataFrame:
    """Resources ADDED, REMOVED or MODIFIED between the snapshots at ``t1`` and ``t2``."""
    items = _visible_until(items, max(t1, t2))
    both = items.groupBy(*RESOURCE_KEY).agg(
        _latest_item(items, t1).alias("before"), _latest_item(items, t2).alias("after")
    )

    def present(side: str) -> Column:
        return F.col(side).isNotNull() & ~is_deleted(F.col(f"{side}.item_status"))

    before, after = present("before"), present("after")
    change = (
        F.when(after & ~before, F.lit("ADDED"))
        .when(before & ~after, F.lit("REMOVED"))
        .when(
            before & after & ~F.col("before.configuration").eqNullSafe(F.col("after.configuration")),
            F.lit("MODIFIED"),
        )
    )
    return (
        both.withColumn("change_type", change)
        .filter(F.col("change_type").isNotNull())
        .select(
            *RESOURCE_KEY,
            "change_type",
            F.when(before, F.col("before.configuration_state_id")).alias("state_id_before"),
            F.when(after, F.col("after.configuration_state_id")).alias("state_id_after"),
        )
    )


def principal_changes(items: DataFrame) -> DataFrame:
    """(principal_arn, record): every recorded item of a role or user once, in an as-of join's form."""
    own = items.filter(F.col("resource_type").isin("AWS::IAM::Role", "AWS::IAM::User"))
    record = F.struct("capture_time", "configuration_state_id", "account_id", "item_status")
    return own.select(F.col("arn").alias("principal_arn"), record.alias("record")).distinct()


def call_configuration(items: DataFrame, events: DataFrame) -> DataFrame:
    """Every call with the configuration of its caller that was in force, null when none is recorded."""
    calls = events.filter(F.col("principal_arn").isNotNull()).select("event_id", "event_time", "principal_arn")
    return with_latest(calls, principal_changes(items), "principal_arn", "event_time").select(
        "event_id", "event_time", "principal_arn", "record.configuration_state_id", "record.capture_time", "record.item_status"
    )


ACTION = ["principal_arn", "service_namespace", "event_name"]


def _first_successes(uses: DataFrame) -> DataFrame:
    """Per principal and action, the time of the first call that worked; repeated deliveries don't matter."""
    worked = uses.filter(F.col("error_code").isNull() & F.col("principal_arn").isNotNull())
    return worked.groupBy(*ACTION).agg(F.min("event_time").alias("first_success"))


def denied_after_change(items: DataFrame, events: DataFrame, uses: DataFrame) -> DataFrame:
    """Changes to roles and users that were followed by denied calls of that principal.

    A denied call belongs to the latest change before it. ``events`` holds every event once;
    ``uses`` may repeat them, as only the first success of each action counts.
    ``broken_actions`` are the denied actions that had worked before the change.
    """
    denied = events.filter((F.col("error_code") == "AccessDenied") & F.col("principal_arn").isNotNull()).select(*ACTION, "event_time")
    in_force = with_latest(denied, principal_changes(items), "principal_arn", "event_time").filter("record IS NOT NULL")
    per_action = in_force.groupBy("record", *ACTION).agg(
        F.count(F.lit(1)).alias("denied_events"), F.min("event_time").alias("first_denied_time")
    )
    had_worked = F.col("first_success") < F.col("record.capture_time")
    changes = per_action.join(_first_successes(uses), ACTION, "left").groupBy("record", "principal_arn").agg(
        F.sum("denied_events").cast("bigint").alias("denied_events"),
        F.min("first_denied_time").alias("first_denied_time"),
        F.array_sort(F.collect_set(F.when(had_worked, F.concat("service_namespace", F.lit(":"), "event_name"))))
        .alias("broken_actions"),
    )
    return changes.select(
        "record.configuration_state_id", "record.account_id", "principal_arn", "record.capture_time", "record.item_status",
        "denied_events", "first_denied_time", "broken_actions",
    )


def denied_then_allowed(items: DataFrame, events: DataFrame, uses: DataFrame) -> DataFrame:
    """Actions that a principal was denied until its own configuration changed, and could then use.

    ``events`` holds every event once; ``uses`` may repeat them. The changes between the last
    denial and the first success are counted by their numbers: two as-of lookups for each
    action, instead of a join of calls with changes.
    """
    denied = events.filter(F.col("error_code") == "AccessDenied").select(*ACTION, "event_time")
    tried = denied.join(_first_successes(uses), ACTION).filter("event_time < first_success").groupBy(*ACTION, "first_success").agg(
        F.count(F.lit(1)).cast("bigint").alias("denied_calls"), F.max("event_time").alias("last_denied_time")
    )
    in_order = Window.partitionBy("principal_arn").orderBy("record")
    numbered = principal_changes(items).select(
        "principal_arn", F.struct("record.capture_time", F.row_number().over(in_order).cast("bigint").alias("number")).alias("record")
    )
    for time, name in (("last_denied_time", "before"), ("first_success", "after")):
        looked_up = with_latest(tried, numbered, "principal_arn", time)
        tried = looked_up.withColumn(name, F.coalesce("record.number", F.lit(0))).drop("record")
    return tried.filter("after > before").select(
        *ACTION, "denied_calls", "last_denied_time", (F.col("after") - F.col("before")).alias("changes"),
        F.col("first_success").alias("success_time"),
    )

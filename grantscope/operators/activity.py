"""Activity-log analytics and the audit driven by policies and activity instead of reports.

Input is the normalised, de-duplicated event table (:func:`grantscope.sources.activity.scan_activity`).
One automation identity may make a large share of all calls, so every aggregate here is
a grouped aggregate with map-side partial aggregation, or works on per-principal
summaries whose size is bounded by time rather than by event volume. No operator sorts
all events of one principal in a single task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    count_where,
    micros,
    to_micros,
    ts_lit,
)
from grantscope.operators import audit as A

SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND
WEEK_MICROS = 7 * MICROS_PER_DAY


def _with_principal(events: DataFrame) -> DataFrame:
    return events.filter(F.col("principal_arn").isNotNull())


def _until(events: DataFrame, as_of: datetime) -> DataFrame:
    return events.filter(F.col("event_time") <= ts_lit(as_of))


# ---------------------------------------------------------------------------
# Last access from the log, and the audit over it
# ---------------------------------------------------------------------------

def last_use_by_service(events: DataFrame) -> DataFrame:
    """Per (principal_arn, service_namespace): latest event time and number of events."""
    return _with_principal(events).groupBy("principal_arn", "service_namespace").agg(
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
    )


def last_accessed_from_activity(grants: DataFrame, last_use: DataFrame) -> DataFrame:
    """Each grant with the latest matching use; a '*' grant matches every namespace.

    ``last_use`` holds per (principal_arn, service_namespace) ``last_event_time`` and
    ``event_count`` over the events the caller chose (e.g. up to as_of). A grant without
    a matching event gets a null time and a zero count: never accessed means absent from
    the supplied log.
    """
    per_principal = last_use.groupBy("principal_arn").agg(
        F.max("last_event_time").alias("last_event_time"), F.sum("event_count").alias("event_count")
    )
    star = F.col("service_namespace") == F.lit("*")
    specific = grants.filter(~star).join(
        last_use.withColumnRenamed("principal_arn", "entity_arn"), ["entity_arn", "service_namespace"], "left"
    )
    wildcard = grants.filter(star).join(
        per_principal.withColumnRenamed("principal_arn", "entity_arn"), "entity_arn", "left"
    )
    return specific.unionByName(wildcard).select(
        "account_id",
        "entity_arn",
        "service_namespace",
        F.col("last_event_time").alias("last_authenticated"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
    )


def removal_backtest(accessed: DataFrame, calls: DataFrame, cut_off: datetime, thresholds: tuple[int, ...]) -> DataFrame:
    """What removing unused grants at ``cut_off`` would have broken, by account and threshold.

    ``accessed`` has each grant's last use up to then, ``calls`` the number of later successful
    calls by (principal_arn, service_namespace). A call breaks when every grant that covers it
    is removed, so the one used last decides.
    """
    accessed = accessed.select("account_id", "entity_arn", "service_namespace", "last_authenticated")
    days = F.explode(F.array(*(F.lit(t).cast("bigint") for t in thresholds))).alias("threshold_days")
    start = F.lit(to_micros(cut_off)) - F.col("threshold_days") * F.lit(MICROS_PER_DAY)
    removed = F.coalesce(micros(F.col("last_authenticated")) < start, F.lit(True))
    account = ["account_id", "threshold_days"]
    grants = accessed.select("account_id", "last_authenticated", days).groupBy(*account).agg(
        F.count(F.lit(1)).cast("bigint").alias("grants"), count_where(removed).alias("removed_grants")
    )
    used = calls.select(F.col("principal_arn").alias("entity_arn"), F.col("service_namespace").alias("called"), "event_count")
    star = F.col("service_namespace") == "*"
    exact = accessed.filter(~star).withColumn("called", F.col("service_namespace")).join(used, ["entity_arn", "called"])
    covered = exact.unionByName(accessed.filter(star).join(used, "entity_arn")).groupBy("account_id", "entity_arn", "called").agg(
        F.max("event_count").alias("event_count"), F.max("last_authenticated").alias("last_authenticated")
    )
    broken = covered.select("*", days).groupBy(*account).agg(
        F.sum("event_count").alias("later_calls"), F.sum(F.when(removed, F.col("event_count"))).alias("broken_calls"),
        F.countDistinct(F.when(removed, F.col("entity_arn"))).alias("broken_principals"),
    )
    counts = ["later_calls", "broken_calls", "broken_principals"]
    return grants.join(broken, account, "left").select(
        *account, "grants", "removed_grants", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)
    )


def audited_grants(grants: DataFrame, audited: DataFrame) -> DataFrame:
    """Grants of audited principals only."""
    return grants.join(audited.select(*A.PRINCIPAL_KEY), A.PRINCIPAL_KEY, "left_semi")


def classify_grants(accessed: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Status of each grant by the audit's rule, with the account's threshold (90 when unset)."""
    thresholds = A.account_thresholds(accounts)
    return (
        accessed.join(thresholds, "account_id", "left")
        .withColumn(
            "threshold_days",
            F.coalesce(F.col("threshold_days"), F.lit(config.DEFAULT_THRESHOLD_DAYS).cast("bigint")),
        )
        .withColumn("status", A.access_status(F.col("last_authenticated"), as_of, F.col("threshold_days")))
    )


def principal_counts_from_grants(audited: DataFrame, classified: DataFrame) -> DataFrame:
    """Per audited principal (with or without grants): unused and never-accessed grant counts."""
    per = classified.groupBy(*A.PRINCIPAL_KEY).agg(
        count_where(F.col("status") == F.lit(config.UNUSED)).alias("unused_count"),
        count_where(F.col("status") == F.lit(config.NEVER_ACCESSED)).alias("never_accessed_count"),
    )
    return audited.select(*A.PRINCIPAL_KEY, "entity_type").join(per, A.PRINCIPAL_KEY, "left").select(
        *A.PRINCIPAL_KEY,
        "entity_type",
        F.coalesce(F.col("unused_count"), F.lit(0)).cast("bigint").alias("unused_count"),
        F.coalesce(F.col("never_accessed_count"), F.lit(0)).cast("bigint").alias("never_accessed_count"),
    )


def weekly_grant_status(
    grants: DataFrame, events: DataFrame, accounts: DataFrame, first: datetime, weeks: int
) -> DataFrame:
    """Status of every grant at each weekly cut-off ``first + w weeks`` (w = 0 .. weeks-1).

    Each event is assigned to the first cut-off it precedes; per (principal, namespace,
    week) only the latest time is kept, so a grant carries at most ``weeks`` values and the
    cut-offs are evaluated with array functions on that short list.
    """
    first_us = to_micros(first)
    last_us = first_us + (weeks - 1) * WEEK_MICROS
    t = micros(F.col("event_time"))
    week_of = F.greatest(F.lit(0), F.ceil((t - F.lit(first_us)) / F.lit(float(WEEK_MICROS)))).cast("int")
    bucketed = (
        _with_principal(events)
        .filter(t <= F.lit(last_us))
        .withColumn("w", week_of)
        .groupBy("principal_arn", "service_namespace", "w")
        .agg(F.max("event_time").alias("last"))
    )
    per_ns = bucketed.groupBy("principal_arn", "service_namespace").agg(
        F.collect_list(F.struct("w", "last")).alias("hist")
    )
    per_principal = (
        bucketed.groupBy("principal_arn", "w")
        .agg(F.max("last").alias("last"))
        .groupBy("principal_arn")
        .agg(F.collect_list(F.struct("w", "last")).alias("hist"))
    )
    star = F.col("service_namespace") == F.lit("*")
    specific = grants.filter(~star).join(
        per_ns.withColumnRenamed("principal_arn", "entity_arn"), ["entity_arn", "service_namespace"], "left"
    )
    wildcard = grants.filter(star).join(per_principal.withColumnRenamed("principal_arn", "entity_arn"), "entity_arn", "left")
    thresholds = A.account_thresholds(accounts)
    per_week = (
        specific.unionByName(wildcard)
        .join(thresholds, "account_id", "left")
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .withColumn(
            "last_authenticated",
            F.array_max(
                F.transform(
                    F.filter(F.col("hist"), lambda h: h["w"] <= F.col("week")),
                    lambda h: h["last"],
                )
            ),
        )
    )
    as_of_us = F.lit(first_us) + F.col("week").cast("bigint") * F.lit(WEEK_MICROS)
    threshold = F.coalesce(F.col("threshold_days"), F.lit(config.DEFAULT_THRESHOLD_DAYS)).cast("bigint")
    cutoff = as_of_us - threshold * F.lit(MICROS_PER_DAY)
    status = (
        F.when(F.col("last_authenticated").isNull(), F.lit(config.NEVER_ACCESSED))
        .when(micros(F.col("last_authenticated")) < cutoff, F.lit(config.UNUSED))
        .otherwise(F.lit(config.USED))
    )
    return per_week.select("account_id", "entity_arn", "service_namespace", "week", status.alias("status"))


def weekly_account_counts(keys: DataFrame, audited: DataFrame, weekly: DataFrame, first: datetime,
                          weeks: int) -> DataFrame:
    """The five summary counts per account and weekly cut-off."""
    week_col = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week")
    per = weekly.groupBy(*A.PRINCIPAL_KEY, "week").agg(
        count_where(F.col("status") == F.lit(config.UNUSED)).alias("unused_count"),
        count_where(F.col("status") == F.lit(config.NEVER_ACCESSED)).alias("never_accessed_count"),
    )
    principals = audited.select(*A.PRINCIPAL_KEY, "entity_type", week_col)
    counts = principals.join(per, A.PRINCIPAL_KEY + ["week"], "left").fillna(
        0, ["unused_count", "never_accessed_count"]
    )
    is_role = F.col("entity_type") == F.lit("Role")
    is_user = F.col("entity_type") == F.lit("User")
    flagged = A.score() > 0
    per_account = counts.groupBy("account_id", "week").agg(
        count_where(is_role).alias("total_roles_audited"),
        count_where(is_user).alias("total_users_audited"),
        count_where(is_role & flagged).alias("roles_with_unused_permissions"),
        count_where(is_user & flagged).alias("users_with_unused_permissions"),
        F.coalesce(F.sum(A.score()), F.lit(0)).cast("bigint").alias("total_unused_service_permissions"),
    )
    grid = keys.select("account_id", week_col)
    first_us = to_micros(first)
    return grid.join(per_account, ["account_id", "week"], "left").select(
        "account_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in A.SUMMARY_COUNTS],
        F.timestamp_micros(F.lit(first_us) + F.col("week").cast("bigint") * F.lit(WEEK_MICROS)).alias("as_of"),
    )


def dormant_principals(
    audited: DataFrame,
    events: DataFrame,
    used_principals: DataFrame,
    as_of: datetime = config.DEFAULT_AS_OF,
    idle_days: int = 90,
) -> DataFrame:
    """Audited principals older than the idle window with no recent event and no recently used service."""
    since = to_micros(as_of) - idle_days * MICROS_PER_DAY
    t = micros(F.col("event_time"))
    activity = _with_principal(_until(events, as_of)).groupBy(F.col("principal_arn").alias("entity_arn")).agg(
        F.max("event_time").alias("last_event_time"),
        F.max(t >= F.lit(since)).alias("recent"),
    )
    candidates = audited.filter(micros(F.col("created_at")) < F.lit(since)).join(
        used_principals.select(*A.PRINCIPAL_KEY).distinct(), A.PRINCIPAL_KEY, "left_anti"
    )
    return (
        candidates.join(activity, "entity_arn", "left")
        .filter(~F.coalesce(F.col("recent"), F.lit(False)))
        .select("account_id", "entity_arn", "entity_type", "entity_name", "created_at", "last_event_time")
    )


def policy_rightsizing(
    grants: DataFrame,
    events: DataFrame,
    as_of: datetime = config.DEFAULT_AS_OF,
    window_days: int = 90,
) -> DataFrame:
    """Per principal with grants: actions used in the window, and granted namespaces left untouched."""
    since, until = ts_lit(as_of - timedelta(days=window_days)), ts_lit(as_of)
    window = _with_principal(events).filter(F.col("error_code").isNull() & F.col("event_time").between(since, until))
    actions = (
        window.select(
            F.col("principal_arn").alias("entity_arn"),
            "service_namespace",
            F.concat_ws(":", F.col("service_namespace"), F.col("event_name")).alias("action"),
        )
        .distinct()
    )
    used_actions = actions.groupBy("entity_arn").agg(F.array_sort(F.collect_list("action")).alias("used_actions"))
    used_ns = actions.select("entity_arn", "service_namespace").distinct().withColumn("touched", F.lit(True))
    per_grant = grants.join(used_ns, ["entity_arn", "service_namespace"], "left")
    untouched = ~F.coalesce(F.col("touched"), F.lit(False)) & (F.col("service_namespace") != F.lit("*"))
    per_principal = per_grant.groupBy("account_id", "entity_arn").agg(
        F.countDistinct("service_namespace").cast("bigint").alias("granted_count"),
        F.array_sort(F.collect_set(F.when(untouched, F.col("service_namespace")))).alias("unused_namespaces"),
    )
    return per_principal.join(used_actions, "entity_arn", "left").select(
        "account_id",
        "entity_arn",
        "granted_count",
        F.coalesce(F.col("used_actions"), F.array().cast("array<string>")).alias("used_actions"),
        "unused_namespaces",
    )


# ---------------------------------------------------------------------------
# Log analytics
# ---------------------------------------------------------------------------

def root_activity(events: DataFrame) -> DataFrame:
    """Per account, use of the root identity."""
    root = events.filter(F.col("identity_type") == F.lit("Root"))
    return root.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        count_where(F.col("error_code").isNotNull()).alias("error_events"),
        F.array_sort(F.collect_set("aws_region")).alias("regions"),
    )


def cross_account_activity(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Activity in each account by identities of other accounts, and whether they belong to the organisation."""
    foreign = events.filter(
        F.col("identity_account_id").isNotNull() & (F.col("identity_account_id") != F.col("account_id"))
    )
    per_pair = foreign.groupBy("account_id", "identity_account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.countDistinct("principal_arn").cast("bigint").alias("principals"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    members = accounts.select(F.col("account_id").alias("identity_account_id")).distinct().withColumn(
        "in_org", F.lit(True)
    )
    return per_pair.join(members, "identity_account_id", "left").select(
        "account_id", "identity_account_id", "event_count", "principals", "first_event_time", "last_event_time",
        F.coalesce(F.col("in_org"), F.lit(False)).alias("in_org"),
    )


def principal_daily_activity(events: DataFrame) -> DataFrame:
    """Per principal and UTC day: events, namespaces, errors and the first and last event."""
    return _with_principal(events).groupBy("principal_arn", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.countDistinct("service_namespace").cast("bigint").alias("namespaces"),
        count_where(F.col("error_code").isNotNull()).alias("error_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def delivery_delay_micros() -> Column:
    return micros(F.col("delivered_at")) - micros(F.col("event_time"))


def late_event_report(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of event time: events, late deliveries, their share and the worst delay."""
    delay = delivery_delay_micros()
    per_day = events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        count_where(delay > F.lit(late_after_seconds * MICROS_PER_SECOND)).alias("late_events"),
        F.max(delay).alias("max_delay_us"),
    )
    return per_day.select(
        "day",
        "events",
        "late_events",
        (F.col("late_events").cast("double") / F.col("events").cast("double")).alias("late_share"),
        F.floor(F.col("max_delay_us") / F.lit(float(MICROS_PER_SECOND))).cast("bigint").alias("max_delay_seconds"),
    )


def service_usage_by_account(events: DataFrame) -> DataFrame:
    """Per account and namespace: calls, distinct callers, and the namespace's share of the account's calls."""
    per = events.groupBy("account_id", "service_namespace").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.countDistinct("principal_arn").cast("bigint").alias("principals"),
    )
    account_total = F.sum("events").over(Window.partitionBy("account_id"))
    return per.withColumn("share", F.col("events").cast("double") / account_total.cast("double"))


def approx_distinct_principals_per_service(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and namespace, a HyperLogLog estimate of distinct calling principals."""
    return _with_principal(events).groupBy(F.to_date("event_time").alias("day"), "service_namespace").agg(
        F.approx_count_distinct("principal_arn", rsd).cast("double").alias("approx_principals")
    )


def delivery_delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region and UTC day, approximate median, 95th and 99th percentile of delivery delay (seconds)."""
    delay = (delivery_delay_micros() / F.lit(float(MICROS_PER_SECOND))).alias("delay")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    per = events.groupBy("aws_region", F.to_date("event_time").alias("day")).agg(q.alias("q"))
    return per.select("aws_region", "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def access_denied_hourly(events: DataFrame) -> DataFrame:
    """Per principal and UTC hour: denied calls and the namespaces they targeted."""
    denied = _with_principal(events).filter(F.col("error_code") == F.lit("AccessDenied"))
    return denied.groupBy("principal_arn", F.date_trunc("hour", "event_time").alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("denied_events"),
        F.countDistinct("service_namespace").cast("bigint").alias("namespaces"),
    )


def session_buckets(events: DataFrame) -> DataFrame:
    """Per principal and 30-minute bucket: first and last event time and event count.

    Two events in one bucket are less than 30 minutes apart, so a bucket always lies
    inside a single session; sessions are stitched from these summaries alone.
    """
    bucket = F.floor(micros(F.col("event_time")) / F.lit(float(SESSION_GAP_MICROS))).cast("bigint")
    return _with_principal(events).groupBy("principal_arn", bucket.alias("bucket")).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
    )


def sessions_from_buckets(buckets: DataFrame) -> DataFrame:
    """Give each bucket its session number: a new session starts after a gap of 30 minutes or more.

    The window runs over one principal's buckets, at most one row per 30 minutes of history.
    """
    order = Window.partitionBy("principal_arn").orderBy("bucket")
    gap = micros(F.col("first_time")) - micros(F.lag("last_time").over(order))
    starts = F.when(gap.isNull() | (gap >= F.lit(SESSION_GAP_MICROS)), F.lit(1)).otherwise(F.lit(0))
    return buckets.withColumn("is_start", starts).withColumn(
        "session_no", F.sum("is_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def activity_sessions(events: DataFrame) -> DataFrame:
    """Per principal, sessions of activity separated by at least 30 idle minutes."""
    numbered = sessions_from_buckets(session_buckets(events))
    sessions = numbered.groupBy("principal_arn", "session_no").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
    )
    bucket = F.floor(micros(F.col("event_time")) / F.lit(float(SESSION_GAP_MICROS))).cast("bigint")
    ns = _with_principal(events).select("principal_arn", bucket.alias("bucket"), "service_namespace").distinct()
    ns_per_session = (
        ns.join(numbered.select("principal_arn", "bucket", "session_no"), ["principal_arn", "bucket"])
        .groupBy("principal_arn", "session_no")
        .agg(F.countDistinct("service_namespace").cast("bigint").alias("namespaces"))
    )
    return sessions.join(ns_per_session, ["principal_arn", "session_no"], "left").select(
        "principal_arn", "session_start", "session_end", "events",
        F.coalesce(F.col("namespaces"), F.lit(0)).cast("bigint").alias("namespaces"),
    )


def first_service_use(events: DataFrame) -> DataFrame:
    """Per principal and namespace: the earliest event (ties: smallest event id)."""
    first = _with_principal(events).groupBy("principal_arn", "service_namespace").agg(
        F.min(F.struct("event_time", "event_id")).alias("first")
    )
    return first.select(
        "principal_arn", "service_namespace",
        F.col("first.event_time").alias("first_event_time"), F.col("first.event_id").alias("first_event_id"),
    )


def flag_granted(first_use: DataFrame, grants: DataFrame) -> DataFrame:
    """Whether each first use is covered by a grant of that namespace or of '*'."""
    specific = grants.select(F.col("entity_arn").alias("principal_arn"), "service_namespace").distinct().withColumn(
        "g1", F.lit(True)
    )
    star = (
        grants.filter(F.col("service_namespace") == F.lit("*"))
        .select(F.col("entity_arn").alias("principal_arn"))
        .distinct()
        .withColumn("g2", F.lit(True))
    )
    return (
        first_use.join(specific, ["principal_arn", "service_namespace"], "left")
        .join(star, "principal_arn", "left")
        .withColumn("is_granted", F.coalesce(F.col("g1"), F.col("g2"), F.lit(False)))
        .drop("g1", "g2")
    )


# ---------------------------------------------------------------------------
# Access to withdraw, and whether the log can tell
# ---------------------------------------------------------------------------

def _idle(last: str, accounts_joined: DataFrame, as_of: datetime) -> Column:
    """Whether ``last`` is missing or before as_of minus the account's threshold."""
    days = F.coalesce(accounts_joined["threshold_days"], F.lit(config.DEFAULT_THRESHOLD_DAYS).cast("bigint"))
    return A.access_status(F.col(last), as_of, days) != F.lit(config.USED)


def unused_external_access(findings: DataFrame, events: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Outside accounts that policies let in but that made no call within the account's threshold.

    Failed calls count as calls. Grants to everyone name no account and are left out.
    """
    pair = ["account_id", "external_account"]
    granted = findings.filter(F.col("external_account").isNotNull() & ~F.col("is_public")).groupBy(*pair).agg(
        F.count(F.lit(1)).cast("bigint").alias("grants"),
        F.array_sort(F.collect_set("attached_to")).alias("granted_by"),
    )
    calls = _until(events, as_of).groupBy("account_id", F.col("identity_account_id").alias("external_account")).agg(
        F.max("event_time").alias("last_call_time")
    )
    members = accounts.select(F.col("account_id").alias("external_account"), F.lit(True).alias("member")).distinct()
    rows = granted.join(calls, pair, "left").join(A.account_thresholds(accounts), "account_id", "left")
    return rows.filter(_idle("last_call_time", rows, as_of)).join(members, "external_account", "left").select(
        *pair, F.coalesce("member", F.lit(False)).alias("in_org"), "grants", "granted_by", "last_call_time"
    )


def stale_service_linked_roles(roles: DataFrame, events: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Service-linked roles with the last call to their service in the account and by the role itself.

    A role is a candidate for removal when its service is known and was not called within the
    account's threshold.
    """
    label = F.regexp_extract("path", r"([^./]+)\.amazonaws\.com", 1)
    linked = roles.filter(F.col("path").startswith(config.SERVICE_LINKED_PATH_PREFIX)).select(
        "account_id", "entity_arn", "entity_name", F.lower(F.when(label != "", label)).alias("linked_service")
    )
    until = _until(events, as_of)
    calls = until.groupBy("account_id", F.col("service_namespace").alias("linked_service")).agg(
        F.max("event_time").alias("last_call_time")
    )
    own = until.groupBy(F.col("principal_arn").alias("entity_arn")).agg(F.max("event_time").alias("last_role_event_time"))
    rows = (
        linked.join(calls, ["account_id", "linked_service"], "left")
        .join(own, "entity_arn", "left")
        .join(A.account_thresholds(accounts), "account_id", "left")
    )
    return rows.select(
        "account_id", "entity_arn", "entity_name", "linked_service", "last_call_time", "last_role_event_time",
        (F.col("linked_service").isNotNull() & _idle("last_call_time", rows, as_of)).alias("is_candidate"),
    )


def activity_log_coverage(events: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Per account: the log's extent, its days without events, and whether it reaches back a full threshold.

    Days are expected from the first to the last day of the whole log, but not before the
    account joined. The window runs over one row per day of an account.
    """
    daily = _until(events, as_of).groupBy("account_id", F.to_date("event_time").alias("day")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    first, last = daily.select(F.min("day")).scalar(), daily.select(F.max("day")).scalar()
    expected = accounts.select(
        "account_id", F.greatest(F.to_date("joined_at"), first).alias("start"), F.date_add(last, 1).alias("day")
    )
    present = daily.select("account_id", "day").join(expected.drop("day"), "account_id").filter("day >= start")
    previous = F.lag("day").over(Window.partitionBy("account_id").orderBy("day"))
    gap = F.datediff("day", F.coalesce(previous, F.date_sub("start", 1))) - 1
    gaps = present.unionByName(expected).select("account_id", F.greatest(gap, F.lit(0)).alias("gap"))
    missing = gaps.groupBy("account_id").agg(
        F.sum("gap").cast("bigint").alias("missing_days"), F.max("gap").cast("bigint").alias("longest_gap_days")
    )
    extent = daily.groupBy("account_id").agg(
        F.min("first_time").alias("first_event_time"), F.max("last_time").alias("last_event_time")
    )
    reach = F.lit(to_micros(as_of)) - F.col("threshold_days") * F.lit(MICROS_PER_DAY)
    return (
        A.account_thresholds(accounts).join(extent, "account_id", "left").join(missing, "account_id", "left")
        .select(
            "account_id", "first_event_time", "last_event_time", "missing_days", "longest_gap_days",
            F.coalesce(micros(F.col("first_event_time")) <= reach, F.lit(False)).alias("covers_threshold"),
        )
    )


# ---------------------------------------------------------------------------
# Idle grants
# ---------------------------------------------------------------------------

def use_days(events: DataFrame) -> DataFrame:
    """Per principal, service and UTC day, the first and last call; calls without a principal count too."""
    return events.groupBy("principal_arn", "service_namespace", F.to_date("event_time").alias("day")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )


def idle_spells(days: DataFrame, grants: DataFrame, threshold_days: int) -> DataFrame:
    """Times in which a grant, once used, stayed unused for longer than the threshold.

    ``days`` is the result of use_days(). A spell begins ``threshold_days`` after a use if no
    later use came by then, and counts once the log goes beyond that moment. A grant of '*' is
    used by any call. Two calls of one day are never that far apart, so days are enough.
    """
    if threshold_days < 1:
        raise ValueError("threshold_days must be at least one day")
    own = days.filter("principal_arn IS NOT NULL").withColumnRenamed("principal_arn", "entity_arn")
    times = (F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    star = F.col("service_namespace") == "*"
    used = grants.filter(~star).join(own, ["entity_arn", "service_namespace"]).unionByName(
        grants.filter(star).join(own.groupBy("entity_arn", "day").agg(*times), "entity_arn")
    )
    grant = ["account_id", "entity_arn", "service_namespace"]
    in_order = Window.partitionBy(*grant).orderBy("day")
    alert = F.timestamp_micros(micros(F.col("last_time")) + F.lit(threshold_days * MICROS_PER_DAY))
    spells = used.select(
        *grant, F.col("last_time").alias("last_use_time"), alert.alias("alert_time"),
        F.lead("first_time").over(in_order).alias("resumed_time"),
    )
    newest = days.agg(F.max("last_time").alias("newest"))
    idle = F.col("resumed_time").isNull() | (F.col("resumed_time") > F.col("alert_time"))
    return spells.filter(idle).join(newest, F.col("alert_time") < F.col("newest")).drop("newest")

"""Incremental activity jobs: each run reads only new activity files and updates its tables.

Every job stores the events exactly once in an :class:`EventLedger` under its output
folder, then updates derived tables from the events the batch stored:

* de-duplicated activity table -- the ledger itself;
* last-use state per (principal, service) -- what each batch adds, merged with ``max``/sum,
  plus the per-run audit summary at the run's ``as_of``;
* hourly denied calls -- recomputed from the ledger for the event dates a batch touched,
  written with dynamic partition overwrite, so late events land in their own hour;
* sessions -- per-(principal, 30-minute bucket) summaries maintained per event date,
  stitched into sessions after each run;
* first service use -- what each batch adds, merged with ``min``, and per-run alerts for
  first uses that appeared or moved earlier.

All outputs are Parquet folders under one ``output`` root; progress is in
``output/checkpoint``. Rerunning with no new input processes nothing and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.columns import micros, to_micros
from grantscope.operators import activity as V
from grantscope.operators import audit as A
from grantscope.sources.activity import normalize_events
from grantscope.streaming.event_log import (
    RAW_COLUMNS,
    EventLedger,
    MergedTable,
    VersionedTable,
    activity_stream,
    read_if_exists,
    run_available,
)


def _ingest(
    spark: SparkSession,
    source_dir: str,
    output: str,
    after_store: Callable[[SparkSession, int, list, DataFrame], None] | None = None,
    max_files_per_trigger: int | None = None,
) -> EventLedger:
    ledger = EventLedger(f"{output}/events")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dates = ledger.append_new(batch, batch_id)
        if after_store is not None and dates:
            new = ledger.days(batch.sparkSession, dates, str(batch_id)).select(*RAW_COLUMNS)
            after_store(batch.sparkSession, batch_id, dates, new)

    run_available(activity_stream(spark, source_dir, max_files_per_trigger), f"{output}/checkpoint", on_batch)
    return ledger


def activity_dedup_stream(spark: SparkSession, source_dir: str, output: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the activity files into a table holding each event exactly once; returns the table."""
    ledger = _ingest(spark, source_dir, output, None, max_files_per_trigger)
    return ledger.events(spark)


# ---------------------------------------------------------------------------
# Incremental audit
# ---------------------------------------------------------------------------

def _merge_last_use(parts: DataFrame) -> DataFrame:
    return parts.groupBy("principal_arn", "service_namespace").agg(
        F.max("last_event_time").alias("last_event_time"), F.sum("event_count").cast("bigint").alias("event_count")
    )


def incremental_activity_audit(
    spark: SparkSession,
    source_dir: str,
    output: str,
    grants: DataFrame,
    audited: DataFrame,
    account_keys: DataFrame,
    accounts: DataFrame,
    as_of: datetime = config.DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Update last-use state from new activity, then write this run's audit summary at ``as_of``.

    ``grants`` are the audited principals' granted namespaces, ``audited`` the audited
    principals and ``account_keys`` the accounts to report. The state holds, per
    (principal, namespace), the latest event time and the number of distinct events; it
    grows with pairs, not with events. When ``as_of`` is earlier than an event in the
    state, the run's audit is computed from the ledger instead, which holds every event.
    Returns the state table.
    """
    state = MergedTable(f"{output}/last_use", _merge_last_use)

    def update(spark: SparkSession, batch_id: int, dates: list, new: DataFrame) -> None:
        state.write(V.last_use_by_service(normalize_events(new)), batch_id)

    ledger = _ingest(spark, source_dir, output, update, max_files_per_trigger)
    current = state.latest(spark)
    if current is None:
        current = spark.createDataFrame([], "principal_arn string, service_namespace string, "
                                            "last_event_time timestamp, event_count bigint")
    newest = current.agg(F.max("last_event_time").alias("t")).collect()[0].t
    if newest is not None and to_micros(newest) > to_micros(as_of):
        events = normalize_events(ledger.events(spark)).dropDuplicates(["event_id"])
        until = events.filter(micros(F.col("event_time")) <= F.lit(to_micros(as_of)))
        last_use = V.last_use_by_service(until)
    else:
        last_use = current
    classified = V.classify_grants(V.last_accessed_from_activity(grants, last_use), accounts, as_of)
    summary = A.account_counts(account_keys, V.principal_counts_from_grants(audited, classified))
    (
        summary.withColumn("as_of", F.timestamp_micros(F.lit(to_micros(as_of))))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(f"{output}/audit_runs")
    )
    return current.select("principal_arn", "service_namespace", "last_event_time", "event_count")


def audit_runs(spark: SparkSession, output: str) -> DataFrame | None:
    """The per-run audit summaries written by :func:`incremental_activity_audit`."""
    return read_if_exists(spark, f"{output}/audit_runs")


# ---------------------------------------------------------------------------
# Hourly denied calls
# ---------------------------------------------------------------------------

def _rewrite_days(df: DataFrame, path: str) -> None:
    (
        df.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def access_denied_hourly_stream(spark: SparkSession, source_dir: str, output: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly denied calls per principal, kept current by recomputing only the days a batch touched."""
    path = f"{output}/access_denied_hourly"
    ledger = EventLedger(f"{output}/events")

    def update(spark: SparkSession, batch_id: int, dates: list, new: DataFrame) -> None:
        hourly = V.access_denied_hourly(normalize_events(ledger.days(spark, dates))).withColumn("event_date", F.to_date("window_start"))
        _rewrite_days(hourly, path)

    _ingest(spark, source_dir, output, update, max_files_per_trigger)
    table = read_if_exists(spark, path)
    if table is None:
        return spark.createDataFrame([], "principal_arn string, window_start timestamp, denied_events bigint, "
                                         "namespaces bigint")
    return table.select("principal_arn", "window_start", "denied_events", "namespaces")


# ---------------------------------------------------------------------------
# Sessions
# ---------------------------------------------------------------------------

def activity_sessions_stream(spark: SparkSession, source_dir: str, output: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of 30 idle minutes; late events re-open and may merge the sessions they fall in."""
    buckets_path = f"{output}/session_buckets"
    ns_path = f"{output}/session_bucket_namespaces"
    ledger = EventLedger(f"{output}/events")
    bucket = F.floor(micros(F.col("event_time")) / F.lit(float(V.SESSION_GAP_MICROS))).cast("bigint")

    def update(spark: SparkSession, batch_id: int, dates: list, new: DataFrame) -> None:
        days = normalize_events(ledger.days(spark, dates))
        buckets = V.session_buckets(days).withColumn("event_date", F.to_date("first_time"))
        _rewrite_days(buckets, buckets_path)
        ns = (
            days.filter(F.col("principal_arn").isNotNull())
            .select("principal_arn", bucket.alias("bucket"), "service_namespace", F.to_date("event_time").alias("event_date"))
            .distinct()
        )
        _rewrite_days(ns, ns_path)

    _ingest(spark, source_dir, output, update, max_files_per_trigger)
    buckets = read_if_exists(spark, buckets_path)
    if buckets is None:
        return spark.createDataFrame([], "principal_arn string, session_start timestamp, session_end timestamp, "
                                         "events bigint, namespaces bigint")
    numbered = V.sessions_from_buckets(buckets.drop("event_date"))
    sessions = numbered.groupBy("principal_arn", "session_no").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
    )
    namespaces = (
        spark.read.parquet(ns_path)
        .join(numbered.select("principal_arn", "bucket", "session_no"), ["principal_arn", "bucket"])
        .groupBy("principal_arn", "session_no")
        .agg(F.countDistinct("service_namespace").cast("bigint").alias("namespaces"))
    )
    result = sessions.join(namespaces, ["principal_arn", "session_no"], "left").select(
        "principal_arn", "session_start", "session_end", "events",
        F.coalesce(F.col("namespaces"), F.lit(0)).cast("bigint").alias("namespaces"),
    )
    stitched = VersionedTable(f"{output}/sessions")
    version = ledger.table(spark).agg(F.max("batch_id").alias("b")).collect()[0].b
    done = read_if_exists(spark, stitched.path)
    if done is None or done.filter(F.col("version") == F.lit(version)).limit(1).count() == 0:
        stitched.write(result, version)
    return stitched.latest(spark)


# ---------------------------------------------------------------------------
# First service use
# ---------------------------------------------------------------------------

def _merge_first_use(parts: DataFrame) -> DataFrame:
    first = parts.groupBy("principal_arn", "service_namespace").agg(
        F.min(F.struct("first_event_time", "first_event_id")).alias("f")
    )
    return first.select("principal_arn", "service_namespace", "f.first_event_time", "f.first_event_id")


def first_service_use_stream(spark: SparkSession, source_dir: str, output: str, grants: DataFrame,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """First use of each service by each principal; each run emits once the first uses it created or moved.

    The alerts table is versioned like the state: a run adds the differences between its last
    state and the one the newest alerts were made from, however many batches it took.
    """
    state = MergedTable(f"{output}/first_use", _merge_first_use)
    alerts = VersionedTable(f"{output}/first_use_alerts")

    def update(spark: SparkSession, batch_id: int, dates: list, new: DataFrame) -> None:
        state.write(V.first_service_use(normalize_events(new)), batch_id)

    _ingest(spark, source_dir, output, update, max_files_per_trigger)
    current = state.latest(spark)
    newest, told = state.newest_version(spark), alerts.newest_version(spark)
    if newest is not None and newest != told:
        changed = current
        if told is not None:
            columns = ["principal_arn", "service_namespace", "first_event_time", "first_event_id"]
            changed = current.join(state.latest(spark, before=told + 1), columns, "left_anti")
        alerts.write(V.flag_granted(changed, grants), newest)
    if current is None:
        return spark.createDataFrame([], "principal_arn string, service_namespace string, "
                                         "first_event_time timestamp, first_event_id string, is_granted boolean")
    return V.flag_granted(current, grants).select(
        "principal_arn", "service_namespace", "first_event_time", "first_event_id", "is_granted"
    )


# ---------------------------------------------------------------------------
# Idle grants
# ---------------------------------------------------------------------------

SPELL = ["account_id", "entity_arn", "service_namespace", "last_use_time"]
IDLE_ALERT = "account_id string, entity_arn string, service_namespace string, last_use_time timestamp, alert_time timestamp, resumed_time timestamp"


def _merge_use_days(parts: DataFrame) -> DataFrame:
    return parts.groupBy("principal_arn", "service_namespace", "day").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )


def _newest_alerts(parts: DataFrame) -> DataFrame:
    newest = F.max(F.struct("batch_id", "alert_time", "resumed_time", "stands")).alias("n")
    return parts.groupBy(*SPELL).agg(newest).select(*SPELL, "n.*")


def idle_access_alerts_stream(spark: SparkSession, source_dir: str, output: str, grants: DataFrame, threshold_days: int = 90,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for grants that their principal left unused for longer than the threshold.

    Every micro-batch moves the clock on and writes, under ``output/idle_alerts``, the alerts that
    it raised, closed (``resumed_time``) or took back (``stands`` is false) because a late event
    showed a use. So an alert appears as soon as the log passes its time, whether or not the
    grant is used again. The state holds a row for each principal, service and day with calls.
    Returns the alerts that stand.
    """
    days = MergedTable(f"{output}/use_days", _merge_use_days)
    alerts = MergedTable(f"{output}/idle_alerts", _newest_alerts)

    def update(spark: SparkSession, batch_id: int, dates: list, new: DataFrame) -> None:
        days.write(V.use_days(normalize_events(new)), batch_id)
        # Spells read the days several times; without this each time would combine the batches anew.
        used = days.latest(spark).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tell(spark, batch_id, V.idle_spells(used, grants, threshold_days).withColumn("stands", F.lit(True)))
        finally:
            used.unpersist()

    def tell(spark: SparkSession, batch_id: int, spells: DataFrame) -> None:
        told = alerts.latest(spark, before=batch_id)
        if told is not None:
            told = told.filter("stands").drop("batch_id")
            withdrawn = told.join(spells, SPELL, "left_anti").withColumn("stands", F.lit(False))
            same = told.select(*SPELL, F.struct("resumed_time").alias("told"))
            spells = spells.join(same, SPELL, "left").filter(~F.col("told").eqNullSafe(F.struct("resumed_time"))).drop("told").unionByName(withdrawn)
        alerts.write(spells.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    _ingest(spark, source_dir, output, update, max_files_per_trigger)
    current = alerts.latest(spark)
    if current is None:
        return spark.createDataFrame([], IDLE_ALERT)
    return current.filter("stands").select(*SPELL, "alert_time", "resumed_time")

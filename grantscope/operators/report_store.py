"""The report bucket's version listing: retention tiers, run integrity and latest pointers.

Report keys follow ``iam-audit-reports/{account_name}/{run}/{file}``. Keys are parsed
with built-in regular expressions; versions of one key are ordered by a window over
that key only, which holds a handful of rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.columns import count_where, floor_days_between, micros, ts_lit

# A run file key: folder, account name without '/', run time, and one of the two report files.
RUN_FILE_PATTERN = (
    r"^iam-audit-reports/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})/"
    r"(full-report\.json|summary\.json)$"
)


def _run_parts(key: Column) -> dict[str, Column]:
    return {
        "account_name": F.regexp_extract(key, RUN_FILE_PATTERN, 1),
        "run_stamp": F.regexp_extract(key, RUN_FILE_PATTERN, 2),
        "file_name": F.regexp_extract(key, RUN_FILE_PATTERN, 3),
    }


def run_time(stamp: Column) -> Column:
    """The UTC instant of a run folder name such as 2024-04-01_00-00-00."""
    return F.try_to_timestamp(stamp, F.lit(config.RUN_TIME_PATTERN))


def report_retention(objects: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Tier or expiry of every stored version (delete markers excluded), by age and supersession."""
    rows = objects.dropDuplicates(["bucket", "object_key", "version_id"])
    newer_first = Window.partitionBy("bucket", "object_key").orderBy(
        F.col("last_modified").asc(), F.col("version_id").asc()
    )
    with_next = rows.withColumn("noncurrent_since", F.lead("last_modified").over(newer_first))
    age = floor_days_between(ts_lit(as_of), F.col("last_modified"))
    noncurrent_expired = F.col("noncurrent_since").isNotNull() & (
        micros(ts_lit(as_of)) - micros(F.col("noncurrent_since"))
        >= F.lit(config.NONCURRENT_EXPIRE_DAYS * 86_400_000_000)
    )
    tier = (
        F.when(noncurrent_expired | (F.col("age_days") >= config.EXPIRE_AFTER_DAYS), F.lit("EXPIRED"))
        .when(F.col("age_days") >= config.GLACIER_AFTER_DAYS, F.lit("GLACIER"))
        .when(F.col("age_days") >= config.STANDARD_IA_AFTER_DAYS, F.lit("STANDARD_IA"))
        .otherwise(F.lit("STANDARD"))
    )
    return (
        with_next.filter(~F.col("is_delete_marker"))
        .withColumn("age_days", age)
        .withColumn("tier", tier)
    )


def report_storage_by_class(retention: DataFrame) -> DataFrame:
    """Per bucket and tier: stored versions and bytes."""
    return retention.groupBy("bucket", "tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("object_versions"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def report_run_integrity(objects: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per stored run: whether both report files exist, versions stored, and a known account name.

    Folders whose name is not a valid time hold no run.
    """
    files = objects.filter(~F.col("is_delete_marker") & F.col("object_key").rlike(RUN_FILE_PATTERN)).withColumns(
        _run_parts(F.col("object_key"))
    )
    runs = files.groupBy("bucket", "account_name", "run_stamp").agg(
        (count_where(F.col("file_name") == F.lit(config.FULL_REPORT_FILE)) > 0).alias("has_full_report"),
        (count_where(F.col("file_name") == F.lit(config.SUMMARY_FILE)) > 0).alias("has_summary"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )
    names = accounts.select("account_name").distinct().withColumn("known_account", F.lit(True))
    return runs.filter(run_time(F.col("run_stamp")).isNotNull()).join(names, "account_name", "left").select(
        "bucket",
        "account_name",
        run_time(F.col("run_stamp")).alias("run_time"),
        "has_full_report",
        "has_summary",
        (F.col("has_full_report") & F.col("has_summary")).alias("complete"),
        "versions",
        F.coalesce(F.col("known_account"), F.lit(False)).alias("known_account"),
    )


def latest_pointer(objects: DataFrame) -> DataFrame:
    """Per bucket and account folder, the newest run whose two report files both exist."""
    newest = objects.groupBy("bucket", "object_key").agg(
        F.max_by(F.col("is_delete_marker"), F.struct("last_modified", "version_id")).alias("deleted")
    )
    files = newest.filter(~F.col("deleted") & F.col("object_key").rlike(RUN_FILE_PATTERN)).withColumns(
        _run_parts(F.col("object_key"))
    )
    runs = files.groupBy("bucket", "account_name", "run_stamp").agg(
        F.max(F.when(F.col("file_name") == F.lit(config.FULL_REPORT_FILE), F.col("object_key"))).alias("report"),
        F.max(F.when(F.col("file_name") == F.lit(config.SUMMARY_FILE), F.col("object_key"))).alias("summary"),
    )
    finished = runs.filter(
        F.col("report").isNotNull() & F.col("summary").isNotNull() & run_time(F.col("run_stamp")).isNotNull()
    )
    best = finished.groupBy("bucket", "account_name").agg(
        F.max_by(F.struct("report", "summary", "run_stamp"), F.col("run_stamp")).alias("run")
    )
    return best.select(
        "bucket",
        "account_name",
        F.col("run.report").alias("latest_report"),
        F.col("run.summary").alias("latest_summary"),
        run_time(F.col("run.run_stamp")).alias("generated_at"),
    )

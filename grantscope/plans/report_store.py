"""Jobs over the report bucket's version listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope import config
from grantscope.operators import report_store as R
from grantscope.sources.tables import Tables

RETENTION_COLUMNS = ["bucket", "object_key", "version_id", "last_modified", "noncurrent_since", "age_days", "tier"]


def report_retention(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The storage tier or expiry of every stored report version at as_of."""
    return R.report_retention(Tables(spark, root).report_objects, as_of).select(*RETENTION_COLUMNS)


def report_storage_by_class(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per bucket and tier: versions and bytes stored."""
    return R.report_storage_by_class(R.report_retention(Tables(spark, root).report_objects, as_of))


def report_run_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Every stored audit run, with whether its full report and summary both exist."""
    t = Tables(spark, root)
    return R.report_run_integrity(t.report_objects, t.accounts)


def latest_pointer(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket and account folder, the keys and time of the newest finished run."""
    return R.latest_pointer(Tables(spark, root).report_objects)

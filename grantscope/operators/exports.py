"""Export validation: missing listing pages, cut-off report pages, principals without reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import count_where

PRINCIPAL_KEY = ["account_id", "entity_arn"]


def missing_next_pages(pages: DataFrame) -> DataFrame:
    """Per account, distinct truncated pages whose following page is absent."""
    present = pages.select("account_id", F.col("page_no").alias("next_no")).distinct()
    truncated = pages.filter(F.col("is_truncated")).select(
        "account_id", "page_no", (F.col("page_no") + 1).alias("next_no")
    ).distinct()
    gaps = truncated.join(present, ["account_id", "next_no"], "left_anti")
    return gaps.groupBy("account_id").agg(F.countDistinct("page_no").cast("bigint").alias("missing"))


def truncated_jobs(job_pages: DataFrame) -> DataFrame:
    """Principals whose chosen report job has a truncated page without a following page."""
    present = job_pages.select(*PRINCIPAL_KEY, F.col("page_no").alias("next_no")).distinct()
    truncated = job_pages.filter(F.col("is_truncated")).select(
        *PRINCIPAL_KEY, (F.col("page_no") + 1).alias("next_no")
    )
    return truncated.join(present, PRINCIPAL_KEY + ["next_no"], "left_anti").select(*PRINCIPAL_KEY).distinct()


def export_completeness(
    accounts: DataFrame,
    role_pages: DataFrame,
    user_pages: DataFrame,
    audited: DataFrame,
    job_pages: DataFrame,
    access_reports: DataFrame,
) -> DataFrame:
    """Per account: missing role and user pages, cut-off report jobs and audited principals without a report."""
    ids = (
        accounts.select("account_id")
        .unionByName(role_pages.select("account_id"))
        .unionByName(user_pages.select("account_id"))
        .distinct()
    )
    cut = truncated_jobs(job_pages).withColumn("cut", F.lit(True))
    reported = access_reports.select(*PRINCIPAL_KEY).distinct().withColumn("reported", F.lit(True))
    per_principal = (
        audited.select(*PRINCIPAL_KEY)
        .join(cut, PRINCIPAL_KEY, "left")
        .join(reported, PRINCIPAL_KEY, "left")
        .groupBy("account_id")
        .agg(
            count_where(F.col("cut").isNotNull()).alias("truncated_reports"),
            count_where(F.col("reported").isNull()).alias("principals_without_report"),
        )
    )
    out = (
        ids.join(missing_next_pages(role_pages).withColumnRenamed("missing", "missing_role_pages"), "account_id", "left")
        .join(missing_next_pages(user_pages).withColumnRenamed("missing", "missing_user_pages"), "account_id", "left")
        .join(per_principal, "account_id", "left")
    )
    cols = ["missing_role_pages", "missing_user_pages", "truncated_reports", "principals_without_report"]
    return out.select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


class IncompleteExportError(RuntimeError):
    """Raised when an export has missing pages and the run is configured to fail on them."""


def check_listing_complete(completeness: DataFrame) -> None:
    """Fail when any listing page is missing (a bounded check: at most one row is fetched)."""
    bad = completeness.filter((F.col("missing_role_pages") > 0) | (F.col("missing_user_pages") > 0))
    first = bad.select("account_id").limit(1).collect()
    if first:
        raise IncompleteExportError(f"listing pages are missing, first account {first[0].account_id}")

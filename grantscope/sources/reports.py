"""Last-accessed report exports: choose each principal's job and unnest its services.

A principal may have several report jobs (an older failed or unfinished one and a newer
retry), and a job's service list may span several pages. Everything here is keyed by the
principal, ``(account_id, entity_arn)``: the exact-copy removal, the job choice and the
page offsets all run in the same hash partitioning, so the export is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRINCIPAL_KEY = ["account_id", "entity_arn"]


def chosen_job_pages(access_reports: DataFrame) -> DataFrame:
    """The pages of each principal's chosen job, exact repeated rows counted once.

    The chosen job has the latest ``job_creation_date``; ties go to the larger ``job_id``,
    a null id being the lowest. Adds ``service_offset``: how many services the job's earlier
    pages hold, so that a service's position in the whole job is offset + array position.
    """
    rows = access_reports.repartition(*PRINCIPAL_KEY).dropDuplicates()
    by_principal = Window.partitionBy(*PRINCIPAL_KEY)
    best = F.max(F.struct("job_creation_date", "job_id")).over(by_principal)
    chosen = rows.withColumn("_best", best).filter(
        (F.col("job_creation_date") == F.col("_best.job_creation_date"))
        & F.col("job_id").eqNullSafe(F.col("_best.job_id"))
    )
    n_services = F.when(F.col("services_last_accessed").isNull(), F.lit(0)).otherwise(
        F.size("services_last_accessed")
    )
    earlier_pages = by_principal.orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        chosen.drop("_best")
        .withColumn("n_services", n_services)
        .withColumn("service_offset", F.coalesce(F.sum("n_services").over(earlier_pages), F.lit(0)).cast("bigint"))
        .withColumn("page_rank", F.row_number().over(by_principal.orderBy("page_no")))
    )


def chosen_jobs(access_reports: DataFrame) -> DataFrame:
    """One row per principal with a report: its chosen job, read from the job's first page."""
    pages = chosen_job_pages(access_reports)
    return pages.filter(F.col("page_rank") == 1).select(
        "account_id",
        "entity_arn",
        "job_id",
        "job_status",
        F.col("error.Message").alias("error_message"),
        "client_error",
        "client_error_stage",
        "job_creation_date",
    )


def scan_last_accessed(access_reports: DataFrame) -> DataFrame:
    """One row per service entry of each principal's chosen job, fields as stored.

    ``service_pos`` is the 0-based position in the concatenation of the job's pages in
    ``page_no`` order. Rows are produced whatever the job status; the error rules decide
    later which principals use them.
    """
    pages = chosen_job_pages(access_reports)
    services = pages.select(
        "account_id",
        "entity_arn",
        "job_id",
        "service_offset",
        F.posexplode("services_last_accessed").alias("pos", "s"),
    )
    return services.select(
        "account_id",
        "entity_arn",
        "job_id",
        (F.col("service_offset") + F.col("pos")).cast("bigint").alias("service_pos"),
        F.col("s.ServiceName").alias("service_name"),
        F.col("s.ServiceNamespace").alias("service_namespace"),
        F.col("s.LastAuthenticated").alias("last_authenticated"),
        F.col("s.TotalAuthenticatedEntities").alias("total_authenticated_entities"),
    )

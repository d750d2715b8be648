"""The unused-access audit: filter principals, classify their services, summarise per account.

Working form: one row per (principal, granted service), keyed by
``(account_id, entity_arn, service_pos)``. Per-principal results group on
``(account_id, entity_arn)``; per-account results use partial (map-side) aggregation, so
an account holding a large share of all principals does not overload one task. Rankings
use ``row_number`` with a ``<= k`` filter, which Spark plans as a group limit applied
before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from grantscope import config
from grantscope.functions.columns import (
    count_where,
    days_before,
    floor_days_between,
    iso_text,
    micros,
    to_micros,
    ts_lit,
)

PRINCIPAL_KEY = ["account_id", "entity_arn"]

SERVICE_INFO = StructType(
    [
        StructField("service_name", StringType(), True),
        StructField("service_namespace", StringType(), True),
        StructField("total_authenticated_entities", LongType(), True),
        StructField("last_accessed", StringType(), True),
        StructField("days_since_access", LongType(), True),
        StructField("status", StringType(), True),
    ]
)

TOP_ENTITY = StructType(
    [
        StructField("entity_name", StringType(), True),
        StructField("entity_type", StringType(), True),
        StructField("unused_count", LongType(), True),
        StructField("never_accessed_count", LongType(), True),
    ]
)


# ---------------------------------------------------------------------------
# Principal filters
# ---------------------------------------------------------------------------

def exclude_service_linked(principals: DataFrame) -> DataFrame:
    """Drop roles under the service-linked path; roles without a path and all users stay."""
    is_role = F.col("entity_type") == F.lit("Role")
    linked = F.coalesce(F.col("path"), F.lit("")).startswith(config.SERVICE_LINKED_PATH_PREFIX)
    return principals.filter(~(is_role & linked))


def filter_name_prefix(principals: DataFrame, role_filter: str | None = None, user_filter: str | None = None) -> DataFrame:
    """Keep principals whose name starts with the literal, case-sensitive prefix of their type.

    ``None`` or an empty prefix keeps every principal of that type.
    """
    def keep(entity_type: str, prefix: str | None) -> Column:
        of_type = F.col("entity_type") == F.lit(entity_type)
        if not prefix:
            return of_type
        return of_type & F.coalesce(F.col("entity_name").startswith(F.lit(prefix)), F.lit(False))

    return principals.filter(keep("Role", role_filter) | keep("User", user_filter))


def select_entity_types(principals: DataFrame, audit_roles: bool = True, audit_users: bool = True) -> DataFrame:
    """Audit roles, users, both or neither."""
    types = [t for t, on in (("Role", audit_roles), ("User", audit_users)) if on]
    if not types:
        return principals.limit(0)
    return principals.filter(F.col("entity_type").isin(types))


def type_order(col: str = "entity_type") -> Column:
    """Roles sort before users."""
    return F.when(F.col(col) == F.lit("Role"), F.lit(0)).otherwise(F.lit(1))


# ---------------------------------------------------------------------------
# Service rows
# ---------------------------------------------------------------------------

def normalize_services(services: DataFrame) -> DataFrame:
    """Default missing service fields: name 'Unknown', namespace 'unknown', entity count 0."""
    return services.withColumns(
        {
            "service_name": F.coalesce(F.col("service_name"), F.lit(config.UNKNOWN_SERVICE_NAME)),
            "service_namespace": F.coalesce(F.col("service_namespace"), F.lit(config.UNKNOWN_SERVICE_NAMESPACE)),
            "total_authenticated_entities": F.coalesce(F.col("total_authenticated_entities"), F.lit(0).cast("bigint")),
        }
    )


def days_since_access(services: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Add ``days_since_access`` (floored whole days to ``as_of``) and ``last_accessed`` (ISO text)."""
    last = F.col("last_authenticated")
    return services.withColumns(
        {
            "last_accessed": iso_text(last),
            "days_since_access": F.when(last.isNull(), F.lit(None).cast("bigint")).otherwise(
                floor_days_between(ts_lit(as_of), last)
            ),
        }
    )


def access_status(last_authenticated: Column, as_of: datetime, threshold_days: Column) -> Column:
    """NEVER_ACCESSED without a time; UNUSED strictly before as_of minus the threshold; else USED."""
    cutoff = days_before(F.lit(to_micros(as_of)), threshold_days)
    return (
        F.when(last_authenticated.isNull(), F.lit(config.NEVER_ACCESSED))
        .when(micros(last_authenticated) < cutoff, F.lit(config.UNUSED))
        .otherwise(F.lit(config.USED))
    )


def account_thresholds(accounts: DataFrame, default_days: int = config.DEFAULT_THRESHOLD_DAYS) -> DataFrame:
    """Each account's threshold in days; accounts without one use ``default_days``."""
    return accounts.select(
        "account_id",
        F.coalesce(F.col("threshold_days"), F.lit(default_days)).cast("bigint").alias("threshold_days"),
    ).dropDuplicates(["account_id"])


# ---------------------------------------------------------------------------
# Errors and the principal-service pairing
# ---------------------------------------------------------------------------

def error_text(jobs_prefix: str = "") -> Column:
    """The error a principal gets from its chosen job; null for a completed job."""
    def c(name: str) -> Column:
        return F.col(f"{jobs_prefix}{name}")

    return (
        F.when(
            c("client_error").isNotNull(),
            F.when(c("client_error_stage") == F.lit("submit"), c("client_error")).otherwise(
                F.concat(F.lit(config.POLL_FAILED_PREFIX), c("client_error"))
            ),
        )
        .when(
            c("job_status") == F.lit("FAILED"),
            F.concat(
                F.lit(config.REPORT_FAILED_PREFIX),
                F.coalesce(c("error_message"), F.lit(config.REPORT_FAILED_DEFAULT)),
            ),
        )
        .when(c("job_status") == F.lit("COMPLETED"), F.lit(None).cast("string"))
        .otherwise(F.lit(config.REPORT_TIMED_OUT))
    )


def audit_errors(audited: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each audited principal with the error text of its chosen job (null when completed).

    A principal without any report row counts as timed out.
    """
    job_cols = jobs.select(
        *PRINCIPAL_KEY, "job_status", "error_message", "client_error", "client_error_stage"
    )
    return audited.join(job_cols, PRINCIPAL_KEY, "left").withColumn("error", error_text()).drop(
        "job_status", "error_message", "client_error", "client_error_stage"
    )


def with_thresholds(
    principals: DataFrame, accounts: DataFrame, default_days: int = config.DEFAULT_THRESHOLD_DAYS
) -> DataFrame:
    """Attach each principal's account threshold (``default_days`` when the account sets none)."""
    return principals.join(account_thresholds(accounts, default_days), "account_id", "left").withColumn(
        "threshold_days", F.coalesce(F.col("threshold_days"), F.lit(default_days).cast("bigint"))
    )


def pair_services(
    principals_with_errors: DataFrame, services: DataFrame, as_of: datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Audited principals left-joined to their classified services in one join.

    ``principals_with_errors`` carries ``error`` and ``threshold_days``. Services join only
    to principals without an error, so a principal with an error, or without services,
    keeps exactly one row with a null ``service_pos``. Both the classified services
    (rows with a ``service_pos``) and the per-principal counts derive from this one join.
    """
    right = days_since_access(services, as_of).drop("job_id")
    joined = principals_with_errors.alias("p").join(
        right.alias("s"),
        (F.col("p.account_id") == F.col("s.account_id"))
        & (F.col("p.entity_arn") == F.col("s.entity_arn"))
        & F.col("p.error").isNull(),
        "left",
    )
    status = F.when(
        F.col("s.service_pos").isNotNull(),
        access_status(F.col("s.last_authenticated"), as_of, F.col("p.threshold_days")),
    )
    return joined.select(
        "p.*",
        *[F.col(f"s.{c}") for c in right.columns if c not in PRINCIPAL_KEY],
        status.alias("status"),
    )


CLASSIFY_COLUMNS = [
    "account_id", "entity_arn", "service_pos", "service_name", "service_namespace",
    "total_authenticated_entities", "last_accessed", "days_since_access", "threshold_days", "status",
]


# ---------------------------------------------------------------------------
# Per-principal results
# ---------------------------------------------------------------------------

def entity_counts(pairs: DataFrame) -> DataFrame:
    """Per principal: services granted, used, unused (excluding never accessed) and never accessed.

    Rows with a null ``service_pos`` are principals without services and count nothing.
    """
    has_service = F.col("service_pos").isNotNull()
    status = F.col("status")
    return pairs.groupBy(*PRINCIPAL_KEY, "entity_type", "entity_name", "list_pos").agg(
        count_where(has_service).alias("total_services_granted"),
        count_where(has_service & (status == F.lit(config.USED))).alias("used_count"),
        count_where(has_service & (status == F.lit(config.UNUSED))).alias("unused_count"),
        count_where(has_service & (status == F.lit(config.NEVER_ACCESSED))).alias("never_accessed_count"),
    )


def entity_details(pairs: DataFrame, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per principal, the entity result: three status lists of service structs in service order.

    ``pairs`` is :func:`pair_services` output, so principals with an error or without
    services give empty lists. The lists of one principal are bounded by the number of
    services a policy can grant.
    """
    info = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVICE_INFO.fields])
    entry = F.when(F.col("service_pos").isNotNull(), F.struct(F.col("service_pos").alias("pos"), info.alias("info")))
    per_principal = pairs.groupBy(
        *PRINCIPAL_KEY, "entity_name", "entity_type", "list_pos", "threshold_days", "error"
    ).agg(F.array_sort(F.collect_list(entry)).alias("svc"))

    def of_status(status: str) -> Column:
        return F.transform(
            F.filter(F.col("svc"), lambda s: s["info"]["status"] == F.lit(status)), lambda s: s["info"]
        )

    return per_principal.select(
        *PRINCIPAL_KEY,
        "entity_name",
        "entity_type",
        "list_pos",
        iso_text(ts_lit(as_of)).alias("analysis_timestamp"),
        F.col("threshold_days").cast("bigint").alias("threshold_days"),
        F.size("svc").cast("bigint").alias("total_services_granted"),
        of_status(config.UNUSED).alias("unused_services"),
        of_status(config.USED).alias("used_services"),
        of_status(config.NEVER_ACCESSED).alias("never_accessed_services"),
        "error",
    )


# ---------------------------------------------------------------------------
# Per-account results
# ---------------------------------------------------------------------------

def account_keys(accounts: DataFrame, audited: DataFrame) -> DataFrame:
    """Every account id in the account table or among the audited principals."""
    return accounts.select("account_id").unionByName(audited.select("account_id")).distinct()


def score(prefix: str = "") -> Column:
    return F.col(f"{prefix}unused_count") + F.col(f"{prefix}never_accessed_count")


def _per_account_counts(counts: DataFrame) -> DataFrame:
    is_role = F.col("entity_type") == F.lit("Role")
    is_user = F.col("entity_type") == F.lit("User")
    flagged = score() > 0
    return counts.groupBy("account_id").agg(
        count_where(is_role).alias("total_roles_audited"),
        count_where(is_user).alias("total_users_audited"),
        count_where(is_role & flagged).alias("roles_with_unused_permissions"),
        count_where(is_user & flagged).alias("users_with_unused_permissions"),
        F.coalesce(F.sum(score()), F.lit(0)).cast("bigint").alias("total_unused_service_permissions"),
    )


SUMMARY_COUNTS = [
    "total_roles_audited",
    "total_users_audited",
    "roles_with_unused_permissions",
    "users_with_unused_permissions",
    "total_unused_service_permissions",
]


def account_counts(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """The five summary counts for every account key; accounts without principals get zeros."""
    joined = keys.join(_per_account_counts(counts), "account_id", "left")
    return joined.select(
        "account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COUNTS]
    )


def audited_counts(keys: DataFrame, counts: DataFrame) -> DataFrame:
    return account_counts(keys, counts).select("account_id", "total_roles_audited", "total_users_audited")


def entities_with_unused(keys: DataFrame, counts: DataFrame) -> DataFrame:
    return account_counts(keys, counts).select(
        "account_id", "roles_with_unused_permissions", "users_with_unused_permissions"
    )


def total_unused_permissions(keys: DataFrame, counts: DataFrame) -> DataFrame:
    return account_counts(keys, counts).select("account_id", "total_unused_service_permissions")


def top_unused_entities(counts: DataFrame, k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """Per account, the k principals with the highest unused + never-accessed score.

    Ties: roles first, then listing order, then ARN. Principals scoring zero are never ranked.
    """
    order = Window.partitionBy("account_id").orderBy(
        F.desc(score()), type_order(), F.col("list_pos").asc_nulls_last(), F.col("entity_arn")
    )
    ranked = counts.filter(score() > 0).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.filter(F.col("rank") <= k).select(
        "account_id", "rank", "entity_arn", "entity_name", "entity_type", "unused_count", "never_accessed_count"
    )


def recommendation(total: Column, roles: Column, users: Column) -> Column:
    return F.format_string(config.RECOMMENDATION_TEMPLATE, total, roles, users)


def recommendation_text(summary_counts: DataFrame) -> DataFrame:
    return summary_counts.select(
        "account_id",
        recommendation(
            F.col("total_unused_service_permissions"),
            F.col("roles_with_unused_permissions"),
            F.col("users_with_unused_permissions"),
        ).alias("recommendation"),
    )


def audit_summary(keys: DataFrame, counts: DataFrame, k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """Per account: the five counts, the top list (at most k entries) and the recommendation."""
    summary = account_counts(keys, counts)
    top = top_unused_entities(counts, k).groupBy("account_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "rank",
                    F.struct("entity_name", "entity_type", "unused_count", "never_accessed_count").alias("e"),
                )
            )
        ).alias("top")
    )
    empty_top = F.array().cast(ArrayType(TOP_ENTITY))
    return summary.join(top, "account_id", "left").select(
        "account_id",
        *SUMMARY_COUNTS,
        F.coalesce(F.transform(F.col("top"), lambda t: t["e"]), empty_top).alias(
            "top_entities_with_unused_permissions"
        ),
        recommendation(
            F.col("total_unused_service_permissions"),
            F.col("roles_with_unused_permissions"),
            F.col("users_with_unused_permissions"),
        ).alias("recommendation"),
    )


def org_top_unused_principals(counts: DataFrame, k: int = config.DEFAULT_ORG_TOP_K) -> DataFrame:
    """The k principals with the highest score across all accounts (a distributed top-k)."""
    order = [
        F.desc(score()),
        F.col("account_id"),
        type_order(),
        F.col("list_pos").asc_nulls_last(),
        F.col("entity_arn"),
    ]
    top = counts.filter(score() > 0).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select(
        "rank", "account_id", "entity_arn", "entity_type", "entity_name", "unused_count", "never_accessed_count"
    )


def unused_grants_by_service(classified: DataFrame) -> DataFrame:
    """Per account and namespace, how many principals use, leave unused or never touch it."""
    status = F.col("status")
    return classified.groupBy("account_id", "service_namespace").agg(
        count_where(status == F.lit(config.USED)).alias("used"),
        count_where(status == F.lit(config.UNUSED)).alias("unused"),
        count_where(status == F.lit(config.NEVER_ACCESSED)).alias("never_accessed"),
    )

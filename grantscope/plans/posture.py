"""The security dashboard: one row per account that brings the other jobs' results together."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.columns import ts_lit
from grantscope.operators import audit as A
from grantscope.plans import activity, compliance, policies
from grantscope.plans.audit import AuditRun
from grantscope.session import scratch_path


def security_posture(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                     output: str | None = None) -> DataFrame:
    """Per account: unused access, dormant and administrator principals, outside access, failed rules,
    stale keys and use of the root identity.

    The rows are written to ``output`` (default: a new folder under the checkpoint root) as a
    table with one folder per as_of; a rerun replaces its own folder only. Returns them read back.
    """
    run = AuditRun(spark, root, as_of=as_of)
    audited = run.counts()
    audit = A.account_counts(run.account_keys(audited), audited).select(
        "account_id",
        F.col("total_unused_service_permissions").alias("unused_permissions"),
        (F.col("roles_with_unused_permissions") + F.col("users_with_unused_permissions")).alias("principals_with_unused"),
    )
    outside = policies.external_access_review(spark, root, as_of=as_of).filter("status = 'ACTIVE'")
    failed = compliance.conformance_pack(spark, root, as_of).filter("compliance = 'NON_COMPLIANT'")
    one = F.lit(1)
    counted = {
        "dormant_principals": (activity.dormant_principals(spark, root, as_of), one),
        "admin_principals": (policies.admin_equivalent_principals(spark, root), one),
        "external_findings": (outside, one),
        "failed_rules": (failed, one),
        "stale_keys": (compliance.stale_access_keys(spark, root, as_of), one),
        "root_events": (activity.root_activity(spark, root), F.col("event_count")),
    }
    # One list of (account, measure, value), so that a single aggregation counts all measures.
    values = reduce(DataFrame.unionByName, [
        rows.select("account_id", F.lit(name).alias("measure"), value.cast("bigint").alias("value"))
        for name, (rows, value) in counted.items()
    ])
    measures = values.groupBy("account_id").pivot("measure", list(counted)).sum("value")
    names = ["unused_permissions", "principals_with_unused", *counted]
    posture = (
        run.t.accounts.join(audit, "account_id", "left").join(measures, "account_id", "left")
        .select("account_id", ts_lit(as_of).alias("as_of"), "account_name", "environment",
                *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names])
    )
    path = output or scratch_path(spark, "security-posture")
    folder = f"{path}/snapshot={as_of.astimezone(timezone.utc):%Y-%m-%d_%H-%M-%S}"
    posture.write.mode("overwrite").parquet(folder)
    return spark.read.schema(posture.schema).parquet(folder)

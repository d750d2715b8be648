"""Policy jobs: statements, grants, external access review and trust graphs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.columns import ts_lit
from grantscope.operators import escalation, graphs, redundancy
from grantscope.operators import policies as X
from grantscope.plans.audit import AuditRun
from grantscope.session import scratch_path
from grantscope.sources.tables import Tables


def parsed_documents(spark: SparkSession, root: str) -> DataFrame:
    return X.parse_documents(Tables(spark, root).policy_documents)


def statements(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    return X.policy_statements(X.parse_documents(Tables(spark, root).policy_documents, distinct))


def policy_statements(spark: SparkSession, root: str) -> DataFrame:
    """One row per statement of every valid policy document."""
    return statements(spark, root).select(*X.STATEMENT_COLUMNS)


def invalid_policy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that cannot be parsed as a policy, with their source fields."""
    return X.invalid_policy_documents(parsed_documents(spark, root))


def granted_services(spark: SparkSession, root: str) -> DataFrame:
    """Per role or user, the distinct service namespaces its identity policies allow."""
    return X.granted_services(statements(spark, root, distinct=False))


def external_access_findings(spark: SparkSession, root: str, scope: str = "ACCOUNT") -> DataFrame:
    """Trust and resource grants to everyone or to principals outside the account (or organisation)."""
    return X.external_access_findings(statements(spark, root, distinct=False), Tables(spark, root).accounts, scope)


def archive_findings(spark: SparkSession, root: str) -> DataFrame:
    """The same-account archive rule over every AWS principal of trust and resource grants."""
    return X.archive_findings(statements(spark, root, distinct=False))


REVIEW_COLUMNS = [
    "account_id", "attached_to", "policy_kind", "policy_name", "statement_pos", "principal_aws",
    "external_account", "is_public", "status", "reviewed_at",
]


def external_access_review(spark: SparkSession, root: str, scope: str = "ACCOUNT",
                           as_of: datetime = config.DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Parse policies, find external grants, apply the archive rule and publish the findings.

    Writes two Parquet tables under ``output`` (default: a new folder under the checkpoint
    root): ``quarantine`` with the invalid documents and ``findings``, each with one folder
    per review. Rerunning the same as_of replaces that review's folders, also when nothing is
    found any more, and leaves other reviews untouched. Returns the findings read back.
    """
    out = output or scratch_path(spark, "external-access-review")
    t = Tables(spark, root)
    review = f"review={as_of.astimezone(timezone.utc):%Y-%m-%d_%H-%M-%S}"
    parsed = X.parse_documents(t.policy_documents).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        X.invalid_policy_documents(parsed).withColumn("reviewed_at", ts_lit(as_of)).write.mode("overwrite").parquet(
            f"{out}/quarantine/{review}"
        )
        findings = X.archive_status(X.external_access_findings(X.policy_statements(parsed), t.accounts, scope))
        reviewed = findings.withColumn("reviewed_at", ts_lit(as_of)).select(*REVIEW_COLUMNS)
        reviewed.write.mode("overwrite").parquet(f"{out}/findings/{review}")
    finally:
        parsed.unpersist()
    return spark.read.schema(reviewed.schema).parquet(f"{out}/findings/{review}")


def public_resource_policies(spark: SparkSession, root: str) -> DataFrame:
    """Resources whose policy allows anyone without a condition."""
    return X.public_resource_policies(statements(spark, root))


def admin_equivalent_principals(spark: SparkSession, root: str) -> DataFrame:
    """Roles and users whose identity policies allow every action on every resource."""
    return X.admin_equivalent_principals(statements(spark, root, distinct=False))


def trust_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Every role reachable from each principal by a chain of allowed role assumptions."""
    return graphs.transitive_closure(X.trust_edges(statements(spark, root, distinct=False)))


def cross_account_trust_components(spark: SparkSession, root: str) -> DataFrame:
    """Member accounts grouped into components linked by cross-account trust or resource grants."""
    t = Tables(spark, root)
    links = X.account_links(statements(spark, root, distinct=False), t.accounts)
    nodes = t.accounts.select(F.col("account_id").alias("node")).distinct()
    labels = graphs.connected_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account_id"), F.col("label").alias("component_id"), "component_size"
    )


def admin_escalation_paths(spark: SparkSession, root: str) -> DataFrame:
    """Principals that can gain administrator rights by assuming roles, with the shortest chain."""
    parsed = statements(spark, root, distinct=False)
    return escalation.admin_escalation_paths(parsed, X.admin_equivalent_principals(parsed))


def removable_policy_services(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Services that each identity policy can lose, since none of its principals uses them."""
    used = F.when(F.col("status") == config.USED, F.col("service_namespace"))
    usage = AuditRun(spark, root, as_of=as_of).pairs().groupBy("account_id", "entity_arn").agg(
        F.max(F.col("error").isNull()).alias("is_known"), F.collect_set(used).alias("used")
    )
    return X.removable_policy_services(Tables(spark, root).policy_documents, usage)


def redundant_policy_statements(spark: SparkSession, root: str) -> DataFrame:
    """Allow statements that another statement of the same principal fully covers."""
    return redundancy.redundant_statements(statements(spark, root))


def trust_choke_points(spark: SparkSession, root: str) -> DataFrame:
    """Roles that every path to administrator rights passes through: the trust policies to tighten first."""
    parsed = statements(spark, root, distinct=False)
    admins, assumptions = X.admin_equivalent_principals(parsed), escalation.Assumptions(parsed)
    return escalation.choke_points(escalation.admin_escalation_paths(parsed, admins, assumptions), admins, assumptions)


def outside_attack_paths(spark: SparkSession, root: str) -> DataFrame:
    """What each outside account, or anyone, can reach through trust policies, up to administrator rights."""
    parsed = statements(spark, root, distinct=False)
    findings = X.external_access_findings(parsed, Tables(spark, root).accounts, "ORGANIZATION")
    return escalation.outside_attack_paths(findings, X.admin_equivalent_principals(parsed), escalation.Assumptions(parsed))

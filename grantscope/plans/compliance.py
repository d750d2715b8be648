"""The five-rule compliance pack and the access-key checks over exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope import config
from grantscope.operators import compliance as C
from grantscope.session import scratch_path
from grantscope.sources import listings
from grantscope.sources.tables import Tables


def _settings(t: Tables) -> DataFrame:
    return C.settings_per_account(t.accounts, t.account_settings)


def _users(t: Tables) -> DataFrame:
    return listings.scan_users(t.user_pages, t.accounts)


def rule_password_policy(spark: SparkSession, root: str, min_length: int | None = None,
                         require_symbols: bool | None = None, require_numbers: bool | None = None,
                         require_uppercase: bool | None = None, require_lowercase: bool | None = None) -> DataFrame:
    """Per account: a password policy exists and meets the requirements that are set."""
    t = Tables(spark, root)
    return C.rule_password_policy(
        _settings(t), min_length=min_length, require_symbols=require_symbols, require_numbers=require_numbers,
        require_uppercase=require_uppercase, require_lowercase=require_lowercase,
    )


def rule_root_mfa(spark: SparkSession, root: str) -> DataFrame:
    """Per account: the root user has MFA enabled."""
    return C.rule_root_mfa(_settings(Tables(spark, root)))


def rule_root_access_key(spark: SparkSession, root: str) -> DataFrame:
    """Per account: the root user has no access key."""
    return C.rule_root_access_key(_settings(Tables(spark, root)))


def rule_user_no_policies(spark: SparkSession, root: str) -> DataFrame:
    """Per listed user: no identity policy is attached directly."""
    t = Tables(spark, root)
    return C.rule_user_no_policies(_users(t), t.policy_documents)


def rule_access_keys_rotated(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                             max_age_days: int = config.DEFAULT_MAX_KEY_AGE_DAYS) -> DataFrame:
    """Per active access key: created at most max_age_days before as_of."""
    return C.rule_access_keys_rotated(Tables(spark, root).access_keys, as_of, max_age_days)


def pack_evaluations(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Every resource evaluation of the five rules with their default parameters."""
    t = Tables(spark, root)
    settings = _settings(t)
    parts = [
        C.rule_password_policy(settings),
        C.rule_user_no_policies(_users(t), t.policy_documents),
        C.rule_access_keys_rotated(t.access_keys, as_of),
        C.rule_root_mfa(settings),
        C.rule_root_access_key(settings),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conformance_pack(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                     evaluations_path: str | None = None) -> DataFrame:
    """Per account and rule: resources evaluated, failures and the rule's outcome.

    The per-resource evaluations are first written as a Parquet table (partitioned by
    rule) at ``evaluations_path``, by default a new folder under the checkpoint root, and
    the pack is aggregated from that table.
    """
    path = evaluations_path or scratch_path(spark, "conformance-evaluations")
    pack_evaluations(spark, root, as_of).write.mode("overwrite").partitionBy("rule_name").parquet(path)
    written = spark.read.parquet(path).select(*C.RULE_COLUMNS)
    return C.conformance_pack(written).select(
        "account_id", "rule_name", "resources_evaluated", "non_compliant_resources", "compliance"
    )


def compliance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per account and settings snapshot: the three account-level rules, and whether any changed."""
    return C.compliance_trend(Tables(spark, root).account_settings)


def stale_access_keys(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF,
                      idle_days: int = 90) -> DataFrame:
    """Active keys idle for idle_days (or never used and that old)."""
    return C.stale_access_keys(Tables(spark, root).access_keys, as_of, idle_days)


def orphan_access_keys(spark: SparkSession, root: str) -> DataFrame:
    """Access keys whose owner is not in the user listing."""
    t = Tables(spark, root)
    return C.orphan_access_keys(t.access_keys, _users(t))

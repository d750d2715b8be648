"""Compliance rules over identity settings, users, policies and access keys.

Each rule returns ``(account_id, rule_name, resource_id, compliance)`` with compliance
``COMPLIANT`` or ``NON_COMPLIANT``; a setting that is missing never passes. The pack
aggregates per account and rule with a partial aggregate, so no account's rows gather in
one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope import config
from grantscope.functions.columns import count_where, days_before, floor_days_between, micros, to_micros, ts_lit

RULE_COLUMNS = ["account_id", "rule_name", "resource_id", "compliance"]


def outcome(passes: Column) -> Column:
    """COMPLIANT only when ``passes`` is true; false and null are NON_COMPLIANT."""
    return F.when(F.coalesce(passes, F.lit(False)), F.lit(config.COMPLIANT)).otherwise(F.lit(config.NON_COMPLIANT))


def latest_settings(account_settings: DataFrame) -> DataFrame:
    """Each account's newest settings snapshot (rows equal in account and time are copies)."""
    fields = [c for c in account_settings.columns if c != "account_id"]
    return account_settings.groupBy("account_id").agg(
        F.max_by(F.struct(*fields), F.col("captured_at")).alias("s")
    ).select("account_id", "s.*")


def settings_per_account(accounts: DataFrame, account_settings: DataFrame) -> DataFrame:
    """One row per account in the account table or the settings; absent settings are null."""
    ids = accounts.select("account_id").unionByName(account_settings.select("account_id")).distinct()
    return ids.join(latest_settings(account_settings), "account_id", "left")


def password_policy_passes(
    min_length: int | None = None,
    require_symbols: bool | None = None,
    require_numbers: bool | None = None,
    require_uppercase: bool | None = None,
    require_lowercase: bool | None = None,
) -> Column:
    policy = F.col("password_policy")
    cond = policy.isNotNull()
    if min_length is not None:
        cond = cond & (policy["MinimumPasswordLength"] >= F.lit(min_length))
    for flag, field in (
        (require_symbols, "RequireSymbols"),
        (require_numbers, "RequireNumbers"),
        (require_uppercase, "RequireUppercaseCharacters"),
        (require_lowercase, "RequireLowercaseCharacters"),
    ):
        if flag:
            cond = cond & (policy[field] == F.lit(True))
    return cond


def root_mfa_passes() -> Column:
    return F.col("account_mfa_enabled") == F.lit(1)


def root_access_key_passes() -> Column:
    return F.col("account_access_keys_present") == F.lit(0)


def _account_rule(settings: DataFrame, rule_name: str, passes: Column) -> DataFrame:
    return settings.select(
        "account_id",
        F.lit(rule_name).alias("rule_name"),
        F.col("account_id").alias("resource_id"),
        outcome(passes).alias("compliance"),
    )


def rule_password_policy(settings: DataFrame, **requirements) -> DataFrame:
    """A password policy exists and meets every requirement that is set."""
    return _account_rule(settings, config.RULE_PASSWORD_POLICY, password_policy_passes(**requirements))


def rule_root_mfa(settings: DataFrame) -> DataFrame:
    """The root user has MFA enabled."""
    return _account_rule(settings, config.RULE_ROOT_MFA, root_mfa_passes())


def rule_root_access_key(settings: DataFrame) -> DataFrame:
    """The root user has no access key."""
    return _account_rule(settings, config.RULE_ROOT_ACCESS_KEY, root_access_key_passes())


def rule_user_no_policies(users: DataFrame, policy_documents: DataFrame) -> DataFrame:
    """A listed user has no identity policy attached directly to it."""
    attached = (
        policy_documents.filter(F.col("policy_kind") == F.lit("identity"))
        .select(F.col("attached_to").alias("entity_arn"))
        .distinct()
        .withColumn("has_policy", F.lit(True))
    )
    return users.join(attached, "entity_arn", "left").select(
        "account_id",
        F.lit(config.RULE_USER_NO_POLICIES).alias("rule_name"),
        F.col("entity_arn").alias("resource_id"),
        outcome(F.col("has_policy").isNull()).alias("compliance"),
    )


def distinct_keys(access_keys: DataFrame) -> DataFrame:
    """Access keys once each; rows with the same key id are copies."""
    return access_keys.dropDuplicates(["access_key_id"])


def rule_access_keys_rotated(
    access_keys: DataFrame,
    as_of: datetime = config.DEFAULT_AS_OF,
    max_age_days: int = config.DEFAULT_MAX_KEY_AGE_DAYS,
) -> DataFrame:
    """An active key was created at most ``max_age_days`` before ``as_of``; inactive keys are skipped."""
    cutoff = days_before(F.lit(to_micros(as_of)), F.lit(max_age_days))
    active = distinct_keys(access_keys).filter(F.col("status") == F.lit("Active"))
    return active.select(
        "account_id",
        F.lit(config.RULE_ACCESS_KEYS_ROTATED).alias("rule_name"),
        F.col("access_key_id").alias("resource_id"),
        outcome(micros(F.col("create_date")) >= cutoff).alias("compliance"),
    )


def conformance_pack(evaluations: DataFrame) -> DataFrame:
    """Per account and rule: resources evaluated, how many fail, and the rule's overall outcome."""
    failing = F.col("compliance") == F.lit(config.NON_COMPLIANT)
    per_rule = evaluations.groupBy("account_id", "rule_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("resources_evaluated"),
        count_where(failing).alias("non_compliant_resources"),
    )
    return per_rule.withColumn("compliance", outcome(F.col("non_compliant_resources") == 0))


def compliance_trend(account_settings: DataFrame) -> DataFrame:
    """The three account-level rules on every settings snapshot, and whether they changed."""
    snapshots = account_settings.dropDuplicates(["account_id", "captured_at"])
    evaluated = snapshots.select(
        "account_id",
        "captured_at",
        outcome(password_policy_passes()).alias("password_policy"),
        outcome(root_mfa_passes()).alias("root_mfa"),
        outcome(root_access_key_passes()).alias("root_access_key"),
    )
    previous = Window.partitionBy("account_id").orderBy("captured_at")
    changed = F.lit(False)
    for c in ("password_policy", "root_mfa", "root_access_key"):
        changed = changed | (F.lag(c).over(previous) != F.col(c))
    return evaluated.withColumn("changed", F.coalesce(changed, F.lit(False)))


def stale_access_keys(
    access_keys: DataFrame,
    as_of: datetime = config.DEFAULT_AS_OF,
    idle_days: int = 90,
) -> DataFrame:
    """Active keys unused for ``idle_days``, or never used and older than that."""
    cutoff = days_before(F.lit(to_micros(as_of)), F.lit(idle_days))
    last_used = F.col("last_used_date")
    stale = (last_used.isNull() & (micros(F.col("create_date")) < cutoff)) | (micros(last_used) < cutoff)
    keys = distinct_keys(access_keys).filter((F.col("status") == F.lit("Active")) & stale)
    idle_since = F.coalesce(last_used, F.col("create_date"))
    return keys.select(
        "access_key_id",
        "account_id",
        "user_arn",
        "create_date",
        "last_used_date",
        idle_since.alias("idle_since"),
        floor_days_between(ts_lit(as_of), idle_since).alias("days_idle"),
    )


def orphan_access_keys(access_keys: DataFrame, users: DataFrame) -> DataFrame:
    """Keys whose owner ARN is not among the listed users."""
    listed = users.select(F.col("entity_arn").alias("user_arn")).distinct()
    return distinct_keys(access_keys).join(listed, "user_arn", "left_anti").select(
        "access_key_id", "account_id", "user_name", "user_arn", "status", "create_date"
    )

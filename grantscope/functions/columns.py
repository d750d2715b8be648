"""Scalar column helpers: time arithmetic, ISO text, ARN parsing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000

# Account id named by a principal: a bare 12-digit id, or the id inside an IAM or STS ARN.
_BARE_ACCOUNT = r"^[0-9]{12}$"
_ARN_ACCOUNT = r"^arn:aws:(?:iam|sts)::([0-9]{12})"
# Role or user ARN that can take part in role assumption chains.
_ROLE_OR_USER_ARN = r"^arn:aws:iam::[0-9]{12}:(?:role|user)/.+"


def to_micros(value: datetime) -> int:
    """Microseconds since the epoch of an aware (or UTC-naive) datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value: datetime) -> Column:
    """A timestamp literal independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def micros(col: Column) -> Column:
    return F.unix_micros(col)


def floor_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (one hour ahead gives -1)."""
    return F.floor((micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def days_before(as_of_micros: Column, days: Column) -> Column:
    """``as_of - days`` in epoch microseconds, for exact comparisons against timestamps."""
    return as_of_micros - days.cast("bigint") * F.lit(MICROS_PER_DAY)


def iso_text(ts: Column) -> Column:
    """ISO-8601 text in UTC: seconds, a six-digit fraction only when non-zero, then +00:00."""
    frac = F.pmod(micros(ts), F.lit(MICROS_PER_SECOND))
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
            F.lit("+00:00"),
        )
    )


def run_stamp(ts: Column) -> Column:
    """The run folder name of a report time, e.g. 2024-04-01_00-00-00."""
    return F.date_format(ts, "yyyy-MM-dd_HH-mm-ss")


def named_account(principal: Column) -> Column:
    """The account a principal names, or null when it names none."""
    arn_id = F.regexp_extract(principal, _ARN_ACCOUNT, 1)
    return (
        F.when(principal.rlike(_BARE_ACCOUNT), principal)
        .when(arn_id != "", arn_id)
        .otherwise(F.lit(None).cast("string"))
    )


def is_role_or_user_arn(principal: Column) -> Column:
    return principal.rlike(_ROLE_OR_USER_ARN)


def namespace_of_source(event_source: Column) -> Column:
    """Service namespace of an API endpoint host, e.g. s3.amazonaws.com -> s3."""
    return F.substring_index(F.lower(event_source), ".", 1)


def namespace_of_action(action: Column) -> Column:
    """Service namespace of a policy action, e.g. S3:GetObject -> s3; '*' stays '*'."""
    return F.lower(F.substring_index(action, ":", 1))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, zero for an empty group."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

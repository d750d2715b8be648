"""Compliance rules on small hand-built settings (made-up account ids): requirements, nulls, latest snapshot."""

from datetime import datetime, timezone

from grantscope import schemas
from grantscope.operators import compliance as C

T1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def policy(length, symbols=True, numbers=None):
    return {"MinimumPasswordLength": length, "RequireSymbols": symbols, "RequireNumbers": numbers,
            "RequireUppercaseCharacters": True, "RequireLowercaseCharacters": False,
            "AllowUsersToChangePassword": True, "ExpirePasswords": False, "MaxPasswordAge": None,
            "PasswordReusePrevention": None}


def test_password_requirements_and_latest_snapshot(spark):
    rows = [
        ("000000000001", T1, 1, 0, None),             # older snapshot without a policy
        ("000000000001", T2, 1, 0, policy(14)),       # newest snapshot decides
        ("000000000002", T2, 0, 1, policy(8, symbols=False)),
        ("000000000003", T2, None, None, policy(None)),
    ]
    settings_rows = [dict(zip(["account_id", "captured_at", "account_mfa_enabled", "account_access_keys_present",
                               "password_policy"], r)) for r in rows]
    accounts = spark.createDataFrame(
        [{"account_id": "000000000004", "account_name": "no-settings"}], "account_id string, account_name string")
    settings = C.settings_per_account(accounts, spark.createDataFrame(settings_rows, schemas.ACCOUNT_SETTINGS))

    def outcome(df):
        return {r.account_id: r.compliance for r in df.collect()}

    assert outcome(C.rule_password_policy(settings)) == {
        "000000000001": "COMPLIANT", "000000000002": "COMPLIANT", "000000000003": "COMPLIANT",
        "000000000004": "NON_COMPLIANT"}
    assert outcome(C.rule_password_policy(settings, min_length=12, require_symbols=True)) == {
        "000000000001": "COMPLIANT", "000000000002": "NON_COMPLIANT", "000000000003": "NON_COMPLIANT",
        "000000000004": "NON_COMPLIANT"}
    assert outcome(C.rule_password_policy(settings, require_numbers=True))["000000000001"] == "NON_COMPLIANT"
    assert outcome(C.rule_root_mfa(settings)) == {
        "000000000001": "COMPLIANT", "000000000002": "NON_COMPLIANT", "000000000003": "NON_COMPLIANT",
        "000000000004": "NON_COMPLIANT"}
    assert outcome(C.rule_root_access_key(settings)) == {
        "000000000001": "COMPLIANT", "000000000002": "NON_COMPLIANT", "000000000003": "NON_COMPLIANT",
        "000000000004": "NON_COMPLIANT"}
    trend = C.compliance_trend(spark.createDataFrame(settings_rows, schemas.ACCOUNT_SETTINGS)).collect()
    changed = {(r.account_id, r.captured_at.month): r.changed for r in trend}
    assert changed[("000000000001", 1)] is False and changed[("000000000001", 2)] is True
    assert changed[("000000000002", 2)] is False


def test_stale_and_rotated_key_boundaries(spark):
    from datetime import timedelta

    as_of = datetime(2024, 4, 1, tzinfo=timezone.utc)
    edge = as_of - timedelta(days=90)

    def key(kid, status, created, used):
        return {"access_key_id": kid, "account_id": "000000000001", "user_name": "u", "user_arn": "arn:u",
                "status": status, "create_date": created, "last_used_date": used, "last_used_service": None,
                "last_used_region": None}

    rows = [
        key("AKIA0EXACT", "Active", edge - timedelta(days=10), edge),                      # used exactly 90 days ago
        key("AKIA1OLDER", "Active", edge - timedelta(days=10), edge - timedelta(microseconds=1)),
        key("AKIA2NEVER", "Active", edge - timedelta(microseconds=1), None),
        key("AKIA3FRESH", "Active", edge, None),
        key("AKIA4OFF", "Inactive", edge - timedelta(days=400), None),
        key("AKIA1OLDER", "Active", edge - timedelta(days=10), edge - timedelta(microseconds=1)),  # repeated row
    ]
    keys = spark.createDataFrame(rows, schemas.ACCESS_KEYS)
    stale = {r.access_key_id: r.days_idle for r in C.stale_access_keys(keys, as_of).collect()}
    assert stale == {"AKIA1OLDER": 90, "AKIA2NEVER": 90}
    rotated = {r.resource_id: r.compliance for r in C.rule_access_keys_rotated(keys, as_of).collect()}
    assert rotated == {"AKIA0EXACT": "NON_COMPLIANT", "AKIA1OLDER": "NON_COMPLIANT",
                       "AKIA2NEVER": "NON_COMPLIANT", "AKIA3FRESH": "COMPLIANT"}

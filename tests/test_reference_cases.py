"""The audit's behaviour on small hand-built exports: classification, filters, errors, summary, edges.

All names, ids and times here are made up for the tests.
"""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from grantscope import schemas
from grantscope.plans import audit as P
from grantscope.plans import report_store as RS

AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)
CREATED = datetime(2023, 1, 1, tzinfo=timezone.utc)
ACCT = "000000000001"


def role(name, path="/", account=ACCT):
    return {"Path": path, "RoleName": name, "RoleId": "R" + name, "Arn": f"arn:aws:iam::{account}:role/{name}",
            "CreateDate": CREATED, "Description": None, "MaxSessionDuration": 3600}


def user(name, path="/", account=ACCT):
    return {"Path": path, "UserName": name, "UserId": "U" + name, "Arn": f"arn:aws:iam::{account}:user/{name}",
            "CreateDate": CREATED, "PasswordLastUsed": None}


def service(ns, last=None, name=None):
    return {"ServiceName": name or ns.upper(), "ServiceNamespace": ns, "LastAuthenticated": last,
            "LastAuthenticatedEntity": None, "LastAuthenticatedRegion": None,
            "TotalAuthenticatedEntities": 1 if last else 0}


def report(arn, services, status="COMPLETED", message=None, account=ACCT, job="job-1", page=0, truncated=False):
    return {"job_id": job, "account_id": account, "entity_arn": arn, "job_type": "SERVICE_LEVEL",
            "job_status": status, "job_creation_date": CREATED, "job_completion_date": CREATED,
            "page_no": page, "is_truncated": truncated,
            "error": {"Message": message, "Code": None} if status == "FAILED" else None,
            "services_last_accessed": services, "client_error": None, "client_error_stage": None,
            "exported_at": CREATED}


def account(account_id=ACCT, name="test-account", threshold=None):
    return {"account_id": account_id, "account_name": name, "environment": None, "org_unit_id": "ou",
            "status": "ACTIVE", "joined_at": CREATED, "threshold_days": threshold, "reports_bucket": None,
            "notifications_enabled": None}


def make_exports(spark, roles=(), users=(), reports=(), accounts=None):
    """Write a small export folder; each listing is one page per account."""
    root = tempfile.mkdtemp(prefix="exports-")
    accounts = accounts or [account()]

    def pages(items, key):
        by_account = {}
        for it in items:
            by_account.setdefault(it["Arn"].split(":")[4], []).append(it)
        return [{"account_id": a, "page_no": 0, "fetched_at": CREATED, "is_truncated": False, "marker": None,
                 key: els} for a, els in by_account.items()]

    tables = {
        "accounts": accounts,
        "role_pages": pages(roles, "Roles"),
        "user_pages": pages(users, "Users"),
        "access_reports": list(reports),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def summary_row(spark, root, **kw):
    [row] = [r for r in P.audit_summary(spark, root, **kw).collect() if r.account_id == ACCT]
    return row


def test_old_access_is_unused_and_null_is_never_accessed(spark):
    r = role("test-role")
    root = make_exports(spark, roles=[r], reports=[report(r["Arn"], [
        service("s3", AS_OF - timedelta(days=100)), service("ec2", None)])])
    [d] = P.entity_details(spark, root).collect()
    assert [s.service_namespace for s in d.unused_services] == ["s3"]
    assert [s.service_namespace for s in d.never_accessed_services] == ["ec2"]
    assert d.used_services == [] and d.error is None and d.total_services_granted == 2
    assert d.unused_services[0].days_since_access == 100
    assert d.unused_services[0].last_accessed == "2023-12-23T00:00:00+00:00"
    assert d.never_accessed_services[0].last_accessed is None and d.never_accessed_services[0].days_since_access is None


def test_service_linked_role_is_not_audited(spark):
    r = role("AWSServiceRoleForConfig", path="/aws-service-role/config.amazonaws.com/")
    root = make_exports(spark, roles=[r], reports=[report(r["Arn"], [service("config")])])
    assert P.exclude_service_linked(spark, root).count() == 0
    assert summary_row(spark, root).total_roles_audited == 0


def test_null_path_role_and_service_path_user_are_kept(spark):
    r, u = role("no-path", path=None), user("odd-user", path="/aws-service-role/x/")
    root = make_exports(spark, roles=[r], users=[u])
    assert sorted(x.entity_name for x in P.exclude_service_linked(spark, root).collect()) == ["no-path", "odd-user"]


def test_role_prefix_keeps_matching_role_without_services(spark):
    a, b = role("test-role-1"), role("other-role")
    root = make_exports(spark, roles=[a, b], reports=[report(a["Arn"], []), report(b["Arn"], [])])
    kept = P.filter_name_prefix(spark, root, role_filter="test-", user_filter=None).collect()
    assert [x.entity_name for x in kept] == ["test-role-1"]
    counts = {c.entity_name: c for c in P.entity_counts(spark, root).collect()}
    assert counts["test-role-1"].total_services_granted == 0


def test_prefix_is_literal(spark):
    root = make_exports(spark, roles=[role("a_b"), role("axb")])
    assert [x.entity_name for x in P.filter_name_prefix(spark, root, role_filter="a_").collect()] == ["a_b"]
    assert P.filter_name_prefix(spark, root, role_filter="", user_filter="").count() == 2
    assert P.filter_name_prefix(spark, root, role_filter="A_").count() == 0


def test_summary_counts(spark):
    r1, r2, u1 = role("role1"), role("role2"), user("user1")
    old = AS_OF - timedelta(days=200)
    root = make_exports(spark, roles=[r1, r2], users=[u1], reports=[
        report(r1["Arn"], [service("s3", old), service("ec2")]),
        report(r2["Arn"], [service("sqs", AS_OF - timedelta(days=1))]),
        report(u1["Arn"], [service("sns", old)]),
    ])
    s = summary_row(spark, root)
    assert (s.total_roles_audited, s.total_users_audited, s.roles_with_unused_permissions,
            s.users_with_unused_permissions, s.total_unused_service_permissions) == (2, 1, 1, 1, 3)
    assert s.recommendation == ("Found 3 unused service permissions across 1 roles and 1 users. Consider reviewing "
                                "and removing these permissions to follow the principle of least privilege.")


def test_empty_account_gets_zero_summary(spark):
    root = make_exports(spark)
    s = summary_row(spark, root)
    assert (s.total_roles_audited, s.total_users_audited, s.roles_with_unused_permissions,
            s.users_with_unused_permissions, s.total_unused_service_permissions) == (0, 0, 0, 0, 0)
    assert s.top_entities_with_unused_permissions == []
    assert s.recommendation.startswith("Found 0 unused service permissions across 0 roles and 0 users.")


def test_failed_job_is_audited_with_error_and_no_services(spark):
    r = role("broken")
    root = make_exports(spark, roles=[r], reports=[
        report(r["Arn"], [service("s3", None)], status="FAILED", message="Test error")])
    [e] = P.audit_errors(spark, root).collect()
    assert e.error == "Report generation failed: Test error"
    [d] = P.entity_details(spark, root).collect()
    assert d.total_services_granted == 0 and d.never_accessed_services == [] and d.error == e.error
    assert summary_row(spark, root).total_roles_audited == 1


def test_missing_message_and_missing_job(spark):
    a, b, c = role("no-message"), role("no-report"), role("running")
    root = make_exports(spark, roles=[a, b, c], reports=[
        report(a["Arn"], None, status="FAILED"), report(c["Arn"], None, status="IN_PROGRESS")])
    errors = {e.entity_name: e.error for e in P.audit_errors(spark, root).collect()}
    assert errors == {"no-message": "Report generation failed: Unknown error",
                      "no-report": "Report generation timed out after 30 attempts",
                      "running": "Report generation timed out after 30 attempts"}


def test_saved_run_ranking(spark):
    # Invented principals with the never-accessed counts of one recorded run: users 187, 182; roles 68, 4, 2.
    counts = [("user", "alice", 187), ("user", "bob", 182), ("role", "ops", 68), ("role", "ci", 4), ("role", "ro", 2)]
    roles_, users_, reps = [], [], []
    for kind, name, n in counts:
        p = role(name) if kind == "role" else user(name)
        (roles_ if kind == "role" else users_).append(p)
        reps.append(report(p["Arn"], [service(f"svc{i}") for i in range(n)]))
    root = make_exports(spark, roles=roles_, users=users_, reports=reps)
    s = summary_row(spark, root)
    assert (s.total_roles_audited, s.total_users_audited, s.total_unused_service_permissions) == (3, 2, 443)
    assert [(t.entity_name, t.never_accessed_count) for t in s.top_entities_with_unused_permissions] == [
        ("alice", 187), ("bob", 182), ("ops", 68), ("ci", 4), ("ro", 2)]


def test_threshold_boundary_and_future_access(spark):
    r = role("edge")
    exactly = AS_OF - timedelta(days=90)
    root = make_exports(spark, roles=[r], reports=[report(r["Arn"], [
        service("a", exactly), service("b", exactly - timedelta(microseconds=1)),
        service("c", AS_OF + timedelta(hours=1))])])
    got = {c.service_namespace: (c.status, c.days_since_access, c.last_accessed)
           for c in P.classify_access(spark, root).collect()}
    assert got["a"][:2] == ("USED", 90)
    assert got["b"][:2] == ("UNUSED", 90)
    assert got["b"][2] == "2024-01-01T23:59:59.999999+00:00"
    assert got["c"][:2] == ("USED", -1)


def test_account_threshold_overrides_default(spark):
    r = role("short")
    root = make_exports(spark, roles=[r], accounts=[account(threshold=30)],
                        reports=[report(r["Arn"], [service("s3", AS_OF - timedelta(days=45))])])
    [c] = P.classify_access(spark, root).collect()
    assert (c.status, c.threshold_days) == ("UNUSED", 30)


def test_ties_rank_roles_first_then_listing_order(spark):
    roles_ = [role(f"r{i}") for i in range(6)]
    users_ = [user(f"u{i}") for i in range(6)]
    reps = [report(p["Arn"], [service("s3")]) for p in roles_ + users_]
    root = make_exports(spark, roles=roles_, users=users_, reports=reps)
    top = sorted(P.top_unused_entities(spark, root).collect(), key=lambda t: t.rank)
    assert [t.entity_name for t in top] == [f"r{i}" for i in range(6)] + [f"u{i}" for i in range(4)]
    assert [t.rank for t in top] == list(range(1, 11))


def test_same_role_name_in_two_accounts(spark):
    other = "000000000002"
    a, b = role("shared"), role("shared", account=other)
    root = make_exports(spark, roles=[a, b], accounts=[account(), account(other, "other")], reports=[
        report(a["Arn"], [service("s3")]), report(b["Arn"], [service("s3")], account=other)])
    counts = P.entity_counts(spark, root).collect()
    assert sorted(c.account_id for c in counts) == [ACCT, other]


def test_pages_and_retried_jobs(spark):
    r = role("paged")
    older = report(r["Arn"], None, status="FAILED", job="job-0")
    older["job_creation_date"] = CREATED - timedelta(days=1)
    first = report(r["Arn"], [service(f"p0s{i}") for i in range(3)], job="job-1", page=0, truncated=True)
    second = report(r["Arn"], [service(f"p1s{i}") for i in range(2)], job="job-1", page=1)
    root = make_exports(spark, roles=[r], reports=[older, second, first, first])
    rows = sorted(P.scan_last_accessed(spark, root).collect(), key=lambda x: x.service_pos)
    assert [(x.service_pos, x.service_namespace) for x in rows] == [
        (0, "p0s0"), (1, "p0s1"), (2, "p0s2"), (3, "p1s0"), (4, "p1s1")]
    assert P.audit_errors(spark, root).collect()[0].error is None


def test_retention_tiers(spark):
    root = tempfile.mkdtemp(prefix="objects-")
    rows = []
    for i, age in enumerate([89, 90, 180, 365]):
        rows.append({"bucket": "b", "object_key": f"k{i}", "version_id": "v", "is_latest": True,
                     "is_delete_marker": False, "last_modified": AS_OF - timedelta(days=age),
                     "size_bytes": 10, "e_tag": "e"})
    spark.createDataFrame(rows, schemas.REPORT_OBJECTS).write.parquet(os.path.join(root, "report_objects.parquet"))
    tiers = {r.object_key: r.tier for r in RS.report_retention(spark, root).collect()}
    assert tiers == {"k0": "STANDARD", "k1": "STANDARD_IA", "k2": "GLACIER", "k3": "EXPIRED"}


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    from oracle import spark_rows

    baseline = spark_rows(P.audit_summary(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert spark_rows(P.audit_summary(spark, sf001)) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_missing_listing_page_is_flagged_or_fails(spark):
    from grantscope.operators.exports import IncompleteExportError

    root = tempfile.mkdtemp(prefix="exports-")
    page = {"account_id": ACCT, "page_no": 0, "fetched_at": CREATED, "is_truncated": True, "marker": "m",
            "Roles": [role("only-first-page")]}
    spark.createDataFrame([page], schemas.ROLE_PAGES).write.parquet(os.path.join(root, "role_pages.parquet"))
    spark.createDataFrame([], schemas.USER_PAGES).write.parquet(os.path.join(root, "user_pages.parquet"))
    spark.createDataFrame([account()], schemas.ACCOUNTS).write.parquet(os.path.join(root, "accounts.parquet"))
    spark.createDataFrame([], schemas.ACCESS_REPORTS).write.parquet(os.path.join(root, "access_reports.parquet"))
    [row] = P.export_completeness(spark, root).collect()
    assert (row.missing_role_pages, row.principals_without_report) == (1, 1)
    with pytest.raises(IncompleteExportError):
        P.export_completeness(spark, root, on_missing="fail")

"""Policy jobs: reference SQL on the exports, and small hand-made documents."""

import os

import pytest
from pyspark.sql import functions as F
from grantscope.operators import policies as X
from grantscope.plans import policies as P
from grantscope.plans import policies_sql as Q

from oracle import assert_same, duckdb_connection

CASES = [
    ("policy_statements", P.policy_statements, Q.POLICY_STATEMENTS_SQL),
    ("invalid_policy_documents", P.invalid_policy_documents, Q.INVALID_POLICY_DOCUMENTS_SQL),
    ("granted_services", P.granted_services, Q.GRANTED_SERVICES_SQL),
    ("external_access_findings", P.external_access_findings, Q.EXTERNAL_ACCESS_FINDINGS_SQL),
    ("archive_findings", P.archive_findings, Q.ARCHIVE_FINDINGS_SQL),
    ("public_resource_policies", P.public_resource_policies, Q.PUBLIC_RESOURCE_POLICIES_SQL),
    ("admin_equivalent_principals", P.admin_equivalent_principals, Q.ADMIN_EQUIVALENT_PRINCIPALS_SQL),
    ("trust_reachability", P.trust_reachability, Q.TRUST_REACHABILITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duckdb_connection(root), sql)


def _docs(spark, rows):
    """Policy rows built by the tests; every account id, ARN and document is made up."""
    schema = ("account_id string, attached_to string, attached_type string, policy_kind string, "
              "policy_name string, version_id string, is_default_version boolean, document string")
    return spark.createDataFrame(rows, schema)


def test_two_test_roles_grant_four_namespaces_each(spark):
    role_a = ('{"Version":"2012-10-17","Statement":[{"Effect":"Allow","Action":["s3:GetObject","s3:ListBucket",'
              '"ec2:DescribeInstances","dynamodb:GetItem","sqs:SendMessage"],"Resource":"*"}]}')
    role_b = ('{"Statement":[{"Effect":"Allow","Action":"lambda:InvokeFunction","Resource":"*"},'
              '{"Effect":"Allow","Action":["sns:Publish","cloudwatch:PutMetricData"],"Resource":"*"},'
              '{"Effect":"Allow","Action":["logs:CreateLogGroup","Logs:PutLogEvents"],"Resource":"*"}]}')
    docs = _docs(spark, [
        ("1", "arn:a", "Role", "identity", "a", None, True, role_a),
        ("1", "arn:b", "Role", "identity", "b", None, True, role_b),
    ])
    got = X.granted_services(X.policy_statements(X.parse_documents(docs)))
    by_role = {r.entity_arn: sorted(r.ns) for r in
               got.groupBy("entity_arn").agg(F.collect_list("service_namespace").alias("ns")).collect()}
    assert by_role == {
        "arn:a": ["dynamodb", "ec2", "s3", "sqs"],
        "arn:b": ["cloudwatch", "lambda", "logs", "sns"],
    }


def test_invalid_shapes_are_quarantined(spark):
    docs = _docs(spark, [
        ("1", "r", "Role", "identity", "truncated", None, True, '{"Statement":[{"Effect":"Allow","Action":"s3:Get"'),
        ("1", "r", "Role", "identity", "empty", None, True, '{"Statement":[]}'),
        ("1", "r", "Role", "identity", "scalars", None, True, '{"Statement":["x"]}'),
        ("1", "r", "Role", "identity", "list", None, True, '["Statement"]'),
        ("1", "r", "Role", "identity", "none", None, True, '{"Version":"2012-10-17"}'),
        ("1", "r", "Role", "identity", "ok", None, True,
         '\n\n  {"Statement": {"Effect": "Allow", "Action": "S3:GetObject", "Resource": "*"}}  \n'),
    ])
    parsed = X.parse_documents(docs)
    bad = sorted(r.policy_name for r in X.invalid_policy_documents(parsed).collect())
    assert bad == ["empty", "list", "none", "scalars", "truncated"]
    [stmt] = X.policy_statements(parsed).collect()
    assert stmt.statement_pos == 0 and stmt.actions == ["S3:GetObject"] and stmt.not_actions == []


def test_principal_forms(spark):
    doc = ('{"Statement":[{"Effect":"Allow","Principal":"*","Action":"s3:GetObject"},'
           '{"Effect":"Allow","Principal":{"AWS":["arn:aws:iam::111111111111:root","222222222222"],'
           '"Service":"ec2.amazonaws.com"},"Action":"sts:AssumeRole","Condition":{"Bool":{"x":"true"}}}]}')
    docs = _docs(spark, [("111111111111", "arn:aws:s3:::b", "Resource", "resource", "p", None, True, doc)])
    stmts = {r.statement_pos: r for r in X.policy_statements(X.parse_documents(docs)).collect()}
    assert stmts[0].principal_aws == ["*"] and stmts[0].has_condition is False
    assert stmts[1].principal_aws == ["arn:aws:iam::111111111111:root", "222222222222"]
    assert stmts[1].principal_service == ["ec2.amazonaws.com"] and stmts[1].has_condition is True
    archived = {r.principal_aws: r.status for r in X.archive_findings(X.policy_statements(X.parse_documents(docs))).collect()}
    assert archived == {"*": "ACTIVE", "arn:aws:iam::111111111111:root": "ARCHIVED", "222222222222": "ACTIVE"}


def test_review_rerun_replaces_its_findings(spark, data_dir):
    import tempfile
    from datetime import datetime, timezone

    root = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="review-")
    first = P.external_access_review(spark, root, output=out).count()
    again = P.external_access_review(spark, root, output=out).count()
    assert first == again
    later = datetime(2024, 5, 1, tzinfo=timezone.utc)
    P.external_access_review(spark, root, as_of=later, output=out)
    stored = spark.read.parquet(os.path.join(out, "findings"))
    assert stored.count() == 2 * first
    from grantscope.streaming.event_log import read_if_exists

    quarantine = read_if_exists(spark, os.path.join(out, "quarantine"))
    invalid = P.invalid_policy_documents(spark, root).count()
    assert (quarantine.count() if quarantine is not None else 0) == 2 * invalid

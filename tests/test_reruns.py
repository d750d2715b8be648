"""Reruns replace earlier output, also with nothing, and the report store follows run options."""

import os
import shutil
import tempfile

import pytest

from grantscope.operators import policies as X
from grantscope.operators import report_store as S
from grantscope.plans import activity as PA
from grantscope.plans import policies as PP
from grantscope.plans import streams

from oracle import spark_rows


@pytest.fixture
def exports(sf001):
    """A copy of the export folder whose tables a test may replace."""
    root = os.path.join(tempfile.mkdtemp(prefix="exports-"), "tables")
    shutil.copytree(sf001, root)
    os.chmod(root, 0o755)
    return root


def _replace(spark, root, table, change):
    path = os.path.join(root, f"{table}.parquet")
    rows = spark.read.parquet(path)
    new = tempfile.mkdtemp(prefix="table-")
    change(rows).write.mode("overwrite").parquet(new)
    os.rename(path, os.path.join(tempfile.mkdtemp(prefix="old-"), "table"))
    os.rename(new, path)
    spark.catalog.clearCache()


@pytest.mark.parametrize("name", ["activity_dedup_stream", "access_denied_hourly", "activity_sessions", "first_service_use"])
def test_streams_read_a_table_of_several_part_files(spark, exports, name):
    batch = {
        "activity_dedup_stream": lambda: spark.read.parquet(f"{exports}/api_activity.parquet").dropDuplicates(["event_id"]),
        "access_denied_hourly": lambda: PA.access_denied_hourly_batch(spark, exports),
        "activity_sessions": lambda: PA.activity_sessions_batch(spark, exports),
        "first_service_use": lambda: PA.first_service_use_batch(spark, exports),
    }[name]
    _replace(spark, exports, "api_activity", lambda rows: rows.repartition(3))
    result = getattr(streams, name)(spark, exports)
    assert result.count() > 0
    assert spark_rows(result) == spark_rows(batch().select(*result.columns))


def test_review_without_findings_replaces_the_earlier_one(spark, exports):
    out = tempfile.mkdtemp(prefix="review-")
    assert PP.external_access_review(spark, exports, output=out).count() > 0
    _replace(spark, exports, "policy_documents", lambda rows: rows.limit(0))
    assert PP.external_access_review(spark, exports, output=out).count() == 0
    assert PP.external_access_review(spark, exports).count() == 0


def test_texts_that_are_no_policy_are_invalid(spark):
    # Documents made up for this test: two valid ones, then one for each way to be invalid.
    documents = [
        '{"Statement": {"Effect": "Allow"}}',
        ' {"Version": "x", "Statement": [{"Sid": "a, b"}, {"Sid": "]"}]} \n',
        "{'Statement': {'Effect': 'Allow'}}",
        '{"Statement": {"Effect": "Allow"}} tail',
        '{"Statement": {"Effect": "Allow"}} {"Statement": {}}',
        '{"Statement": {"Effect": "Allow"}}, {}',
        '{"Statement": "{\\"Effect\\": \\"Allow\\"}"}',
        '{"Statement": []}',
        "[1]",
        "",
    ]
    rows = spark.createDataFrame(list(enumerate(documents)), "id int, document string")
    parsed = X.parse_documents(rows).orderBy("id").collect()
    assert [r.statement_texts is not None for r in parsed] == [True, True] + [False] * 8


def test_folders_that_are_no_time_hold_no_run(spark):
    # A made-up listing: one valid run, one folder with an impossible date.
    keys = [f"iam-audit-reports/a/{s}/{f}" for s in ("2024-03-01_00-00-00", "2024-13-45_00-00-00") for f in ("full-report.json", "summary.json")]
    rows = spark.createDataFrame([("b", k, "v", False, 1) for k in keys], "bucket string, object_key string, version_id string, is_delete_marker boolean, last_modified long")
    accounts = spark.createDataFrame([("a",)], "account_name string")
    assert "2024-03-01" in S.latest_pointer(rows).collect()[0].latest_report
    assert S.report_run_integrity(rows, accounts).count() == 1

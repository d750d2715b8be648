"""Sources: JSON exports and raw activity log files read back equal to what was written."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from grantscope.plans import audit as P
from grantscope.sources.activity import read_activity_log_files
from grantscope.sources.tables import Tables

from oracle import spark_rows


def test_json_exports_give_the_same_audit(spark, sf001):
    root = tempfile.mkdtemp(prefix="json-exports-")
    parquet = Tables(spark, sf001)
    for name in ("accounts", "role_pages", "user_pages", "access_reports"):
        getattr(parquet, name).write.option("ignoreNullFields", "false").json(os.path.join(root, f"{name}.json"))
    run_json = P.AuditRun(spark, root)
    run_json.t = Tables(spark, root, fmt="json")
    assert spark_rows(run_json.summary()) == spark_rows(P.AuditRun(spark, sf001).summary())


def test_log_files_round_trip(spark, sf001):
    events = Tables(spark, sf001).api_activity.limit(200).collect()
    root = tempfile.mkdtemp(prefix="logs-")
    by_account = {}
    for e in events:
        by_account.setdefault(e.account_id, []).append(e)
    for account_id, rows in by_account.items():
        folder = os.path.join(root, "AWSLogs", account_id, "CloudTrail", "us-east-1", "2024", "01", "01")
        os.makedirs(folder)
        records = []
        for e in rows:
            ui = e.user_identity
            records.append({
                "eventID": e.event_id, "eventTime": e.event_time.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                "eventSource": e.event_source, "eventName": e.event_name, "awsRegion": e.aws_region,
                "sourceIPAddress": e.source_ip, "userAgent": e.user_agent, "errorCode": e.error_code,
                "readOnly": e.read_only, "requestParameters": e.request_parameters,
                "userIdentity": {"type": ui.type, "principalId": ui.principal_id, "arn": ui.arn,
                                 "accountId": ui.account_id, "invokedBy": ui.invoked_by,
                                 "sessionContext": {"sessionIssuer": {"arn": ui.session_issuer_arn}}},
            })
        with open(os.path.join(folder, "log.json"), "w") as f:
            json.dump({"Records": records}, f, indent=2)
    back = read_activity_log_files(spark, root).drop("delivered_at")
    ids = [e.event_id for e in events]
    assert spark_rows(back) == spark_rows(
        spark.createDataFrame(events, Tables(spark, sf001).api_activity.schema).drop("delivered_at")
    )
    assert back.filter(F.col("event_id").isin(ids)).count() == len(events)

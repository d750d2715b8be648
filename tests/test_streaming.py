"""Streaming jobs: restarted runs over files arriving in parts equal the batch results."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantscope.plans import activity as PA
from grantscope.plans import activity_sql
from grantscope.plans import audit as P
from grantscope.plans import streams as PS
from grantscope.streaming import jobs

from oracle import duck_rows, duckdb_connection, spark_rows


def _landing(data_dir, parts):
    """Copy the activity table into `parts` files, each repeating some rows of the previous one."""
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "api_activity.parquet"))
    n = table.num_rows
    folder = tempfile.mkdtemp(prefix="landing-")
    cuts = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        start = max(0, cuts[i] - 50)
        chunk = table.slice(start, cuts[i + 1] - start)
        files.append((os.path.join(folder, f"api_activity_{i:03d}.parquet"), chunk))
    return folder, files


def _run_in_parts(data_dir, run):
    folder, files = _landing(data_dir, 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    result = None
    for path, chunk in files:
        pq.write_table(chunk, path)
        result = run(folder, out)
    again = run(folder, out)
    return result, again


def test_dedup_stream_holds_each_event_once(spark, data_dir):
    result, again = _run_in_parts(data_dir, lambda src, out: jobs.activity_dedup_stream(spark, src, out))
    root = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(os.path.join(root, "api_activity.parquet")).dropDuplicates(["event_id"])
    assert spark_rows(result) == spark_rows(raw.select(*result.columns))
    assert spark_rows(again) == spark_rows(result)


def test_incremental_audit_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    run = P.AuditRun(spark, root)
    grants = PA.audited_grants(spark, root)

    def go(src, out):
        return jobs.incremental_activity_audit(
            spark, src, out, grants, run.audited(), run.account_keys(), run.t.accounts
        ), out

    (state, out), (state_again, _) = _run_in_parts(data_dir, go)
    events = PA.events(spark, root)
    from grantscope.operators import activity as V
    expected = V.last_use_by_service(events).withColumnRenamed("last_event_time", "last_event_time")
    assert spark_rows(state) == spark_rows(expected.select(*state.columns))
    assert spark_rows(state_again) == spark_rows(state)
    summary = jobs.audit_runs(spark, out).drop("as_of")
    batch = PA.audit_from_activity(spark, root)
    assert spark_rows(summary.select(*batch.columns)) == spark_rows(batch)


@pytest.mark.parametrize("name", ["access_denied_hourly", "activity_sessions", "first_service_use"])
def test_stream_equals_batch(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    batch = {
        "access_denied_hourly": PA.access_denied_hourly_batch,
        "activity_sessions": PA.activity_sessions_batch,
        "first_service_use": PA.first_service_use_batch,
    }[name](spark, root)
    stream_job = {
        "access_denied_hourly": lambda src, out: jobs.access_denied_hourly_stream(spark, src, out),
        "activity_sessions": lambda src, out: jobs.activity_sessions_stream(spark, src, out),
        "first_service_use": lambda src, out: jobs.first_service_use_stream(
            spark, src, out, PS.X.granted_services(PS.X.policy_statements(PS.X.parse_documents(
                spark.read.parquet(os.path.join(root, "policy_documents.parquet")))))),
    }[name]
    result, again = _run_in_parts(data_dir, stream_job)
    assert spark_rows(result.select(*batch.columns)) == spark_rows(batch)
    assert spark_rows(again.select(*batch.columns)) == spark_rows(batch)


def test_incremental_audit_survives_a_crash_between_ledger_and_state(spark, data_dir, monkeypatch):
    from grantscope.operators import activity as V
    from grantscope.streaming import event_log

    root = os.path.join(data_dir, "sf0.01")
    run = P.AuditRun(spark, root)
    grants = PA.audited_grants(spark, root)
    folder, files = _landing(data_dir, 2)
    out = tempfile.mkdtemp(prefix="stream-crash-")

    def go():
        return jobs.incremental_activity_audit(
            spark, folder, out, grants, run.audited(), run.account_keys(), run.t.accounts)

    pq.write_table(files[0][1], files[0][0])
    go()
    pq.write_table(files[1][1], files[1][0])
    original = event_log.MergedTable.write
    calls = {"n": 0}

    def failing_write(self, df, version):
        calls["n"] += 1
        raise RuntimeError("simulated loss after the ledger write")

    monkeypatch.setattr(event_log.MergedTable, "write", failing_write)
    with pytest.raises(Exception):
        go()
    assert calls["n"] == 1
    monkeypatch.setattr(event_log.MergedTable, "write", original)
    state = go()
    expected = V.last_use_by_service(PA.events(spark, root))
    assert spark_rows(state) == spark_rows(expected.select(*state.columns))


def test_one_run_of_several_batches_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    folder, files = _landing(data_dir, 3)
    for path, chunk in files:
        pq.write_table(chunk, path)
    out = tempfile.mkdtemp(prefix="stream-multi-")
    result = jobs.access_denied_hourly_stream(spark, folder, out, max_files_per_trigger=1)
    batches = spark.read.parquet(os.path.join(out, "events")).select("batch_id").distinct().count()
    assert batches == 3
    assert spark_rows(result) == spark_rows(PA.access_denied_hourly_batch(spark, root).select(*result.columns))


def test_merged_state_equals_batch_when_combined_versions_are_written(spark, data_dir, monkeypatch):
    from grantscope.operators import activity as V
    from grantscope.streaming import event_log

    monkeypatch.setattr(event_log, "COMBINE_EVERY", 2)
    root = os.path.join(data_dir, "sf0.001")
    events = PA.events(spark, root).select("event_id", "event_time", "principal_arn", "service_namespace")
    state = event_log.MergedTable(tempfile.mkdtemp(prefix="merged-") + "/state", jobs._merge_last_use)
    for version in (0, 1, 2, 2, 3, 4):  # version 2 is replayed
        part = events.filter(f"pmod(hash(event_id), 5) = {version}")
        state.write(V.last_use_by_service(part), version)
    assert spark_rows(state.latest(spark)) == spark_rows(V.last_use_by_service(events))
    until = events.filter("pmod(hash(event_id), 5) < 3")
    assert spark_rows(state.latest(spark, before=3)) == spark_rows(V.last_use_by_service(until))


def test_idle_alerts_are_raised_as_the_log_goes_on(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    grants = PA.audited_grants(spark, root).persist()
    outputs, raised = [], []

    def go(src, out):
        alerts = jobs.idle_access_alerts_stream(spark, src, out, grants, 30)
        outputs.append(out)
        raised.append(alerts.count())
        return alerts

    result, again = _run_in_parts(data_dir, go)
    expected = duck_rows(duckdb_connection(root), activity_sql.IDLE_ACCESS_ALERTS_MONTHLY_SQL, result.columns)
    assert spark_rows(result) == expected == spark_rows(again)
    assert 0 < raised[1] < raised[2] == raised[3]  # some came before the last file
    told = spark.read.parquet(f"{outputs[0]}/idle_alerts")
    assert told.filter("resumed_time IS NULL").join(told.filter("resumed_time IS NOT NULL"), jobs.SPELL, "left_semi").count() > 0


def test_a_late_use_takes_an_alert_back(spark, data_dir):
    """Made-up calls: on days 1 and 50, then a late one of day 20, which splits the spell."""
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "api_activity.parquet"))
    row = next(r for r in table.slice(0, 500).to_pylist() if r["user_identity"]["type"] == "IAMUser")
    user, service = row["user_identity"]["arn"], row["event_source"].split(".")[0]
    grants = spark.createDataFrame([("1", user, service)], "account_id string, entity_arn string, service_namespace string")
    folder, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    seen = []
    for number, days in enumerate([(1, 50), (20,)]):
        calls = [row | {"event_id": f"e{d}", "event_time": datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=d)} for d in days]
        pq.write_table(pa.Table.from_pylist(calls, table.schema), os.path.join(folder, f"api_activity_{number}.parquet"))
        rows = jobs.idle_access_alerts_stream(spark, folder, out, grants, 25).collect()
        seen.append([((r.last_use_time.day, r.last_use_time.month), r.resumed_time is None) for r in rows])
    assert seen == [[((2, 1), False)], [((21, 1), False)]]


def test_events_spread_by_id_are_not_shuffled_again(spark):
    from grantscope.streaming.event_log import not_stored

    known = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(known)
    spark.conf.set(known, "-1")
    try:
        rows = spark.range(6).selectExpr("cast(id as string) event_id", "date_add(date'2024-01-01', cast(id % 2 as int)) event_date")
        seen = rows.filter("event_id < 3").selectExpr("event_id", "if(event_id = 2, date'2023-01-01', event_date) event_date")
        new = not_stored(rows.dropDuplicates(["event_id"]), seen)
        assert sorted(r.event_id for r in new.collect()) == ["2", "3", "4", "5"]
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set(known, before)


def test_new_events_are_shuffled_once(spark):
    from grantscope.streaming.event_log import once_by_day

    rows = spark.range(60).selectExpr("cast(id % 30 as string) event_id", "date_add(date'2024-01-01', cast(id % 3 as int)) event_date")
    new = once_by_day(rows, 3)
    assert sorted(int(r.event_id) for r in new.collect()) == list(range(30))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def test_days_of_use_are_combined_once_for_each_batch(spark, data_dir, monkeypatch):
    kept, original = [], jobs.V.idle_spells

    def idle_spells(days, *options):
        kept.append(days.storageLevel.useMemory)
        return original(days, *options)

    monkeypatch.setattr(jobs.V, "idle_spells", idle_spells)
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="stream-out-")
    assert jobs.idle_access_alerts_stream(spark, root, out, PA.audited_grants(spark, root), 30).count() > 0
    assert kept == [True]

"""Column helpers agree with Python's datetime arithmetic and ISO formatting."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantscope.functions.columns import floor_days_between, iso_text, named_account, namespace_of_action, ts_lit

AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)

instants = st.datetimes(
    min_value=datetime(1960, 1, 1), max_value=datetime(2030, 12, 31), timezones=st.just(timezone.utc)
)


@settings(max_examples=25, deadline=None)
@given(st.lists(instants, min_size=1, max_size=40))
def test_iso_text_and_floored_days_match_python(spark, values):
    extra = [AS_OF - timedelta(days=90), AS_OF - timedelta(days=90, microseconds=1), AS_OF + timedelta(hours=1)]
    rows = [(v,) for v in values + extra]
    df = spark.createDataFrame(rows, "t timestamp").select(
        F.unix_micros("t").alias("us"), iso_text(F.col("t")).alias("iso"),
        floor_days_between(ts_lit(AS_OF), F.col("t")).alias("days"),
    )
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for r in df.collect():
        t = epoch + timedelta(microseconds=r.us)
        assert r.iso == t.isoformat()
        assert r.days == (AS_OF - t).days


def test_account_and_namespace_parsing(spark):
    rows = [("arn:aws:iam::123456789012:root",), ("123456789012",), ("arn:aws:sts::000000000001:assumed-role/x/y",),
            ("*",), ("arn:aws:s3:::bucket",), ("12345",), (None,)]
    got = [r.a for r in spark.createDataFrame(rows, "p string").select(named_account(F.col("p")).alias("a")).collect()]
    assert got == ["123456789012", "123456789012", "000000000001", None, None, None, None]
    acts = [("S3:GetObject",), ("*",), ("ec2",), ("Iam:Pass*",)]
    ns = [r.n for r in spark.createDataFrame(acts, "a string").select(namespace_of_action(F.col("a")).alias("n")).collect()]
    assert ns == ["s3", "*", "ec2", "iam"]

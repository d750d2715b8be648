"""Command line: run the audit over an export folder and write its results.

    python -m grantscope.cli --exports /data/exports --output /data/audit \\
        [--as-of 2024-04-01T00:00:00+00:00] [--threshold 90] [--role-filter PREFIX] \\
        [--user-filter PREFIX] [--roles-only | --users-only] [--store /data/report-store] \\
        [--digest]

Writes the per-account summary and the per-principal details as Parquet under --output;
with --store also publishes full and summary reports and moves the latest pointers; with
--digest prints each account's plain-text digest (one short text per account).
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from grantscope import config
from grantscope.operators import reports as R
from grantscope.plans.audit import AuditRun
from grantscope.plans.reports import publish
from grantscope.session import build_session


def parse_time(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="grantscope", description="Audit unused access over exported tables.")
    p.add_argument("--exports", required=True, help="folder holding one Parquet file per exported table")
    p.add_argument("--output", required=True, help="folder for the summary and details tables")
    p.add_argument("--as-of", type=parse_time, default=config.DEFAULT_AS_OF, help="audit time (ISO-8601, UTC)")
    p.add_argument("--threshold", type=int, default=config.DEFAULT_THRESHOLD_DAYS,
                   help="days without use after which a service is unused, for accounts without their own")
    p.add_argument("--role-filter", default=None, help="audit only roles whose name starts with this")
    p.add_argument("--user-filter", default=None, help="audit only users whose name starts with this")
    only = p.add_mutually_exclusive_group()
    only.add_argument("--roles-only", action="store_true")
    only.add_argument("--users-only", action="store_true")
    p.add_argument("--store", default=None, help="report store folder to publish to")
    p.add_argument("--request-id", default=config.DEFAULT_REQUEST_ID)
    p.add_argument("--digest", action="store_true", help="print each account's digest")
    p.add_argument("--master", default="local[*]")
    return p


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(args.master)
    options = {
        "role_filter": args.role_filter,
        "user_filter": args.user_filter,
        "audit_roles": not args.users_only,
        "audit_users": not args.roles_only,
        "default_threshold_days": args.threshold,
    }
    run = AuditRun(spark, args.exports, as_of=args.as_of, **options)
    summary = run.summary()
    summary.write.mode("overwrite").parquet(f"{args.output}/summary")
    run.details().write.mode("overwrite").partitionBy("account_id").parquet(f"{args.output}/details")
    if args.store:
        publish(spark, args.exports, args.store, args.as_of, args.request_id, **options)
    if args.digest:
        written = spark.read.parquet(f"{args.output}/summary")
        for row in R.summary_digest(written).orderBy("account_id").toLocalIterator():
            print(f"== {row.account_id}\n{row.digest}\n")
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

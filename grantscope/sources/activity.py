"""The API activity log: one normalised row per distinct event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions.columns import namespace_of_source

EVENT_COLUMNS = [
    "event_id", "account_id", "event_time", "delivered_at", "principal_arn", "identity_type",
    "identity_account_id", "service_namespace", "event_name", "error_code", "aws_region",
]


def normalize_events(api_activity: DataFrame) -> DataFrame:
    """Flatten the caller identity and derive the service namespace, row by row.

    The acting principal of an assumed-role session is the role (the session issuer);
    other callers act as their own ARN; service callers have none.
    """
    identity = F.col("user_identity")
    principal = F.when(identity["type"] == F.lit("AssumedRole"), identity["session_issuer_arn"]).otherwise(
        identity["arn"]
    )
    return api_activity.select(
        "event_id",
        "account_id",
        "event_time",
        "delivered_at",
        principal.alias("principal_arn"),
        identity["type"].alias("identity_type"),
        identity["account_id"].alias("identity_account_id"),
        namespace_of_source(F.col("event_source")).alias("service_namespace"),
        "event_name",
        "error_code",
        "aws_region",
    )


def scan_activity(api_activity: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct event once: rows sharing an ``event_id`` are repeated deliveries.

    Late and out-of-order rows are kept; nothing is dropped for lateness. Repeated deliveries
    are equal, so ``distinct`` removes them without a sort, and filters pass through it to the
    scan. Jobs that need few ``columns`` name them, so that no others are read or shuffled.
    """
    rows = normalize_events(api_activity)
    return (rows.select("event_id", *columns) if columns else rows).distinct()


# Raw log files: JSON documents holding a "Records" array, stored under AWSLogs/{account}/...
LOG_FILE_SCHEMA = (
    "Records array<struct<eventID string, eventTime string, eventSource string, eventName string, "
    "awsRegion string, sourceIPAddress string, userAgent string, errorCode string, readOnly boolean, "
    "requestParameters string, recipientAccountId string, "
    "userIdentity struct<type string, principalId string, arn string, accountId string, invokedBy string, "
    "sessionContext struct<sessionIssuer struct<arn string>>>>>"
)
_LOG_ACCOUNT = r"/AWSLogs/([0-9]{12})/"


def read_activity_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw activity log files under ``path`` (any depth) into the ``api_activity`` layout.

    The account whose log holds an event comes from the ``AWSLogs/{account}/`` folder of its
    file, or from the record's recipient account when the path has none; the delivery time
    is the file's modification time.
    """
    files = (
        spark.read.schema(LOG_FILE_SCHEMA)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .json(path)
        .select(F.explode("Records").alias("r"), F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_modification_time").alias("delivered_at"))
    )
    from_path = F.regexp_extract("file_path", _LOG_ACCOUNT, 1)
    r = F.col("r")
    identity = r["userIdentity"]
    return files.select(
        r["eventID"].alias("event_id"),
        F.to_timestamp(r["eventTime"]).alias("event_time"),
        "delivered_at",
        F.when(from_path != "", from_path).otherwise(r["recipientAccountId"]).alias("account_id"),
        r["awsRegion"].alias("aws_region"),
        r["eventSource"].alias("event_source"),
        r["eventName"].alias("event_name"),
        F.struct(
            identity["type"].alias("type"),
            identity["principalId"].alias("principal_id"),
            identity["arn"].alias("arn"),
            identity["accountId"].alias("account_id"),
            identity["sessionContext"]["sessionIssuer"]["arn"].alias("session_issuer_arn"),
            identity["invokedBy"].alias("invoked_by"),
        ).alias("user_identity"),
        r["sourceIPAddress"].alias("source_ip"),
        r["userAgent"].alias("user_agent"),
        r["errorCode"].alias("error_code"),
        r["readOnly"].alias("read_only"),
        r["requestParameters"].alias("request_parameters"),
    )

"""As-of joins: each event with the latest record of the same key that is not after it.

Time is cut into buckets, and events meet records within one bucket of one key, in one
sort. What happened before a bucket comes in as a single carried record. So a busy key is
spread over many tasks, and no event is paired with more than one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.columns import MICROS_PER_SECOND, micros

BUCKET_SECONDS = 6 * 3600


def with_latest(events: DataFrame, records: DataFrame, key: str, time: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``events`` with a column ``record``: the latest of ``records`` with its key, or null.

    ``records`` has ``key`` and ``record``, a struct that begins with the record's time; of
    several at one time the greatest struct counts. A record at the very time of an event is
    in force. Events with a null key or time get null.
    """
    bucket = F.floor(micros(F.col("_at")) / (bucket_seconds * MICROS_PER_SECOND)).alias("_bucket")
    began = records.select(F.col(key), F.col("record"), F.col("record")[records.schema["record"].dataType[0].name].alias("_at"))
    began = began.filter(F.col(key).isNotNull() & F.col("_at").isNotNull()).select("*", bucket)
    happened = events.withColumn("_at", F.col(time)).select("*", bucket, F.lit(True).alias("_event"))

    last_in_bucket = began.groupBy(key, "_bucket").agg(F.max("record").alias("record"))
    needed = happened.select(key, "_bucket").distinct()
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        last_in_bucket.unionByName(needed, allowMissingColumns=True).groupBy(key, "_bucket").agg(F.max("record").alias("record"))
        .select(key, "_bucket", F.max("record").over(before).alias("record")).filter("record IS NOT NULL")
    )
    timeline = happened.unionByName(began, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # Carried records have no time of their own and come first; records precede events of the same time.
    so_far = Window.partitionBy(key, "_bucket").orderBy("_at", F.col("_event").asc_nulls_first(), "record").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return timeline.withColumn("record", F.last("record", ignorenulls=True).over(so_far)).filter("_event").select(*events.columns, "record")

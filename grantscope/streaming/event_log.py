"""Exactly-once ingestion of the activity log with Structured Streaming.

Each micro-batch of raw events goes through ``foreachBatch``:

1. events already stored by an earlier batch are removed with an anti-join against the
   ledger, read only for the event dates present in the batch (partition pruning);
2. duplicates inside the batch are dropped (rows sharing an event id are copies);
3. the remaining events are written to the ledger partition ``(event_date, batch_id)``
   with dynamic partition overwrite.

A batch that is replayed after a failure excludes its own earlier attempt in step 1 and
overwrites the same partitions in step 3, so no event is lost or stored twice however
often a batch runs. Late events, however late, are stored: there is no watermark, because
the audit is about old accesses. Progress lives in the stream's checkpoint folder.

State tables derived from the ledger are versioned by batch id. A batch adds to a
:class:`MergedTable` only what its own events say; reading combines the batches. Every
version is written with overwrite, so a replay rewrites the same one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from grantscope import schemas

RAW_COLUMNS = [f.name for f in schemas.API_ACTIVITY.fields]
LEDGER_SCHEMA = StructType([*schemas.API_ACTIVITY.fields, StructField("event_date", DateType()), StructField("batch_id", LongType())])
#: A merged table gets a combined version at every batch whose id is one less than a multiple of this.
COMBINE_EVERY = 20
ACTIVITY_GLOB = "api_activity*.parquet"
#: What Spark says of a folder that doesn't exist, or that no row was written to yet.
NO_TABLE_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first rows; any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_TABLE_YET:
            raise
        return None


def activity_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the activity tables (``api_activity*.parquet``, files or folders) in ``source_dir``."""
    reader = spark.readStream.schema(schemas.API_ACTIVITY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir}/{ACTIVITY_GLOB}")


def not_stored(events: DataFrame, seen: DataFrame) -> DataFrame:
    """The events without an equal id and date in ``seen``.

    The date is compared, not joined on: events spread by id, as after removing copies, stay where they are.
    """
    same_day = F.datediff(events["event_date"], seen["event_date"]) == 0
    return events.join(seen, (events["event_id"] == seen["event_id"]) & same_day, "left_anti")


def once_by_day(events: DataFrame, days: int) -> DataFrame:
    """Each event once, with the events of a day in a few tasks, so that writing them by day makes few files.

    Copies of an event have its date, so one shuffle serves both. ``days`` is the number of dates
    in ``events``: the fewer there are, the more tasks share one.
    """
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("event_id"), F.lit(-(-tasks // days)))
    return (
        events.withColumn("share", share)
        .repartition("event_date", "share")
        .dropDuplicates(["event_date", "share", "event_id"])
        .drop("share")
    )


class EventLedger:
    """The exactly-once table of raw events, partitioned by event date and batch id."""

    def __init__(self, path: str):
        self.path = path

    def table(self, spark: SparkSession) -> DataFrame | None:
        return read_if_exists(spark, self.path)

    def events(self, spark: SparkSession) -> DataFrame:
        """Every stored event once, with the raw columns."""
        table = self.table(spark)
        if table is None:
            return spark.createDataFrame([], schemas.API_ACTIVITY)
        return table.select(*RAW_COLUMNS)

    def days(self, spark: SparkSession, dates: list[date], batch: str = "*") -> DataFrame:
        """The stored events of some dates, of every batch or of one; only their folders are listed."""
        folders = f"{self.path}/event_date={{{','.join(map(str, dates))}}}/batch_id={batch}"
        try:
            return spark.read.schema(LEDGER_SCHEMA).option("basePath", self.path).parquet(folders)
        except AnalysisException as error:
            if error.getCondition() not in NO_TABLE_YET:
                raise
            return spark.createDataFrame([], LEDGER_SCHEMA)

    def append_new(self, batch: DataFrame, batch_id: int) -> list:
        """Store the events of ``batch`` not stored before; returns the event dates it touched."""
        spark = batch.sparkSession
        events = batch.withColumn("event_date", F.to_date("event_time")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        dates = [r.event_date for r in events.select("event_date").distinct().collect()]
        if not dates:
            return dates
        if self.table(spark) is not None:
            seen = self.days(spark, dates).filter(F.col("batch_id") != F.lit(batch_id)).select("event_date", "event_id")
            events = not_stored(events, seen)
        (
            once_by_day(events, len(dates))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "batch_id")
            .parquet(self.path)
        )
        return dates


class VersionedTable:
    """A table rewritten in full at each batch, kept as ``version=<batch id>`` partitions."""

    def __init__(self, path: str):
        self.path = path

    def newest_version(self, spark: SparkSession) -> int | None:
        table = read_if_exists(spark, self.path)
        return None if table is None else table.agg(F.max("version").alias("v")).collect()[0].v

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        table = read_if_exists(spark, self.path)
        if table is None:
            return None
        if before is not None:
            table = table.filter(F.col("version") < F.lit(before))
        newest = table.agg(F.max("version").alias("v")).collect()[0].v
        if newest is None:
            return None
        return table.filter(F.col("version") == F.lit(newest)).drop("version")

    def write(self, df: DataFrame, version: int) -> None:
        (
            df.withColumn("version", F.lit(version).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(self.path)
        )


class MergedTable(VersionedTable):
    """A table that is the combination of what each batch adds, kept as one small version a batch.

    ``combine`` reduces the rows of several batches to one for each key; combining combined
    rows again must give the same. Now and then a version is also written with everything up to
    it (``holds=all``), so that reading needs a bounded number of versions.
    """

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame]):
        super().__init__(path)
        self.combine = combine

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        table = read_if_exists(spark, self.path)
        if table is None:
            return None
        if before is not None:
            table = table.filter(F.col("version") < F.lit(before))
        base = table.filter("holds = 'all'").agg(F.max("version").alias("v")).collect()[0].v
        if base is None:
            base = -1
        table = table.filter(f"holds = 'all' and version = {base} or holds = 'batch' and version > {base}")
        return self.combine(table.drop("holds", "version"))

    def write(self, df: DataFrame, version: int) -> None:
        self._write(df, version, "batch")
        if version % COMBINE_EVERY == COMBINE_EVERY - 1:
            before = self.latest(df.sparkSession, before=version)
            self._write(df if before is None else self.combine(before.unionByName(df)), version, "all")

    def _write(self, df: DataFrame, version: int, holds: str) -> None:
        (
            df.withColumn("holds", F.lit(holds))
            .withColumn("version", F.lit(version).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("holds", "version")
            .parquet(self.path)
        )


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process everything available now, in checkpointed micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

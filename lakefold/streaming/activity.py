"""Streaming delivery of activity records and streaming hourly activity counts.

Both read the landed records with the streaming file source and run with
``trigger(availableNow=True)``: each start processes everything not yet
committed in the checkpoint and stops, so a restart neither loses nor
repeats records.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.operators import records as rec
from lakefold.session import workspace
from lakefold.sources import fs
from lakefold.sources.raw import stream_files
from lakefold.spec import ACTIVITY_RECORDS

RECORDS = "activity_records"
DELIVERED = "record_id string, result string, data string, arrival_hour timestamp_ntz"


def read_record_stream(spark: SparkSession, raw_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ACTIVITY_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_files(spark, reader, raw_dir, RECORDS)


def _write_stream(rows: DataFrame, output: str, checkpoint: str, folders: list[str]) -> None:
    """Write a stream in folders by the given columns, one set of folders per micro-batch.

    A small hour gets one file per micro-batch; a large one is split among tasks. A
    micro-batch that is replayed after a failure replaces what it wrote before.
    """
    # Batch numbers belong to one checkpoint.
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]

    def write(batch: DataFrame, number: int) -> None:
        # Streams run without adaptive execution, which splits large hours here. Small ones
        # stay with their tasks: together they are little data, but many files to write.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        batch.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # Each task puts its own files in place. A replay overwrites them, so none can stay behind.
        (batch.hint("rebalance", *folders).write.mode("overwrite").partitionBy(*folders)
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .parquet(f"{output}/delivery={stream}-{number}"))

    (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _with_hour(stream: DataFrame) -> DataFrame:
    return stream.withColumn("arrival_hour", F.date_trunc("hour", "arrival_ts").cast("timestamp_ntz"))


def deliver(stream: DataFrame, output: str, checkpoint: str,
            hook: rec.RecordHook = rec.identity_hook) -> None:
    """Write one flagged output per record, partitioned by arrival hour."""
    _write_stream(rec.transform_records(_with_hour(stream), hook, keep=("arrival_hour",)), output,
                  checkpoint, ["arrival_hour"])


def activity_stream_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deliver the record stream to raw files and return what was delivered."""
    work = workspace(spark, "activity_stream_delivery")
    output, checkpoint = f"{work}/delivered", f"{work}/_checkpoint"
    deliver(read_record_stream(spark, raw_dir), output, checkpoint)
    return spark.read.schema(DELIVERED).parquet(output).select(
        "record_id", "result", "data", F.col("arrival_hour").cast("timestamp_ntz"))


def deliver_processed(stream: DataFrame, output: str, checkpoint: str, process: rec.RecordFunction) -> None:
    """Run a user's function on every record of a stream and write what it returns.

    Records that it fails on go to folders of their own, ``result=ProcessingFailed``.
    """
    _write_stream(rec.process_records(_with_hour(stream), process, keep=("arrival_hour",)), output,
                  checkpoint, ["result", "arrival_hour"])


def read_processed(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(f"{DELIVERED}, attempts int").parquet(output).select(
        "record_id", "result", "data", "attempts")


def _inserts(decoded: DataFrame) -> DataFrame:
    """Each INSERT record once: its id, hour and normalised activity type."""
    return decoded.where((F.col("operation") == "INSERT") & F.col("activity_timestamp").isNotNull()).select(
        "record_id", F.date_trunc("hour", "activity_timestamp").cast("timestamp_ntz").alias("hour"),
        F.lower(F.trim("activity_type")).alias("activity_type")).dropDuplicates(["record_id"])


def count_hourly(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Count the INSERT activity of a record stream per activity hour and type.

    Records count however late they arrive, and repeated ones count once. The ids
    counted so far are kept in a table with a folder per day of activity, not in
    the stream's state, and a micro-batch looks only at the days it has records
    of. It then adds its new ids and their counts, each in a folder of its own, so
    a replay replaces them.
    """
    stream_name = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]
    counted = f"{output}/counted"

    def count(batch: DataFrame, number: int) -> None:
        spark, own = batch.sparkSession, f"{stream_name}-{number}"
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        rows = _inserts(rec.decode_activity(batch)).withColumn("day", F.to_date("hour")).persist()
        # Days, not records, reach the driver.
        days = [r.day for r in rows.select("day").distinct().collect()]
        fresh = rows
        if days and fs.exists(spark, counted):
            before = spark.read.schema(COUNTED).parquet(counted).where(
                F.col("day").isin(days) & (F.col("batch") != own))
            fresh = rows.join(before.select("record_id"), "record_id", "left_anti")
        (fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
         .parquet(f"{counted}/batch={own}"))
        rows.unpersist()
        (spark.read.schema(COUNTED).parquet(counted).where(F.col("batch") == own)
         .groupBy("hour", "activity_type").agg(F.count("*").alias("events"))
         .write.mode("overwrite").parquet(f"{output}/counts/batch={own}"))

    (stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


COUNTED = "record_id string, hour timestamp_ntz, activity_type string, batch string, day date"
COUNTS = "hour timestamp_ntz, activity_type string, events bigint"


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts as of the last micro-batch."""
    return spark.read.schema(COUNTS).parquet(f"{output}/counts").groupBy("hour", "activity_type").agg(
        F.sum("events").alias("events"))


def activity_counts_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Streaming hourly activity counts, updated by each micro-batch."""
    work = workspace(spark, "activity_counts_hourly")
    count_hourly(read_record_stream(spark, raw_dir), f"{work}/hourly", f"{work}/_checkpoint")
    return read_hourly_counts(spark, f"{work}/hourly")

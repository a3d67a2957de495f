"""Streaming merge: a change log read as a stream keeps a bucketed table
current, whatever the micro-batch boundaries.

Each stored row keeps the version (commit time, file, position) of the
change that produced it, and the versions of deletes are kept in a table of
their own, bucketed by key, so a change is applied only when it is later than
what its key already holds.  Applying a batch twice, or batches in another
cut, therefore gives the same table.
Each micro-batch publishes only the buckets it changes; the streaming
checkpoint records which input files have been consumed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakefold.functions.buckets import BUCKET, bucket
from lakefold.functions.operations import invalid_reason
from lakefold.operators.compaction import invalid_changes, latest_changes, valid_changes
from lakefold.session import workspace
from lakefold.sinks.bucketed import (bucket_filter, publish_staged, stage_partitions,
                                     write_bucketed)
from lakefold.sources.fs import exists
from lakefold.sinks.progress import record_progress
from lakefold.sources.raw import read_snapshot, stream_changes
from lakefold.spec import BANK_ACCOUNTS, CDC_OPERATION, CUSTOMERS, SRC_FILE, TIME_ORDER, TableSpec

VERSION = "_version"
DELETED = "_deleted"
VERSION_FIELDS = "ts timestamp_ntz, file string, row bigint"


def _version(ts="cdc_timestamp", file=SRC_FILE, row="row_in_file"):
    return F.struct(F.col(ts).alias("ts"), F.col(file).alias("file"), F.col(row).alias("row"))


def load_versioned(spec: TableSpec, snapshot: DataFrame, table_path: str) -> None:
    """Start the table from the snapshot; snapshot rows count as the earliest version."""
    rows = snapshot.select(*spec.columns,
                           F.lit(None).cast("struct<ts:timestamp_ntz,file:string,row:bigint>")
                           .alias(VERSION))
    write_bucketed(rows, table_path, spec.bucket_column, spec.num_buckets)


def read_versioned(spark: SparkSession, spec: TableSpec, table_path: str) -> DataFrame:
    """The current rows with their versions; there may be none."""
    schema = spec.snapshot_schema().fields[:len(spec.columns)]
    return spark.read.schema(StructType(schema).add(VERSION, StructType.fromDDL(VERSION_FIELDS))
                             .add(BUCKET, "integer")).parquet(table_path)


def deleted_path(table_path: str) -> str:
    return f"{table_path}_deleted"


def read_deleted(spark: SparkSession, spec: TableSpec, table_path: str) -> DataFrame:
    """Keys and versions of all deletes applied, of unknown keys too."""
    fields = [f for f in spec.snapshot_schema().fields if f.name in spec.keys]
    schema = (StructType(fields).add(VERSION, StructType.fromDDL(VERSION_FIELDS))
              .add("batch", "string").add(BUCKET, "integer"))
    path = deleted_path(table_path)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def apply_versioned_batch(spark: SparkSession, spec: TableSpec, table_path: str,
                          changes: DataFrame, work: str, batch_id: str) -> dict:
    keys = list(spec.keys)
    batch_dir = f"{work}/epochs/{batch_id}"
    if exists(spark, f"{batch_dir}/staged_buckets/_SUCCESS"):
        # A replayed micro-batch whose staging is complete: publish it again
        # rather than recompute from a table an interrupted publish changed.
        return _publish_epoch(spark, spec, table_path, work, batch_id, batch_dir,
                              read_versioned(spark, spec, table_path).schema)
    by_key = spec.bucket_column in keys
    invalid = invalid_reason(keys).isNotNull()
    # One pass over the micro-batch writes its winners and observes its size,
    # last file, invalid rows and the buckets of its keys.
    seen, winners_seen = Observation(), Observation()
    watched = changes.observe(
        seen, F.count(F.lit(1)).alias("rows"), F.max(SRC_FILE).alias("last_file"),
        F.sum(F.when(invalid, 1).otherwise(0)).alias("invalid"))
    key_bucket = bucket(keys[0], spec.num_buckets)
    (latest_changes(valid_changes(watched, keys), keys, TIME_ORDER)
     .select(*spec.columns, _version().alias(VERSION),
             (F.col(CDC_OPERATION) == "DELETE").alias(DELETED))
     .observe(winners_seen, F.collect_set(key_bucket).alias("buckets"))
     .write.mode("overwrite").parquet(f"{batch_dir}/compacted"))
    stats = seen.get
    if stats["invalid"]:
        invalid_changes(changes, keys).write.mode("overwrite").parquet(
            f"{work}/quarantine/epoch={batch_id}")
    latest = spark.read.parquet(f"{batch_dir}/compacted")

    target = read_versioned(spark, spec, table_path)
    holders = target
    if by_key:
        # Bucketed by the key: only the batch keys' buckets can hold them.
        holders = target.where(bucket_filter(winners_seen.get["buckets"]))
    # A replay must not take its own deletes for earlier ones.
    deleted = read_deleted(spark, spec, table_path).where(
        bucket_filter(winners_seen.get["buckets"]) & (F.col("batch") != batch_id))
    held = (holders.select(*keys, VERSION).unionByName(deleted.select(*keys, VERSION))
            .groupBy(*keys).agg(F.max(VERSION).alias("_held")))
    # Unknown keys and snapshot rows have no version.
    newer = (latest.join(held, keys, "left")
             .where(F.col("_held").isNull() | (F.col(VERSION) > F.col("_held"))).drop("_held"))
    newer.write.mode("overwrite").parquet(f"{batch_dir}/applied")
    applied = spark.read.parquet(f"{batch_dir}/applied")

    losing = holders.join(applied.select(*keys), keys, "left_semi").select(BUCKET)
    live = applied.where(~F.col(DELETED)).drop(DELETED)
    receiving = live.select(bucket(spec.bucket_column, spec.num_buckets).alias(BUCKET))
    impacted = [r[0] for r in losing.union(receiving).distinct().collect()]
    kept = (target.where(bucket_filter(impacted)).drop(BUCKET)
            .join(applied.select(*keys), keys, "left_anti"))
    (applied.where(DELETED).select(*keys, VERSION, key_bucket.alias(BUCKET))
     .hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET)
     .parquet(f"{deleted_path(table_path)}/batch={batch_id}"))
    rows = kept.unionByName(live).withColumn(
        BUCKET, bucket(spec.bucket_column, spec.num_buckets))
    if impacted:
        stage_partitions(rows, f"{batch_dir}/staged", BUCKET)
    spark.createDataFrame([(stats["last_file"], int(stats["rows"] or 0))],
                          FIGURES).write.mode("overwrite").parquet(f"{batch_dir}/figures")
    spark.createDataFrame([(b,) for b in impacted], f"{BUCKET} int").coalesce(1).write.mode(
        "overwrite").parquet(f"{batch_dir}/staged_buckets")
    return _publish_epoch(spark, spec, table_path, work, batch_id, batch_dir, rows.schema)


FIGURES = "last_file string, change_rows bigint"


def _publish_epoch(spark: SparkSession, spec: TableSpec, table_path: str, work: str,
                   batch_id: str, batch_dir: str, schema) -> dict:
    staged_buckets = spark.read.schema(f"{BUCKET} int").parquet(f"{batch_dir}/staged_buckets")
    impacted = [r[0] for r in staged_buckets.collect()]  # at most num_buckets + 1
    if impacted:
        publish_staged(spark, schema, table_path, f"{batch_dir}/staged", staged_buckets, BUCKET)
    figures = spark.read.schema(FIGURES).parquet(f"{batch_dir}/figures").first()
    record_progress(spark, f"{work}/progress", spec.name, batch_id, figures["last_file"],
                    figures["change_rows"])
    return {"batch_id": batch_id, "impacted": impacted}


def run_stream_merge(spark: SparkSession, spec: TableSpec, changes_stream: DataFrame,
                     table_path: str, work: str, checkpoint: str) -> None:
    """Consume everything available in the stream, then stop (restartable)."""

    # Epoch numbers belong to one checkpoint; scope the batch folders by it.
    stream_token = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]

    def per_batch(batch: DataFrame, epoch: int) -> None:
        apply_versioned_batch(spark, spec, table_path, batch, work,
                              f"{stream_token}-epoch-{epoch}")

    query = (changes_stream.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_rows(spark: SparkSession, spec: TableSpec, table_path: str) -> DataFrame:
    return read_versioned(spark, spec, table_path).select(*spec.columns)


def streaming_account_merge(spark: SparkSession, raw_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Current accounts kept up to date from the change log read as a stream."""
    return _stream_merge(spark, raw_dir, BANK_ACCOUNTS, max_files_per_trigger)


def customers_stream_merge(spark: SparkSession, raw_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Current customers kept up to date from the change log read as a stream."""
    return _stream_merge(spark, raw_dir, CUSTOMERS, max_files_per_trigger)


def _stream_merge(spark: SparkSession, raw_dir: str, spec: TableSpec,
                  max_files_per_trigger: int | None) -> DataFrame:
    work = workspace(spark, f"streaming_{spec.name}_merge")
    table_path = f"{work}/{spec.name}"
    load_versioned(spec, read_snapshot(spark, raw_dir, spec), table_path)
    run_stream_merge(spark, spec, stream_changes(spark, raw_dir, spec, max_files_per_trigger),
                     table_path, work, f"{work}/_checkpoint")
    return current_rows(spark, spec, table_path)

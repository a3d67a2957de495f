"""Merge jobs: apply a table's change log to its snapshot by change time.

Each run loads the snapshot into a bucketed silver table, compacts the
change batch to one winner per key, publishes only the buckets that lose or
receive rows, sets invalid change rows aside in a quarantine table and
records the consumed input once the data is in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakefold.functions.buckets import BUCKET, bucket
from lakefold.functions.operations import invalid_reason
from lakefold.operators.compaction import invalid_changes, latest_changes, valid_changes
from lakefold.operators.merge import IGNORE, apply_changes
from lakefold.session import workspace
from lakefold.sinks import journal
from lakefold.sinks.bucketed import (bucket_filter, publish_staged, stage_partitions,
                                     write_bucketed)
from lakefold.sinks.progress import file_list_digest, record_progress
from lakefold.sources.fs import exists
from lakefold.sources.raw import read_changes, read_snapshot
from lakefold.spec import (BANK_ACCOUNTS, CDC_OPERATION, CUSTOMERS, SRC_FILE, TIME_ORDER,
                           TRANSACTIONS, TableSpec)


def load_snapshot(spec: TableSpec, snapshot: DataFrame, table_path: str) -> None:
    """Initial load: the snapshot's payload becomes the bucketed table."""
    write_bucketed(snapshot.select(*spec.columns), table_path, spec.bucket_column,
                   spec.num_buckets)


def read_current(spark: SparkSession, spec: TableSpec, table_path: str,
                 like: DataFrame) -> DataFrame:
    """The bucketed table, which may be empty, with the column types of ``like``."""
    return spark.read.schema(like.select(*spec.columns).schema.add(BUCKET, "integer")).parquet(table_path)


def merge_batch(spark: SparkSession, spec: TableSpec, table_path: str, changes: DataFrame,
                work: str, batch_id: str | None = None,
                unmatched_delete: str = IGNORE) -> dict:
    """Apply one change batch to the bucketed table at ``table_path``.

    The batch's merged buckets are staged, with the list of buckets they
    replace, before anything is published.  A batch that an earlier run left
    half published is completed first, and a batch that is published (same
    ``batch_id``) isn't applied again.  Returns counts of the batch and the
    buckets it rewrote.
    """
    batch_id = batch_id or uuid.uuid4().hex[:12]
    keys = list(spec.keys)
    batch_dir = journal.batch_folder(work, spec.name, batch_id)
    finished = finish_interrupted(spark, spec, table_path, changes, work)
    if journal.is_published(spark, work, spec.name, batch_id):
        return finished or {"batch_id": batch_id, "impacted": [], "emptied": [], "change_rows": 0}
    by_key = spec.bucket_column in keys
    invalid = invalid_reason(keys).isNotNull()

    # One pass over the batch writes the compacted winners (cutting their
    # lineage for the steps below) and observes the batch size, last file,
    # invalid rows and, for a table bucketed by its key, the key buckets.
    seen, winners_seen = Observation(), Observation()
    watched = changes.observe(
        seen, F.count(F.lit(1)).alias("rows"), F.max(SRC_FILE).alias("last_file"),
        F.sum(F.when(invalid, 1).otherwise(0)).alias("invalid"))
    compacted = f"{batch_dir}/compacted"
    winners = latest_changes(valid_changes(watched, keys), keys, TIME_ORDER)
    key_bucket = bucket(spec.bucket_column, spec.num_buckets) if by_key else F.lit(0)
    winners.observe(winners_seen, F.collect_set(key_bucket).alias("buckets")).write.mode(
        "overwrite").parquet(compacted)
    stats = seen.get
    if stats["invalid"]:
        invalid_changes(changes, keys).write.mode("overwrite").parquet(
            f"{work}/quarantine/{spec.name}/batch={batch_id}")
    latest = spark.read.parquet(compacted)

    target = read_current(spark, spec, table_path, changes)
    is_delete = F.col(CDC_OPERATION) == "DELETE"
    holders = target
    if by_key:
        # Bucketed by the key: a changed key can only be held in its own
        # bucket, so the lookup reads only those bucket folders.
        holders = target.where(bucket_filter(winners_seen.get["buckets"]))
    losing = holders.join(latest.select(*keys), keys, "left_semi").select(BUCKET)
    receiving_rows = latest if unmatched_delete != IGNORE else latest.where(~is_delete)
    receiving = receiving_rows.select(
        bucket(spec.bucket_column, spec.num_buckets).alias(BUCKET))
    # At most num_buckets + 1 values (NULL included) reach the driver.
    impacted = [r[0] for r in losing.union(receiving).distinct().collect()]

    affected = target.where(bucket_filter(impacted)).drop(BUCKET)
    merged = apply_changes(affected, latest, keys, spec.columns,
                           unmatched_delete=unmatched_delete)
    merged = merged.withColumn(BUCKET, bucket(spec.bucket_column, spec.num_buckets))
    stage_partitions(merged, f"{batch_dir}/staged", BUCKET)
    changes.select(SRC_FILE).distinct().write.mode("overwrite").parquet(f"{batch_dir}/files")
    spark.createDataFrame([(stats["last_file"], int(stats["rows"] or 0))],
                          FIGURES_SCHEMA).write.mode("overwrite").parquet(f"{batch_dir}/figures")
    spark.createDataFrame([(b,) for b in impacted], f"{BUCKET} int").coalesce(1).write.mode(
        "overwrite").parquet(f"{batch_dir}/staged_buckets")
    journal.enter(spark, work, spec.name, batch_id)
    return _publish_batch(spark, spec, table_path, work, batch_id, batch_dir, merged.schema)


FIGURES_SCHEMA = "last_file string, change_rows bigint"


def _publish_batch(spark: SparkSession, spec: TableSpec, table_path: str, work: str,
                   batch_id: str, batch_dir: str, schema) -> dict:
    """Publish a batch's staged buckets, then record its progress."""
    staged_buckets = spark.read.schema(f"{BUCKET} int").parquet(f"{batch_dir}/staged_buckets")
    # At most num_buckets + 1 values.
    impacted = [r[0] for r in staged_buckets.collect()]
    emptied = publish_staged(spark, schema, table_path, f"{batch_dir}/staged", staged_buckets,
                             BUCKET) if impacted else []
    figures = spark.read.schema(FIGURES_SCHEMA).parquet(f"{batch_dir}/figures").first()
    spark.read.schema(f"{SRC_FILE} string").parquet(f"{batch_dir}/files").write.mode("append").parquet(
        f"{work}/consumed/{spec.name}")
    record_progress(spark, f"{work}/progress", spec.name, batch_id, figures["last_file"],
                    figures["change_rows"])
    journal.mark_published(spark, work, spec.name, batch_id)
    return {"batch_id": batch_id, "impacted": impacted, "emptied": emptied,
            "change_rows": figures["change_rows"]}


def finish_interrupted(spark: SparkSession, spec: TableSpec, table_path: str, like: DataFrame,
                       work: str) -> dict | None:
    """Publish the batch that an earlier run staged but didn't finish publishing.

    ``like`` gives the column types. The staged buckets are whole, so the table
    becomes what it would be had the run not stopped.
    """
    batch_id = journal.unfinished(spark, work, spec.name)
    if batch_id is None:
        return None
    schema = read_current(spark, spec, table_path, like).schema
    return _publish_batch(spark, spec, table_path, work, batch_id,
                          journal.batch_folder(work, spec.name, batch_id), schema)


def current_rows(spark: SparkSession, raw_dir: str, spec: TableSpec, columns: Sequence[str] | None = None,
                 shape: Callable[[str], Column] = F.col) -> DataFrame:
    """The rows a merge would publish, for reports: nothing is written.

    With ``columns``, only those besides the key, each as ``shape`` makes it. What a report
    doesn't need is left out before changes are compacted, since a sort holds whole rows.
    """
    keys = list(spec.keys)
    columns = keys + [c for c in columns or spec.columns if c not in keys]
    values = [F.col(c) if c in keys else shape(c).alias(c) for c in columns]
    changes = valid_changes(read_changes(spark, raw_dir, spec), keys).select(*values, CDC_OPERATION, *TIME_ORDER)
    return apply_changes(read_snapshot(spark, raw_dir, spec).select(*values),
                         latest_changes(changes, keys, TIME_ORDER), keys, columns).select(*columns)


def run_merge(spark: SparkSession, raw_dir: str, spec: TableSpec, job: str,
              unmatched_delete: str = IGNORE) -> DataFrame:
    work = workspace(spark, job)
    table_path = f"{work}/{spec.name}"
    load_snapshot(spec, read_snapshot(spark, raw_dir, spec), table_path)
    changes = read_changes(spark, raw_dir, spec)
    merge_batch(spark, spec, table_path, changes, work, unmatched_delete=unmatched_delete)
    return read_current(spark, spec, table_path, changes).select(*spec.columns)


def customers_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current customers: the change log applied to the snapshot by change time."""
    return run_merge(spark, raw_dir, CUSTOMERS, "customers_merge")


def accounts_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current bank accounts, bucketed by customer; moved rows leave their old bucket."""
    return run_merge(spark, raw_dir, BANK_ACCOUNTS, "accounts_merge")


def transactions_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current transactions: the change log applied to the snapshot by change time."""
    return run_merge(spark, raw_dir, TRANSACTIONS, "transactions_merge")


def accounts_merge_keep_unmatched_deletes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Account merge in compatibility mode: a delete of an unknown id inserts its row."""
    return run_merge(spark, raw_dir, BANK_ACCOUNTS, "accounts_merge_compat",
                     unmatched_delete="insert")


def merge_new_changes(spark: SparkSession, spec: TableSpec, table_path: str,
                      available: DataFrame, work: str) -> dict | None:
    """Apply only the change files not yet consumed, whatever their names.

    The names of consumed files are stored after each successful publish, so a
    file that lands late is applied too.  A run without new files writes
    nothing.  A batch that an earlier run left half published comes first, as it
    was staged, even if more files have landed since.
    """
    finished = finish_interrupted(spark, spec, table_path, available, work)
    consumed = f"{work}/consumed/{spec.name}"
    names = available.select(SRC_FILE).distinct()
    if exists(spark, consumed):
        names = names.join(spark.read.schema(names.schema).parquet(consumed), SRC_FILE, "left_anti")
    # The files are fixed once: what lands during the run waits for the next one.
    pending = f"{work}/pending/{uuid.uuid4().hex[:12]}"
    names.write.parquet(pending)
    names = spark.read.schema(names.schema).parquet(pending)
    found = names.agg(F.count("*").alias("n"), file_list_digest().alias("digest")).first()
    if not found["n"]:
        return finished
    return merge_batch(spark, spec, table_path, available.join(names, SRC_FILE, "left_semi"), work,
                       batch_id=f"files-{found['n']}-{found['digest']}")

"""Change-log jobs: compaction views, quarantine, layout and operational reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefold.functions.buckets import bucket
from lakefold.functions.operations import long_operation
from lakefold.operators.compaction import (REASON, drop_copies, invalid_changes, latest_changes,
                                           latest_with_ties, valid_changes)
from lakefold.operators.ordering import POS, time_chunk, with_neighbours
from lakefold.plans.merges import current_rows
from lakefold.session import workspace
from lakefold.sources.raw import read_changes, read_snapshot
from lakefold.spec import (BANK_ACCOUNTS, CDC_OPERATION, CDC_TIMESTAMP, CUSTOMERS, DMS_TIMESTAMP,
                           OP, ROW_IN_FILE, SRC_FILE, TIME_ORDER, TRANSACTIONS, TableSpec)

SPECS = (CUSTOMERS, BANK_ACCOUNTS, TRANSACTIONS)
SOURCE_TABLE = "source_table"


def all_changes(spark: SparkSession, raw_dir: str, columns: list[str]) -> DataFrame:
    """The three change logs as one frame, tagged with their source table."""
    frames = [read_changes(spark, raw_dir, s).select(F.lit(s.name).alias(SOURCE_TABLE), *columns)
              for s in SPECS]
    return reduce(DataFrame.unionByName, frames)


def latest_change_per_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The account log compacted to the latest valid change per id, tombstones kept."""
    changes = read_changes(spark, raw_dir, BANK_ACCOUNTS)
    return latest_changes(valid_changes(changes), ["id"], TIME_ORDER)


def changes_at_latest_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All account changes at each id's newest commit time, ties and copies kept."""
    changes = read_changes(spark, raw_dir, BANK_ACCOUNTS)
    return latest_with_ties(changes).select("id", CDC_OPERATION, "account_number", "balance",
                                            "customer_id", CDC_TIMESTAMP)


def batch_preview(spark: SparkSession, raw_dir: str, rows: int = 20) -> DataFrame:
    """The lowest ids of the compacted account batch with their winning change.

    The batch is handed to Spark SQL as a named relation; ``ORDER BY ... LIMIT``
    plans as a distributed top-k, so no task sorts the whole batch.
    """
    latest = latest_change_per_key(spark, raw_dir)
    return spark.sql(
        "SELECT id, cdc_operation, balance, cdc_timestamp FROM {batch} "
        "ORDER BY id LIMIT {rows}", batch=latest, rows=int(rows))


def quarantine_invalid_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change rows that cannot be applied, with the reason.

    The full rows are written to one side table per source table; the
    returned summary is read back from them.
    """
    work = workspace(spark, "quarantine")
    for spec in SPECS:
        rejected = drop_copies(invalid_changes(read_changes(spark, raw_dir, spec)))
        rejected.write.mode("overwrite").parquet(f"{work}/{spec.name}")
    frames = [spark.read.parquet(f"{work}/{s.name}").select(
        F.lit(s.name).alias(SOURCE_TABLE), SRC_FILE, ROW_IN_FILE, "id", CDC_OPERATION, REASON)
        for s in SPECS]
    return reduce(DataFrame.unionByName, frames)


def bucket_assignment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 16-way hash bucket of every account's customer id."""
    snap = read_snapshot(spark, raw_dir, BANK_ACCOUNTS)
    return snap.select("id", "customer_id",
                       bucket("customer_id", BANK_ACCOUNTS.num_buckets).alias("bucket"))


def layout_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per bucket of the current accounts table, NULL bucket included."""
    current = current_rows(spark, raw_dir, BANK_ACCOUNTS)
    return (current.select(bucket("customer_id", BANK_ACCOUNTS.num_buckets).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")))


def duplicate_change_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change rows landed more than once, per log."""
    rows = all_changes(spark, raw_dir, [SRC_FILE, ROW_IN_FILE])
    return (rows.groupBy(SOURCE_TABLE, SRC_FILE, ROW_IN_FILE)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def change_volume_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change rows per table, commit hour and operation."""
    rows = drop_copies(all_changes(spark, raw_dir, [SRC_FILE, ROW_IN_FILE, CDC_TIMESTAMP,
                                                     CDC_OPERATION]),
                       [SOURCE_TABLE, SRC_FILE, ROW_IN_FILE])
    hour = F.date_trunc("hour", CDC_TIMESTAMP).cast("timestamp_ntz").alias("hour")
    return rows.groupBy(SOURCE_TABLE, hour, CDC_OPERATION).agg(
        F.count(F.lit(1)).alias("changes"))


def replication_lag_percentiles(spark: SparkSession, raw_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of landing lag per table and day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group's rows), so no group is ever sorted whole.
    """
    rows = drop_copies(all_changes(spark, raw_dir, [SRC_FILE, ROW_IN_FILE, CDC_TIMESTAMP,
                                                     DMS_TIMESTAMP]),
                       [SOURCE_TABLE, SRC_FILE, ROW_IN_FILE]).where(F.col(CDC_TIMESTAMP).isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col(CDC_TIMESTAMP),
                           F.col(DMS_TIMESTAMP)) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (rows.groupBy(SOURCE_TABLE, F.to_date(DMS_TIMESTAMP).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select(SOURCE_TABLE, "day", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p99")))


def hot_keys_report(spark: SparkSession, raw_dir: str, top: int = 10) -> DataFrame:
    """The most-changed ids of each log, ties broken by the smaller id.

    Each log is reduced to counts per id and then to its top rows with a
    distributed top-k (each partition keeps only ``top`` candidates).
    """
    frames = []
    for spec in SPECS:
        rows = drop_copies(read_changes(spark, raw_dir, spec).select("id", SRC_FILE, ROW_IN_FILE))
        counts = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
            F.count(F.lit(1)).alias("changes"))
        frames.append(counts.orderBy(F.desc("changes"), "id").limit(top)
                      .withColumn(SOURCE_TABLE, F.lit(spec.name)))
    tops = reduce(DataFrame.unionByName, frames)
    rank = F.row_number().over(Window.partitionBy(SOURCE_TABLE)
                               .orderBy(F.desc("changes"), "id"))
    return tops.select(SOURCE_TABLE, rank.alias("rank"), "id", "changes")


def distinct_count(df: DataFrame, groups: list, value: str, name: str) -> DataFrame:
    """Distinct ``value`` count per group in two aggregations.

    The first collapses repeats of (group, value) map-side, so a hot value
    never reaches one reducer in bulk; the second counts what is left.  The
    count is exact, within any error bound an estimate would be held to;
    small groups are where sketches such as HyperLogLog drift most.
    """
    pairs = df.select(*groups, value).distinct()
    names = [c for c in pairs.columns if c != value]
    return pairs.groupBy(*names).agg(F.count(F.lit(1)).alias(name))


def changed_ids_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct ids changed per table and commit day, for merge capacity planning."""
    rows = all_changes(spark, raw_dir, ["id", CDC_TIMESTAMP]).where(
        F.col("id").isNotNull() & F.col(CDC_TIMESTAMP).isNotNull())
    return distinct_count(rows, [SOURCE_TABLE, F.to_date(CDC_TIMESTAMP).alias("day")], "id",
                          "ids")


def envelope_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Long operation name derived from the short code, and whether both agree."""
    rows = drop_copies(read_changes(spark, raw_dir, BANK_ACCOUNTS))
    derived = long_operation(OP)
    return rows.select(SRC_FILE, ROW_IN_FILE, OP, CDC_OPERATION,
                       derived.alias("derived_operation"),
                       F.coalesce(derived == F.col(CDC_OPERATION), F.lit(False)).alias("consistent"))


def merge_outcome_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What a change-time merge of each log does to its snapshot.

    Per table: keys inserted (new), replaced (existing key, non-delete
    winner), deleted, deletes of unknown keys ignored, and change rows set
    aside as invalid.  The winner side has one row per key, so classifying
    it against the snapshot's keys is a one-to-one join.
    """
    frames = []
    for spec in SPECS:
        changes = read_changes(spark, raw_dir, spec)
        keys = read_snapshot(spark, raw_dir, spec).select("id", F.lit(True).alias("_known"))
        winners = latest_changes(valid_changes(changes), ["id"], TIME_ORDER).select(
            "id", CDC_OPERATION)
        is_delete = F.col(CDC_OPERATION) == "DELETE"
        known = F.coalesce(F.col("_known"), F.lit(False))
        outcome = (F.when(is_delete & known, F.lit("deleted"))
                   .when(is_delete, F.lit("ignored_delete"))
                   .when(known, F.lit("replaced")).otherwise(F.lit("inserted")))
        applied = (winners.join(keys, "id", "left").groupBy(outcome.alias("outcome"))
                   .agg(F.count(F.lit(1)).alias("rows")))
        set_aside = drop_copies(invalid_changes(changes)).agg(
            F.lit("quarantined").alias("outcome"), F.count(F.lit(1)).alias("rows"))
        frames.append(applied.unionByName(set_aside)
                      .select(F.lit(spec.name).alias(SOURCE_TABLE), "outcome", "rows"))
    return reduce(DataFrame.unionByName, frames)


# Batches by the thousandths of a table's rows that they change; None changes all candidates.
SHARES = {"0.1%": 1, "1%": 10, "10%": 100, "all": None}


def _rewritten(spark: SparkSession, raw_dir: str, spec: TableSpec) -> DataFrame:
    """One table's rows of ``changed_file_share``."""
    snapshot = read_snapshot(spark, raw_dir, spec).select(
        *spec.keys, SRC_FILE, bucket(spec.bucket_column, spec.num_buckets).cast("string").alias("bucket"))
    first = (valid_changes(read_changes(spark, raw_dir, spec), spec.keys).groupBy(*spec.keys)
             .agg(F.min(F.struct(*TIME_ORDER)).alias("first")).select(*spec.keys, "first.*"))
    candidates = first.join(snapshot.select(*spec.keys), list(spec.keys), "left_semi")
    numbered = with_neighbours(candidates, [], TIME_ORDER, time_chunk(CDC_TIMESTAMP))
    rows = snapshot.count()
    # The first batch that changes a row: later ones change it too.
    batch = F.lit(len(SHARES) - 1)
    for number, share in reversed(list(enumerate(SHARES.values()))[:-1]):
        batch = F.when(F.col(POS) <= -(-rows * share // 1000), number).otherwise(batch)
    changed = numbered.select(*spec.keys, batch.alias("batch"))
    places = (snapshot.join(changed, list(spec.keys), "left")
              .select("batch", F.explode(F.create_map(F.lit("file"), F.col(SRC_FILE), F.lit("bucket"), F.col("bucket")))
                      .alias("kind", "place"))
              .groupBy("kind", "place").agg(F.min("batch").alias("batch")).drop("place"))
    levels = places.unionByName(changed.select(F.lit("id").alias("kind"), "batch"))

    def number_of(kind: str, at_most: int | None = None) -> Column:
        hit = F.col("kind") == kind
        return F.count_if(hit if at_most is None else hit & F.coalesce(F.col("batch") <= at_most, F.lit(False)))

    totals = levels.agg(F.array(*(F.struct(
        F.lit(name).alias("batch"), number_of("id", i).alias("changed_ids"),
        number_of("file").alias("target_files"), number_of("file", i).alias("rewritten_files"),
        number_of("bucket").alias("target_buckets"), number_of("bucket", i).alias("rewritten_buckets"))
        for i, name in enumerate(SHARES))).alias("batches"))
    return totals.select(F.lit(spec.name).alias("table_name"), F.inline("batches")).where("target_files > 0").select(
        "table_name", "batch", "changed_ids", "target_files", "rewritten_files",
        (F.col("rewritten_files") / F.col("target_files")).alias("file_share"), "target_buckets",
        "rewritten_buckets", (F.col("rewritten_buckets") / F.col("target_buckets")).alias("bucket_share"))


def changed_file_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much of each table a merge rewrites when few or many of its rows change.

    Rows change in the order of their first valid change. Each row's first batch is
    found once, and each file and bucket takes the earliest of its rows.
    """
    return reduce(DataFrame.unionByName, (_rewritten(spark, raw_dir, spec) for spec in SPECS))

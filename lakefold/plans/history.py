"""Account history jobs: point-in-time tables, versions, diffs and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.functions.buckets import bucket
from lakefold.operators import history as h
from lakefold.operators.asof import join_as_of
from lakefold.operators.compaction import latest_changes
from lakefold.plans.merges import current_rows
from lakefold.sources.raw import read_changes, read_snapshot
from lakefold.spec import (BANK_ACCOUNTS, CDC_OPERATION, CDC_TIMESTAMP, CUSTOMERS, FILE_ORDER,
                           OP, ROW_IN_FILE, SRC_FILE, TIME_ORDER, TRANSACTIONS)
from lakefold.functions.operations import valid_operation, valid_short_op

# Instants the point-in-time jobs report on.
AS_OF = "2024-03-15 12:00:00"
WINDOW_START = "2024-03-10 00:00:00"
WINDOW_END = "2024-03-20 00:00:00"
RELOAD_TIME = "2024-04-01 00:00:00"

ACCT = BANK_ACCOUNTS


def _acct(spark: SparkSession, raw_dir: str):
    return read_snapshot(spark, raw_dir, ACCT), read_changes(spark, raw_dir, ACCT)


def accounts_as_of(spark: SparkSession, raw_dir: str, instant: str = AS_OF) -> DataFrame:
    """Accounts as they stood at ``instant``."""
    snap, changes = _acct(spark, raw_dir)
    return h.as_of(ACCT, snap, changes, instant)


def account_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of every account with the interval it was current in."""
    snap, changes = _acct(spark, raw_dir)
    return h.version_history(ACCT, h.change_events(ACCT, snap, changes))


def transactions_with_owner(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every current transaction with the account and customer that owned its account
    number at its time, for statements and audits.

    Accounts that share a number are looked up one by one, and the smallest id that
    matches counts. The source keeps numbers unique, so few accounts share one.
    """
    transactions = current_rows(spark, raw_dir, TRANSACTIONS)
    versions = account_version_history(spark, raw_dir).where(F.col("account_number").isNotNull()).select(
        "account_number", F.col("id").alias("account_id"), "customer_id", "valid_from", "valid_to", "seq")
    dated = transactions.where(F.col("date").isNotNull()).select("id", "account_number", "date")
    by_account = dated.join(versions.select("account_number", "account_id").distinct(), "account_number")
    found = join_as_of(by_account, versions, ["account_number", "account_id"], "date", ["valid_from", "seq"])
    owners = (found.where(F.col("found").isNotNull() & (F.col("found.valid_to").isNull()
                                                        | (F.col("date") < F.col("found.valid_to"))))
              .groupBy("id").agg(F.min(F.struct("account_id", "found.customer_id")).alias("owner")))
    return transactions.join(owners, "id", "left").select(
        "id", "account_number", "date", "type", "amount", "owner.account_id", "owner.customer_id")


def reload_as_changes(spark: SparkSession, raw_dir: str, taken_at: str = RELOAD_TIME) -> DataFrame:
    """The difference between two full loads of customers, as a change log for the merge.

    The current customers stand for a full load taken at ``taken_at``.
    """
    old = read_snapshot(spark, raw_dir, CUSTOMERS)
    return h.as_change_log(h.diff_snapshots(old, current_rows(spark, raw_dir, CUSTOMERS), CUSTOMERS.keys,
                                            CUSTOMERS.value_columns), CUSTOMERS, taken_at)


def net_changes_between(spark: SparkSession, raw_dir: str, start: str = WINDOW_START,
                        end: str = WINDOW_END) -> DataFrame:
    """Net account changes between two instants, for incremental feeds."""
    snap, changes = _acct(spark, raw_dir)
    old = h.as_of(ACCT, snap, changes, start)
    new = h.as_of(ACCT, snap, changes, end)
    return h.diff_snapshots(old, new, ACCT.keys, ACCT.value_columns)


def snapshot_diff(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net changes between the account snapshot and the current accounts table."""
    snap = read_snapshot(spark, raw_dir, ACCT).select(*ACCT.columns)
    return h.diff_snapshots(snap, current_rows(spark, raw_dir, ACCT), ACCT.keys, ACCT.value_columns)


def deleted_keys_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deleted accounts: when each was deleted and its last values before that."""
    snap, changes = _acct(spark, raw_dir)
    return h.deleted_keys(ACCT, snap, changes)


def customer_change_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each customer update, the columns that really changed."""
    snap = read_snapshot(spark, raw_dir, CUSTOMERS)
    changes = read_changes(spark, raw_dir, CUSTOMERS)
    return h.changed_columns(CUSTOMERS, h.change_events(CUSTOMERS, snap, changes))


def order_disagreement_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts whose winner differs between landed-file order and change-time order."""
    changes = read_changes(spark, raw_dir, ACCT)
    both = changes.where(F.col("id").isNotNull() & F.col(CDC_TIMESTAMP).isNotNull()
                         & valid_short_op(OP) & valid_operation(CDC_OPERATION))
    by_file = latest_changes(both.select("id", SRC_FILE, ROW_IN_FILE), ["id"], FILE_ORDER)
    by_time = latest_changes(both.select("id", CDC_TIMESTAMP, SRC_FILE, ROW_IN_FILE), ["id"],
                             TIME_ORDER)
    f = by_file.select("id", F.col(SRC_FILE).alias("file_winner_file"),
                       F.col(ROW_IN_FILE).alias("file_winner_row"))
    t = by_time.select("id", F.col(SRC_FILE).alias("time_winner_file"),
                       F.col(ROW_IN_FILE).alias("time_winner_row"),
                       F.col(CDC_TIMESTAMP).alias("time_winner_ts"))
    return f.join(t, "id").where(
        (F.col("file_winner_file") != F.col("time_winner_file"))
        | (F.col("file_winner_row") != F.col("time_winner_row")))


def account_owner_moves(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts whose customer changed, with the buckets they move between."""
    old = read_snapshot(spark, raw_dir, ACCT).select("id", F.col("customer_id").alias("old_customer_id"))
    new = current_rows(spark, raw_dir, ACCT).select("id", F.col("customer_id").alias("new_customer_id"))
    n = ACCT.num_buckets
    return (old.join(new, "id")
            .where(~F.col("old_customer_id").eqNullSafe(F.col("new_customer_id")))
            .select("id", "old_customer_id", "new_customer_id",
                    bucket("old_customer_id", n).alias("old_bucket"),
                    bucket("new_customer_id", n).alias("new_bucket")))


def impacted_buckets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buckets the account merge rewrites, with row counts before and after."""
    n = ACCT.num_buckets
    old = read_snapshot(spark, raw_dir, ACCT).select(*ACCT.columns)
    new = current_rows(spark, raw_dir, ACCT)
    changed = h.diff_snapshots(old, new, ACCT.keys, ACCT.value_columns).select("id")
    old_b = old.select("id", bucket("customer_id", n).alias("bucket"))
    new_b = new.select("id", bucket("customer_id", n).alias("bucket"))
    touched = (old_b.join(changed, "id", "left_semi")
               .unionByName(new_b.join(changed, "id", "left_semi"))
               .select("bucket").distinct())
    before = old_b.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows_before"))
    after = new_b.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows_after"))
    return _bucket_counts(touched, before, after)


def _bucket_counts(touched: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    # NULL is a bucket of its own here, so join on a non-NULL stand-in.
    def tag(df):
        return df.withColumn("_b", F.coalesce(F.col("bucket"), F.lit(-1)))
    t, b, a = tag(touched), tag(before).drop("bucket"), tag(after).drop("bucket")
    return (t.join(b, "_b", "left").join(a, "_b", "left")
            .select("bucket", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                    F.coalesce("rows_after", F.lit(0)).alias("rows_after")))

"""Activity-log jobs over the stream records landed by the delivery stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.functions.operations import valid_operation
from lakefold.operators import records as rec
from lakefold.operators.compaction import drop_copies, latest_changes
from lakefold.session import workspace
from lakefold.sources.raw import read_changes, read_raw
from lakefold.spec import ACTIVITY, ACTIVITY_RECORDS, BANK_ACCOUNTS, ROW_IN_FILE, SRC_FILE

RECORDS = "activity_records"
LATE_AFTER_SECONDS = 600


def read_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, RECORDS, ACTIVITY_RECORDS)


def decoded_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One typed row per distinct decodable record (redelivered copies share an id)."""
    return rec.decode_activity(read_records(spark, raw_dir)).dropDuplicates(["record_id"])


def record_transform(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Batch form of the per-record transform: one flagged output per input."""
    return rec.transform_records(read_records(spark, raw_dir))


def decode_activity_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    return decoded_messages(spark, raw_dir)


def activity_dead_letters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Undecodable records with the reason, written to their own location."""
    path = f"{workspace(spark, 'activity_dead_letters')}/dead_letters"
    rec.dead_letters(read_records(spark, raw_dir)).dropDuplicates(["record_id"]).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def activity_log_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current activity log: the latest message per activity id, deletes applied.

    Records pass the decoder once; that result is written and then split
    into undecodable records and messages that cannot be applied (kept in a
    side table) and the messages that build the current table, which is
    written and read back.
    """
    work = workspace(spark, "activity_log_current")
    rec.checked_activity(read_records(spark, raw_dir)).write.mode("overwrite").parquet(
        f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    messages = checked.where(F.col("reason").isNull()).drop("data", "reason").dropDuplicates(
        ["record_id"])
    applicable = (F.col("id").isNotNull() & F.col("commit_ts").isNotNull()
                  & valid_operation("operation"))
    rejected = (checked.where(F.col("reason").isNotNull()).select("record_id", "reason")
                .unionByName(messages.where(~applicable).select(
                    "record_id", F.lit("invalid_message").alias("reason"))))
    rejected.write.mode("overwrite").parquet(f"{work}/rejected")
    latest = latest_changes(messages.where(applicable), ["id"], ["commit_ts", "record_id"])
    current = latest.where(F.col("operation") != "DELETE").select(*ACTIVITY.fieldNames())
    current.write.mode("overwrite").parquet(f"{work}/account_activity_log")
    return spark.read.parquet(f"{work}/account_activity_log")


def activity_late_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Records that reached the lake more than ten minutes after their commit.

    Copies of a record are equal, so they are dropped among the late ones only.
    """
    m = rec.decode_activity(read_records(spark, raw_dir)).where(F.col("commit_ts").isNotNull())
    lateness = F.timestamp_diff("MICROSECOND", F.col("commit_ts"),
                                F.col("arrival_ts")) / F.lit(1_000_000.0)
    return (m.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > LATE_AFTER_SECONDS)
            .dropDuplicates(["record_id"])
            .select("record_id", "id", "commit_ts", "arrival_ts", "lateness_seconds"))


def activity_distinct_customers_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct active customers per activity day (exact two-level count)."""
    from lakefold.plans.changelog import distinct_count

    m = decoded_messages(spark, raw_dir).where(
        F.col("customer_id").isNotNull() & F.col("activity_timestamp").isNotNull())
    return distinct_count(m, [F.to_date("activity_timestamp").alias("day")], "customer_id",
                          "customers")


def encode_change_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Account changes as JSON messages in the replication stream format."""
    changes = drop_copies(read_changes(spark, raw_dir, BANK_ACCOUNTS)).where(
        F.col("id").isNotNull())
    encoded = rec.encode_messages(changes, BANK_ACCOUNTS.columns, "public", "bank_accounts")
    return encoded.select(SRC_FILE, ROW_IN_FILE, "message")

"""Seeded bank test data at any size, generated in parallel from ``spark.range``.

Every value is a hash of (seed, row id, field name), so the same seed and
size give the same rows whatever the number of partitions or executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_DAY = "2015-01-01"
DAYS = 2923  # 2015-01-01 to 2023-01-01 inclusive
TXN_TYPES = ["deposit", "withdrawal"]
ACTIVITY_TYPES = ["login", "view_balance", "transfer_funds", "update_profile"]
AMOUNT_RANGE = 10_000_000_000  # ten-digit amounts: 0 to 9,999,999,999


def _draw(seed: int, name: str, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id"), F.lit(name)), F.lit(modulus))


def _pick(seed: int, name: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (_draw(seed, name, len(values)) + 1).cast("int"))


def _uuid(seed: int) -> Column:
    """UUID-shaped text; the last group is the row id in hex, so values are unique."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.col("customer_id"), F.lit("account")))
    tail = F.lpad(F.lower(F.hex(F.col("customer_id"))), 12, "0")
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.concat(F.lit("4"), F.substring(digest, 14, 3)),
                       F.substring(digest, 17, 4), tail)


def generate_bank(spark: SparkSession, n: int, seed: int = 42,
                  partitions: int | None = None) -> DataFrame:
    """Customers 1..n, each with one account, one transaction and one activity."""
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "customer_id")
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), _draw(seed, "registered", DAYS).cast("int"))
    return ids.select(
        "customer_id",
        day.cast("timestamp_ntz").alias("registration_datetime"),
        _uuid(seed).alias("account_number"),
        F.lit(0.0).alias("balance"),
        _pick(seed, "txn_type", TXN_TYPES).alias("txn_type"),
        _draw(seed, "txn_amount", AMOUNT_RANGE).cast("double").alias("txn_amount"),
        _pick(seed, "activity", ACTIVITY_TYPES).alias("activity_type"))


def bank_tables(spark: SparkSession, n: int, seed: int = 42,
                partitions: int | None = None) -> dict[str, DataFrame]:
    """The four source tables, each a projection of one generated parent frame.

    Ids follow the source's serial keys (1..n); every account belongs to its
    customer, every transaction and activity to that account, so keys and
    references hold by construction.  Text fields are deterministic
    placeholders derived from the id.
    """
    base = generate_bank(spark, n, seed, partitions)
    cid = F.col("customer_id")
    customers = base.select(
        cid.alias("id"), F.concat(F.lit("Customer "), cid.cast("string")).alias("name"),
        F.concat(cid.cast("string"), F.lit(" Main Street")).alias("address"),
        F.format_string("+1-555-%07d", cid).alias("phone"),
        F.concat(F.lit("customer"), cid.cast("string"), F.lit("@example.com")).alias("email"),
        "registration_datetime")
    accounts = base.select(cid.alias("id"), "account_number", "balance",
                           cid.alias("customer_id"))
    transactions = base.select(cid.alias("id"), "account_number",
                               "registration_datetime", F.col("txn_type").alias("type"),
                               F.col("txn_amount").alias("amount"),
                               F.lit(None).cast("string").alias("description")
                               ).withColumnRenamed("registration_datetime", "date")
    activity = base.select(cid.alias("id"), "account_number", cid.alias("customer_id"),
                           "activity_type",
                           F.col("registration_datetime").alias("activity_timestamp"),
                           F.lit(None).cast("string").alias("description"))
    return {"customers": customers, "bank_accounts": accounts,
            "transactions": transactions, "account_activity_log": activity}

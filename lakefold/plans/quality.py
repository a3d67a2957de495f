"""Constraint checks and reports over the current (merged) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.functions.money import to_numeric
from lakefold.operators import constraints as c
from lakefold.operators.compaction import drop_copies
from lakefold.plans.merges import current_rows
from lakefold.sources.raw import read_changes
from lakefold.spec import BANK_ACCOUNTS, CUSTOMERS, ROW_IN_FILE, SRC_FILE, TRANSACTIONS


def money_sum(col) -> F.Column:
    """Sum of money held as double, added exactly as decimals so the result does
    not depend on the order partitions are combined in."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,10)")).cast("double")


def current_tables(spark: SparkSession, raw_dir: str, names=("customers", "bank_accounts",
                                                              "transactions")) -> dict:
    """The current rows of each named table, computed without writing anything."""
    specs = {"customers": CUSTOMERS, "bank_accounts": BANK_ACCOUNTS,
             "transactions": TRANSACTIONS}
    return {n: current_rows(spark, raw_dir, specs[n]) for n in names}


def _email_dupes(customers: DataFrame) -> DataFrame:
    return (customers.where(F.col("email").isNotNull()).groupBy("email")
            .agg(F.count(F.lit(1)).alias("customers"), F.min("id").alias("min_id"))
            .where(F.col("customers") > 1))


def _not_null(t: dict) -> DataFrame:
    return c.union_all([
        c.null_violations(t["customers"], "customers", "id", CUSTOMERS.not_null),
        c.null_violations(t["transactions"], "transactions", "id", TRANSACTIONS.not_null)])


def _foreign_keys(t: dict) -> DataFrame:
    return c.union_all([
        c.dangling_references(t["bank_accounts"], t["customers"], "bank_accounts", "id",
                              "customer_id", "id"),
        c.dangling_references(t["transactions"], t["bank_accounts"], "transactions", "id",
                              "account_number", "account_number")])


def _sizes(t: dict) -> DataFrame:
    return c.union_all([
        c.size_violations(t[s.name], s.name, "id", s.text_limits, s.money)
        for s in (CUSTOMERS, BANK_ACCOUNTS, TRANSACTIONS)])


def check_email_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Emails held by more than one current customer (exact text)."""
    return _email_dupes(current_tables(spark, raw_dir, ("customers",))["customers"])


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULLs in the source's NOT NULL columns of current customers and transactions."""
    # Whether there is a value says enough.
    return _not_null({spec.name: current_rows(spark, raw_dir, spec, spec.not_null,
                                              lambda c: F.when(F.col(c).isNotNull(), True))
                      for spec in (CUSTOMERS, TRANSACTIONS)})


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts of unknown customers and transactions of unknown accounts."""
    return _foreign_keys(current_tables(spark, raw_dir))


def check_lengths_precision(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values longer than their source column or money that NUMERIC(15,2) cannot hold."""
    return _sizes(current_tables(spark, raw_dir))


def silver_constraint_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violation counts per table and check over all current tables."""
    t = current_tables(spark, raw_dir)
    counts = c.union_all([
        _email_dupes(t["customers"]).select(F.lit("customers").alias("table_name"),
                                            F.lit("unique_email").alias("check_name")),
        _not_null(t).select("table_name", F.lit("not_null").alias("check_name")),
        _foreign_keys(t).select(F.col("child_table").alias("table_name"),
                                F.lit("foreign_key").alias("check_name")),
        _sizes(t).select("table_name", F.lit("length_precision").alias("check_name")),
    ]).groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("violations"))
    # The checks that apply to each table, reported even with no violation.
    applicable = spark.createDataFrame([
        ("customers", "unique_email"), ("customers", "not_null"),
        ("transactions", "not_null"), ("bank_accounts", "foreign_key"),
        ("transactions", "foreign_key"), ("customers", "length_precision"),
        ("bank_accounts", "length_precision"), ("transactions", "length_precision"),
    ], "table_name string, check_name string")
    return (applicable.join(counts, ["table_name", "check_name"], "left")
            .select("table_name", "check_name",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def conform_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw account balances as NUMERIC(15,2), flagging values that do not fit."""
    rows = drop_copies(read_changes(spark, raw_dir, BANK_ACCOUNTS))
    dec = to_numeric("balance")
    fits = ~(F.col("balance").isNotNull() & dec.isNull())
    return rows.select(SRC_FILE, ROW_IN_FILE, "id", dec.alias("balance_dec"),
                       fits.alias("conform_ok"))


def customer_account_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per current customer: accounts, their total balance and their transactions.

    Accounts and transactions are aggregated before joining, so each join is
    one row per key on both sides and the house account's transactions are
    combined map-side.
    """
    t = current_tables(spark, raw_dir)
    accounts = t["bank_accounts"]
    txn_per_account = (t["transactions"].where(F.col("account_number").isNotNull())
                       .groupBy("account_number").agg(F.count(F.lit(1)).alias("_txns")))
    # Accounts of one customer may share a number; its transactions count once.
    acct_txns = (accounts.where(F.col("account_number").isNotNull())
                 .select("customer_id", "account_number").distinct()
                 .join(txn_per_account, "account_number")
                 .groupBy("customer_id").agg(F.sum("_txns").alias("transactions")))
    per_customer = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), money_sum("balance").alias("total_balance"))
    return (t["customers"].select("id")
            .join(per_customer, F.col("id") == F.col("customer_id"), "left").drop("customer_id")
            .join(acct_txns, F.col("id") == F.col("customer_id"), "left")
            .select("id", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    F.coalesce("total_balance", F.lit(0.0)).alias("total_balance"),
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions")))


def account_net_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deposits, withdrawals and net flow per account over current transactions."""
    txns = current_rows(spark, raw_dir, TRANSACTIONS, ["account_number", "type", "amount"])
    kind = F.lower(F.trim("type"))
    dep = money_sum(F.when(kind == "deposit", F.col("amount")))
    wd = money_sum(F.when(kind == "withdrawal", F.col("amount")))
    out = txns.where(F.col("account_number").isNotNull()).groupBy("account_number").agg(
        F.coalesce(dep, F.lit(0.0)).alias("deposits"),
        F.coalesce(wd, F.lit(0.0)).alias("withdrawals"), F.count(F.lit(1)).alias("txns"))
    net = (F.col("deposits").cast("decimal(38,10)")
           - F.col("withdrawals").cast("decimal(38,10)")).cast("double")
    return out.select("account_number", "deposits", "withdrawals", net.alias("net"), "txns")


def transactions_daily_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transaction count and amount per day and type over current transactions."""
    txns = current_rows(spark, raw_dir, TRANSACTIONS, ["date", "type", "amount"])
    return txns.groupBy(F.to_date("date").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("txns"), money_sum("amount").alias("amount"))

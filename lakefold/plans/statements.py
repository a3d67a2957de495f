"""Account statements, and whether balances agree with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.functions.money import to_numeric
from lakefold.operators.ordering import time_chunk
from lakefold.operators.running import LINE, TOTAL, with_running_total
from lakefold.plans.merges import current_rows
from lakefold.session import workspace
from lakefold.spec import BANK_ACCOUNTS, TRANSACTIONS


def signed_amount() -> Column:
    """What a transaction adds to its account; NULL if its type or amount says nothing."""
    kind, amount = F.lower(F.trim("type")), to_numeric("amount")
    return F.when(kind == "deposit", amount).when(kind == "withdrawal", -amount).cast("decimal(15,2)")


def write_statements(transactions: DataFrame, output: str) -> None:
    """Write each account's transactions in order, with the balance after each, by month.

    Transactions without an account number or a date are set aside in a folder of their own.
    """
    complete = F.col("account_number").isNotNull() & F.col("date").isNotNull()
    transactions.where(~complete).write.mode("overwrite").parquet(f"{output}/incomplete")
    lines = transactions.where(complete).select(
        "account_number", "id", "date",
        F.coalesce(signed_amount(), F.lit(0).cast("decimal(15,2)")).alias("signed_amount"))
    month = F.trunc("date", "month")
    (with_running_total(lines, "account_number", ["date", "id"], "signed_amount", time_chunk("date"), month)
     .select("account_number", month.alias("month"), LINE, "id", "date", "signed_amount",
             F.col(TOTAL).alias("balance_after"))
     .hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{output}/statements"))


STATEMENTS = ("account_number string, month date, line bigint, id bigint, date timestamp_ntz, "
              "signed_amount decimal(15,2), balance_after decimal(38,2)")


def account_statements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly statements of all accounts over the current transactions."""
    output = workspace(spark, "account_statements")
    write_statements(current_rows(spark, raw_dir, TRANSACTIONS), output)
    return spark.read.schema(STATEMENTS).parquet(f"{output}/statements").select(
        "account_number", "month", "line", "id", "date", "signed_amount", "balance_after")


def account_balance_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each current account's balance against the net flow of its current transactions."""
    signed = signed_amount()
    flows = (current_rows(spark, raw_dir, TRANSACTIONS).where(F.col("account_number").isNotNull())
             .groupBy("account_number").agg(F.sum(signed).alias("flow"),
                                            F.count_if(signed.isNull()).alias("unknown")))
    accounts = current_rows(spark, raw_dir, BANK_ACCOUNTS).select(
        "id", "account_number", to_numeric("balance").alias("balance"))
    net_flow = F.coalesce("flow", F.lit(0)).cast("decimal(38,2)")
    return (accounts.join(flows, "account_number", "left")
            .withColumn("net_flow", net_flow)
            .withColumn("difference", (F.col("balance") - F.col("net_flow")).cast("decimal(38,2)"))
            .select("id", "account_number", "balance", "net_flow",
                    F.coalesce("unknown", F.lit(0)).alias("uncounted"), "difference",
                    F.coalesce(F.col("difference") == 0, F.lit(False)).alias("agrees")))

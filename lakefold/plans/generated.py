"""Seeded bank data sized from the raw customer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.operators.generate import generate_bank
from lakefold.operators.keys import assign_ids, fill_defaults
from lakefold.session import workspace
from lakefold.sources.raw import read_snapshot
from lakefold.spec import CUSTOMERS, ROW_IN_FILE, SRC_FILE, TIME_ORDER

SEED = 42
# Source defaults for columns an insert may omit.
ACCOUNT_DEFAULTS = {"balance": 0.0}


def generate_seed_bank(spark: SparkSession, raw_dir: str, seed: int = SEED) -> DataFrame:
    """As many generated customers (with account, transaction, activity) as the snapshot has."""
    n = read_snapshot(spark, raw_dir, CUSTOMERS).count()
    return generate_bank(spark, n, seed)


def accounts_with_defaults(inserts: DataFrame) -> DataFrame:
    """Account inserts with source defaults filled for omitted columns."""
    return fill_defaults(inserts, ACCOUNT_DEFAULTS).select(
        SRC_FILE, ROW_IN_FILE, "id", "account_number", "customer_id", "balance")


def new_customer_ids(spark: SparkSession, raw_dir: str, inserts: DataFrame) -> DataFrame:
    """Sequential ids for new customers, after the snapshot's largest id."""
    top = read_snapshot(spark, raw_dir, CUSTOMERS).agg(F.max("id")).first()[0] or 0
    numbered = assign_ids(inserts.select(*TIME_ORDER), TIME_ORDER, top, workspace(spark, "new_customer_ids"))
    return numbered.select(SRC_FILE, ROW_IN_FILE, "new_id")

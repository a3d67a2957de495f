"""Bronze jobs: landing raw files and exposing them through the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from lakefold.session import workspace
from lakefold.sinks.bronze import land_files
from lakefold.sources import catalog
from lakefold.sources.raw import read_changes, read_raw, read_snapshot, table_path
from lakefold.spec import BANK_ACCOUNTS, ROW_IN_FILE


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


# Bronze columns the lake declares for the account change files.
BRONZE_ACCOUNTS = _schema(
    ("op", StringType()), ("id", LongType()), ("account_number", StringType()),
    ("balance", DoubleType()), ("customer_id", LongType()),
    ("cdc_timestamp", TimestampNTZType()), ("cdc_operation", StringType()),
    ("extra_note", StringType()))
# The account change table as first declared in the catalog.
DECLARED_ACCOUNT_CHANGES = _schema(
    ("op", StringType()), ("id", IntegerType()), ("account_number", StringType()),
    ("balance", DoubleType()), ("customer_id", IntegerType()),
    ("cdc_timestamp", TimestampNTZType()), ("cdc_operation", StringType()),
    ("legacy_flag", StringType()))


def bronze_landing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the account snapshot and changes as named files; count rows per file."""
    work = workspace(spark, "bronze_landing")
    root = f"{work}/bronze"
    rows = (read_snapshot(spark, raw_dir, BANK_ACCOUNTS)
            .unionByName(read_changes(spark, raw_dir, BANK_ACCOUNTS), allowMissingColumns=True))
    land_files(spark, rows, root)
    # Snapshot and change files differ in columns; read them all with the union.
    landed = spark.read.schema(rows.schema).parquet(f"{root}/public/bank_accounts")
    name = F.concat(F.lit("public/bank_accounts/"), F.col("_metadata.file_name"))
    return landed.groupBy(name.alias("file_name")).agg(
        F.countDistinct(ROW_IN_FILE).alias("rows"))


def external_bronze_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw account changes through a catalog table with the declared bronze schema."""
    name = f"bronze_bank_accounts_{uuid.uuid4().hex[:8]}"
    return catalog.register_external(spark, name, table_path(raw_dir, "acct_changes"),
                                     BRONZE_ACCOUNTS)


def catalog_schema_sync(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the account changes and report columns added, retyped or deprecated."""
    name = f"bank_accounts_changes_{uuid.uuid4().hex[:8]}"
    location = table_path(raw_dir, "acct_changes")
    catalog.register_external(spark, name, location, DECLARED_ACCOUNT_CHANGES)
    observed = read_raw(spark, raw_dir, "acct_changes").schema
    drift = catalog.sync_table_schema(spark, name, DECLARED_ACCOUNT_CHANGES, observed)
    schema = StructType([StructField(c, StringType()) for c in
                         ("column_name", "change", "declared_type", "observed_type")])
    return spark.createDataFrame(drift, schema)

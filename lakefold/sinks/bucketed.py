"""Hash-bucketed silver tables stored as Parquet partitioned by bucket.

A table is a folder with one ``bucket=<n>`` sub-folder per bucket (NULL
values of the bucketed column land in Spark's default partition).  A merge
rewrites only the buckets that lose or receive rows: the merged rows of those
buckets are first written to a staging folder named after the batch, then
published with dynamic partition overwrite, which replaces exactly the
buckets present in the staged rows and leaves every other bucket's files
untouched.  A bucket that loses its last row is replaced by an empty file.
The same publish serves any partition column, such as the file groups of a
copy-on-write table.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.functions.buckets import BUCKET, bucket
from lakefold.session import ADVISORY
from lakefold.sources.fs import glob_files

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Target size of a silver data file: 128 MiB. A write task reads as much, and holds several times that in memory.
TARGET_FILE_BYTES = 134_217_728


@contextmanager
def target_file_size(spark: SparkSession, size: int = TARGET_FILE_BYTES):
    """Within the block, REBALANCE cuts write tasks (and so files) near ``size``."""
    previous = spark.conf.get(ADVISORY, None)
    spark.conf.set(ADVISORY, str(size))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(ADVISORY)
        else:
            spark.conf.set(ADVISORY, previous)


def with_bucket(df: DataFrame, column: str, num_buckets: int = 16) -> DataFrame:
    return df.withColumn(BUCKET, bucket(column, num_buckets))


def _write_partitioned(df: DataFrame, path: str, mode: str, overwrite: str) -> None:
    # REBALANCE lets AQE split a large bucket into several advisory-sized
    # files instead of funnelling it through one task.
    (df.hint("rebalance", BUCKET).write.mode(mode)
       .option("partitionOverwriteMode", overwrite)
       .partitionBy(BUCKET).parquet(path))


def keep_schema(rows: DataFrame, table_path: str, columns: list[str]) -> None:
    """Give a partitioned table that has no file yet an empty one, so that it can be read."""
    if not glob_files(rows.sparkSession, "/".join([table_path, *"*" * len(columns), "*.parquet"])):
        folder = "/".join(f"{column}=none" for column in columns)
        rows.sparkSession.createDataFrame([], rows.drop(*columns).schema).write.mode("overwrite").parquet(
            f"{table_path}/{folder}")


def write_bucketed(df: DataFrame, path: str, column: str, num_buckets: int = 16) -> None:
    """Replace the whole table at ``path`` with ``df`` laid out in buckets."""
    with target_file_size(df.sparkSession):
        _write_partitioned(with_bucket(df, column, num_buckets), path, "overwrite", "static")


def bucket_filter(buckets: Iterable[int | None]) -> F.Column:
    """Predicate on the partition column that Spark uses to prune folders."""
    values = list(buckets)
    known = [b for b in values if b is not None]
    cond = F.col(BUCKET).isin(known) if known else F.lit(False)
    if any(b is None for b in values):
        cond = cond | F.col(BUCKET).isNull()
    return cond


def stage_partitions(rows: DataFrame, staging_path: str, column: str) -> None:
    """Write the complete new content of the partitions being replaced."""
    with target_file_size(rows.sparkSession):
        (rows.hint("rebalance", column).write.mode("overwrite").partitionBy(column)
         .parquet(staging_path))


def publish_staged(spark: SparkSession, schema, table_path: str, staging_path: str,
                   impacted: DataFrame, column: str, check_emptied: bool = True) -> list:
    """Replace the ``impacted`` partitions of a table with the staged rows.

    Dynamic partition overwrite replaces exactly the partitions present in
    the staged rows and keeps every other partition's files; partitions left
    with no row are replaced by an empty file.  Publishing the same staging
    again gives the same table, so an interrupted publish is simply repeated.
    Returns the emptied partition values.
    """
    staged = spark.read.schema(schema).parquet(staging_path)
    # Staged files are already laid out per partition, so publishing them
    # needs no second shuffle.
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(table_path))
    if not check_emptied:
        return []
    present = staged.select(column).distinct()
    emptied = [r[0] for r in impacted.select(column).distinct()
               .join(present, impacted[column].eqNullSafe(present[column]), "left_anti")
               .collect()]
    data_schema = staged.drop(column).schema
    for value in emptied:
        folder = f"{table_path}/{column}={DEFAULT_PARTITION if value is None else value}"
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(folder)
    return emptied

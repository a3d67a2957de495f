"""Reading the corpus tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakefold.session import workspace


#: Rows that a Python worker gets at once: documents are long, and every core has its own batch.
BATCH_ROWS = "1000"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def arrow_batches(spark: SparkSession, rows: int):
    """Within the block, Python workers get ``rows`` rows at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor never costs more than the step it was working on.
    """
    spark = df.sparkSession
    path = workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

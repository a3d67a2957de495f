"""Progress records: what input a table has consumed, written after the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

PROGRESS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("batch_id", StringType()),
    StructField("last_file", StringType()),
    StructField("change_rows", LongType()),
    StructField("recorded_at", TimestampNTZType()),
])


def one_row(spark: SparkSession, values: tuple, schema: StructType | str) -> DataFrame:
    """A frame of one row made of literals: unlike rows sent from Python, it needs no Python worker."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0, 1, 1, 1).select(
        *[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(values, fields, strict=True)])


def record_progress(spark: SparkSession, path: str, table_name: str, batch_id: str,
                    last_file: str | None, change_rows: int) -> None:
    """Append one progress row; call only once the batch's data is published."""
    row = (table_name, batch_id, last_file, int(change_rows or 0),
           dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat())
    one_row(spark, row, PROGRESS_SCHEMA).write.mode("append").parquet(path)


def file_list_digest(name: str = "src_file"):
    """Aggregate that tells lists of file names apart, whatever their order."""
    return F.hex(F.sum(F.xxhash64(name).cast("decimal(38,0)")).cast("string").cast("binary"))

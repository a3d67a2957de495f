"""Sequential surrogate keys and source defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def assign_ids(rows: DataFrame, order: Sequence[str], start_after: int, work: str,
               name: str = "new_id") -> DataFrame:
    """Number ``rows`` start_after+1, start_after+2, ... in ``order``, without gaps.

    ``order`` must be unique per row. The rows are cut into ranges of about equal
    size, however close together they lie, and written to the new folder ``work``
    with their place in their range. So they are cut and sorted once, and the
    numbers stay the same if a task is repeated. Each range then starts where the
    one before it ends.
    """
    # The number holds the range in its upper bits and counts rows in the lower 33.
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(name, F.monotonically_increasing_id()).write.parquet(work))
    placed = rows.sparkSession.read.schema(StructType([*rows.schema, StructField(name, LongType())])).parquet(work)
    part = F.shiftright(name, 33)
    # One row per range, so a window over all of them is small.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_range")).agg(F.count("*").alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    place = F.col(name).bitwiseAND((1 << 33) - 1)
    return (placed.join(F.broadcast(starts), part == F.col("_range"))
            .withColumn(name, F.lit(start_after + 1).cast("bigint") + F.col("_start") + place)
            .drop("_range", "_start"))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each column missing from ``df`` with its default; present columns,
    explicit NULLs included, are kept as they are."""
    for column, value in defaults.items():
        if column not in df.columns:
            df = df.withColumn(column, F.lit(value))
    return df

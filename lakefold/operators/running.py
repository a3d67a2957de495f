"""Running totals and line numbers per key, without one task per key.

The rows of a key are cut into chunks of time. Windows run within a chunk; what
came before it is added from a summary of one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTAL, LINE = "running_total", "line"


def with_running_total(rows: DataFrame, key: str, order: Sequence[str], amount: str,
                       chunk: Column, page: Column) -> DataFrame:
    """Add the sum of ``amount`` up to each row of a key, and its line within a ``page``.

    ``order`` must be unique within a key. ``chunk`` must never decrease along it,
    and each chunk must lie in one page (a page may be a month, a chunk an hour).
    """
    rows = rows.withColumn("_chunk", chunk).withColumn("_page", page)
    inside = (Window.partitionBy(key, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(key, "_page", "_chunk").agg(
        F.sum(amount).alias("_sum"), F.count("*").alias("_rows")).select(
        key, "_chunk",
        F.coalesce(F.sum("_sum").over(earlier.partitionBy(key)), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum("_rows").over(earlier.partitionBy(key, "_page")), F.lit(0)).alias("_rows"))
    return (rows.withColumn(TOTAL, F.sum(amount).over(inside)).withColumn(LINE, F.count("*").over(inside))
            .join(before, [key, "_chunk"])
            .withColumn(TOTAL, (F.col(TOTAL) + F.col("_sum")).cast("decimal(38,2)"))
            .withColumn(LINE, F.col(LINE) + F.col("_rows")).drop("_chunk", "_page", "_sum", "_rows"))

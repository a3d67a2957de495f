"""As-of join: each left row with the last right row of its key up to its time.

Both sides are merged in time order and cut into chunks of time. Within a chunk a
window carries the last right row forward; between chunks, only each chunk's last
right row travels. No left row meets more than one right row, and a key that holds
much of both sides is spread over its chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefold.operators.ordering import CHUNK, time_chunk

FOUND = "found"


def join_as_of(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_order: Sequence[str],
               unit: str = "hour") -> DataFrame:
    """``left`` with a struct ``found`` of the matching right row, null if there is none.

    Keys must have the same names and not be null. The first column of
    ``right_order`` is the right side's time, null for rows valid from the start;
    the others decide between rows of the same time.
    """
    keys, start = list(keys), right_order[0]
    row = F.struct(*(F.col(c) for c in [*right_order, *(c for c in right.columns if c not in right_order)]))
    rights = right.select(*keys, F.col(start).alias("_time"), F.lit(0).alias("_side"), row.alias("_row"))
    lefts = left.select(*keys, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct("*").alias("_left"))
    events = rights.unionByName(lefts, allowMissingColumns=True).withColumn(CHUNK, time_chunk("_time", unit))

    # Nulls come first, both in windows and in structs.
    within = (Window.partitionBy(*keys, CHUNK).orderBy("_time", "_side", "_row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    ends = events.groupBy(*keys, CHUNK).agg(F.max("_row").alias("_end")).select(
        *keys, CHUNK, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    return (events.withColumn("_last", F.last("_row", ignorenulls=True).over(within)).where("_side = 1")
            .join(ends, [*keys, CHUNK]).select("_left.*", F.coalesce("_last", "_before").alias(FOUND)))

"""Neighbours and positions of rows in a per-key order, without one task per key.

A window partitioned by key alone sends every row of a hot key to one task.
Here the rows of a key are cut into chunks by a column that grows with the
order (for instance the hour of the commit time).  Windows run per
(key, chunk); a small per-chunk summary, at most one row per chunk of a key,
then carries the previous and next row and the running row count across
chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREV = "_prev"
NEXT = "_next"
POS = "_pos"
CHUNK = "_chunk"


def time_chunk(ts: str, unit: str = "hour", floor: str = "0001-01-01 00:00:00") -> Column:
    """``ts`` truncated to ``unit`` (``minute`` cuts a very hot key finer);
    rows without a time go to one chunk before all others."""
    return F.coalesce(F.date_trunc(unit, F.col(ts)).cast("timestamp_ntz"),
                      F.lit(floor).cast("timestamp_ntz"))


def hour_chunk(ts: str) -> Column:
    return time_chunk(ts, "hour")


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    chunk: Column, carry: Sequence[str] | None = None,
                    position: bool = True) -> DataFrame:
    """Add ``_prev``/``_next`` (struct of ``order`` + ``carry`` of the adjacent
    row of the same key, NULL at the ends) and ``_pos`` (1-based position).

    ``chunk`` must never decrease along ``order`` within a key, and ``order``
    must be unique within a key.
    """
    keys, order = list(keys), list(order)
    carry = [c for c in (carry or []) if c not in order]
    event = F.struct(*[F.col(c) for c in order + carry])
    framed = df.withColumn(CHUNK, chunk).withColumn("_event", event)

    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c) for c in order])
    framed = (framed.withColumn("_p", F.lag("_event").over(in_chunk))
              .withColumn("_n", F.lead("_event").over(in_chunk)))
    if position:
        framed = framed.withColumn("_i", F.row_number().over(in_chunk))

    heads = framed.groupBy(*keys, CHUNK).agg(
        F.min("_event").alias("_first"), F.max("_event").alias("_last"),
        F.count(F.lit(1)).alias("_rows"))
    across = Window.partitionBy(*keys).orderBy(CHUNK)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select(
        *keys, CHUNK,
        F.lag("_last").over(across).alias("_chunk_prev"),
        F.lead("_first").over(across).alias("_chunk_next"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))

    out = framed.join(heads, keys + [CHUNK], "left")
    out = (out.withColumn(PREV, F.coalesce("_p", "_chunk_prev"))
           .withColumn(NEXT, F.coalesce("_n", "_chunk_next")))
    if position:
        out = out.withColumn(POS, (F.col("_offset") + F.col("_i")).cast("long"))
    return out.drop("_event", "_p", "_n", "_i", "_chunk_prev", "_chunk_next", "_offset", CHUNK)

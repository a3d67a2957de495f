"""Change-log compaction: validity, quarantine and the winning change per key.

The winner per key is found with a grouped ``max`` over a struct whose
leading fields are the ordering columns.  Unlike a window over the key, the
aggregate is combined map-side before the shuffle, so a hot key (a house
account holding a large share of the log) reaches the reducer as one row per
map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefold.functions.operations import invalid_reason, valid_operation
from lakefold.spec import CDC_OPERATION, CDC_TIMESTAMP, ROW_IN_FILE, SRC_FILE, TIME_ORDER

REASON = "reason"
IDENTITY = (SRC_FILE, ROW_IN_FILE)


def drop_copies(df: DataFrame, identity: Sequence[str] = IDENTITY) -> DataFrame:
    """One row per landed position; a file landed twice yields identical rows."""
    return df.dropDuplicates(list(identity))


def with_reason(changes: DataFrame, keys: Sequence[str] = ("id",),
                ts: str | None = CDC_TIMESTAMP,
                operation: str = CDC_OPERATION) -> DataFrame:
    return changes.withColumn(REASON, invalid_reason(keys, ts, operation))


def valid_changes(changes: DataFrame, keys: Sequence[str] = ("id",),
                  ts: str | None = CDC_TIMESTAMP,
                  operation: str = CDC_OPERATION) -> DataFrame:
    """Rows that can be applied: key and commit time set, operation exact."""
    return changes.where(invalid_reason(keys, ts, operation).isNull())


def invalid_changes(changes: DataFrame, keys: Sequence[str] = ("id",),
                    ts: str | None = CDC_TIMESTAMP,
                    operation: str = CDC_OPERATION) -> DataFrame:
    """Rows set aside, whole, with the reason in an extra ``reason`` column."""
    return with_reason(changes, keys, ts, operation).where(F.col(REASON).isNotNull())


def latest_changes(changes: DataFrame, keys: Sequence[str] = ("id",),
                   order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """The last change per key by ``order``, as stored; deletes stay as tombstones.

    Exact copies of a row compare equal, so they count once.  Callers pass
    only valid changes: the ordering columns must not be NULL.  Maps can't be
    compared; they are carried along and never decide between rows.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in changes.columns if c not in keys and c not in order]
    comparable = [c for c in rest if "map<" not in changes.schema[c].dataType.simpleString()]
    row, rank = F.struct(*order, *rest), F.struct(*order, *comparable)
    winner = F.max(row) if comparable == rest else F.max_by(row, rank)
    compacted = changes.groupBy(*keys).agg(winner.alias("_winner"))
    return compacted.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in order + rest]
                            ).select(*changes.columns)


def latest_with_ties(changes: DataFrame, keys: Sequence[str] = ("id",),
                     ts: str = CDC_TIMESTAMP, operation: str = CDC_OPERATION) -> DataFrame:
    """All rows at each key's greatest commit time, ties and copies kept.

    The greatest time is taken over every row of the key whatever its
    operation; rows at that time are then kept only with a valid operation,
    so a key whose newest row is malformed yields nothing.  Joining back on
    (key, time) spreads a hot key over many partitions.
    """
    keys = list(keys)
    with_key = changes.where(F.col(ts).isNotNull())
    for k in keys:
        with_key = with_key.where(F.col(k).isNotNull())
    newest = with_key.groupBy(*keys).agg(F.max(ts).alias(ts))
    return (with_key.join(newest, keys + [ts], "left_semi")
            .where(valid_operation(operation)))

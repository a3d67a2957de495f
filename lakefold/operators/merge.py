"""Keyed merge of a compacted change batch into a table.

The merge is the three-clause ``MERGE`` of a table format written as plain
DataFrame algebra: target rows whose key has no change survive (anti join),
and every non-delete winner is written as a whole row (union).  An insert of
an existing key therefore replaces it and an update of an unknown key
inserts it; a delete of an unknown key adds nothing unless the compatibility
mode asks for its tombstone row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefold.spec import CDC_OPERATION

IGNORE = "ignore"
INSERT = "insert"


def apply_changes(target: DataFrame, latest: DataFrame, keys: Sequence[str] = ("id",),
                  columns: Sequence[str] | None = None, operation: str = CDC_OPERATION,
                  delete_value: str = "DELETE", unmatched_delete: str = IGNORE) -> DataFrame:
    """Apply one winner per key (``latest``) to ``target``.

    Columns of ``columns`` missing from either side are NULL-padded, so a
    batch may add or omit columns.
    """
    keys = list(keys)
    columns = list(columns or target.columns)
    is_delete = F.col(operation) == delete_value
    pad = _padder(columns)
    survivors = pad(target).join(latest.select(*keys), keys, "left_anti")
    upserts = pad(latest.where(~is_delete))
    merged = survivors.unionByName(upserts)
    if unmatched_delete == INSERT:
        orphans = pad(latest.where(is_delete).join(target.select(*keys), keys, "left_anti"))
        merged = merged.unionByName(orphans)
    elif unmatched_delete != IGNORE:
        raise ValueError(f"unmatched_delete must be {IGNORE!r} or {INSERT!r}")
    return merged


def _padder(columns: Sequence[str]):
    def pad(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])
    return pad

"""Predicates and mappings over the change envelope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakefold.spec import CDC_OPERATION, CDC_TIMESTAMP, OP

# Long operation names a change may carry, exactly as the replication rules
# write them; anything else (NULL, other case, padded) cannot be applied.
VALID_OPERATIONS = ("INSERT", "UPDATE", "DELETE")
# Short operation codes and the long names they stand for.
SHORT_CODES = {"I": "INSERT", "U": "UPDATE", "D": "DELETE"}

NULL_KEY = "null_key"
NULL_TIMESTAMP = "null_timestamp"
BAD_OPERATION = "bad_operation"


def is_in(col: Column, values: Sequence[str]) -> Column:
    """``col IN values`` that is false, never NULL, for a NULL ``col``."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def valid_operation(operation: str = CDC_OPERATION) -> Column:
    return is_in(F.col(operation), VALID_OPERATIONS)


def valid_short_op(op: str = OP) -> Column:
    return is_in(F.col(op), list(SHORT_CODES))


def invalid_reason(keys: Sequence[str] = ("id",), ts: str | None = CDC_TIMESTAMP,
                   operation: str = CDC_OPERATION) -> Column:
    """Why a change row cannot be applied, or NULL when it can.

    A NULL key comes first, then a NULL commit time, then an operation that
    is not exactly one of the valid names.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    reason = F.when(null_key, F.lit(NULL_KEY))
    if ts is not None:
        reason = reason.when(F.col(ts).isNull(), F.lit(NULL_TIMESTAMP))
    return reason.when(~valid_operation(operation), F.lit(BAD_OPERATION))


def long_operation(op: str = OP) -> Column:
    """Long operation name for an exact short code; NULL for anything else."""
    c = F.col(op)
    expr = None
    for short, long in SHORT_CODES.items():
        expr = (F.when(c == short, F.lit(long)) if expr is None
                else expr.when(c == short, F.lit(long)))
    return expr

"""Conforming floating-point money to the source type NUMERIC(15,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_numeric(col: str, precision: int = 15, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals, NULL if it does not fit.

    The double is taken at its shortest decimal text (what ``CAST AS STRING``
    prints), read exactly as a decimal and rounded there, so 2.675 becomes
    2.68 rather than suffering binary rounding.
    """
    text = F.col(col).cast("string")
    exact = text.try_cast(f"decimal(38,{min(18, 38 - precision + scale)})")
    rounded = F.round(exact, scale)
    return rounded.try_cast(f"decimal({precision},{scale})")

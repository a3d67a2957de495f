"""Set-based checks of the source database's constraints on lake tables.

The source enforces keys, NOT NULL, foreign keys and column sizes; the lake
does not, so each check returns the violating rows.  Every check is a single
aggregate or join, never a per-row lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NUMERIC(15,2): at most 13 integer digits and two decimals.
MONEY_LIMIT = 10.0 ** 13
MONEY_TOLERANCE = 1e-9


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values held by more than one row; NULL keys never collide."""
    keys = list(keys)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def null_violations(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per (row, column) holding NULL in a NOT NULL column, in one pass."""
    # Spark moves this plain condition ahead of joins, so that rows without a NULL aren't shuffled.
    missing = df.where(reduce(or_, [F.col(c).isNull() for c in columns]))
    tagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (missing.select(key, F.explode(F.array_compact(tagged)).alias("column_name"))
            .select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "column_name"))


def dangling_references(child: DataFrame, parent: DataFrame, child_table: str, child_key: str,
                        fk: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent value.

    Distinct references are checked first: a reference shared by a large
    share of the children (a house account) is collapsed map-side to one
    row before any shuffle, and only the references found dangling, usually
    few, are joined back to the child rows.
    """
    refs = child.select(F.col(fk).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    parents = parent.select(F.col(parent_col).alias("_ref")).where(F.col("_ref").isNotNull())
    dangling = refs.join(parents, "_ref", "left_anti")
    return (child.join(dangling, F.col(fk) == F.col("_ref"), "left_semi")
            .select(F.lit(child_table).alias("child_table"), F.col(child_key).alias("child_id"),
                    F.col(fk).cast("string").alias("ref_value")))


def money_fits(col: str) -> F.Column:
    """True when a double fits NUMERIC(15,2): under 10^13 and on whole cents."""
    c = F.col(col)
    return (F.abs(c) < F.lit(MONEY_LIMIT)) & (
        F.abs(c - F.round(c, 2)) <= F.lit(MONEY_TOLERANCE))


def size_violations(df: DataFrame, table: str, key: str, text_limits: dict,
                    money: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) whose text is too long or whose money does not fit."""
    checks = [F.when(F.char_length(c) > F.lit(n), F.lit(c)) for c, n in text_limits.items()]
    checks += [F.when(F.col(c).isNotNull() & ~money_fits(c), F.lit(c)) for c in money]
    return (df.select(key, F.explode(F.array_compact(F.array(*checks))).alias("column_name"))
            .select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "column_name"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)

"""Snapshot of a relational table over JDBC, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_snapshot_jdbc(spark: SparkSession, url: str, table: str, key: str,
                       partitions: int, properties: dict | None = None) -> DataFrame:
    """Copy a whole table, split into ``partitions`` ranges of its numeric key.

    The key's bounds are read first with one small query, so every range
    query reads a disjoint slice and together they return each row once.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=props)

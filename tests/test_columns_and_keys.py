"""Columns that come and go, keys of several parts, and values kept as stored."""

from __future__ import annotations

import datetime as dt

from lakefold.operators.compaction import latest_changes

NOON = dt.datetime(2024, 3, 1, 12)
ROW = "customer bigint, number string, balance double, dms_timestamp timestamp_ntz, src_file string, row_in_file bigint"


def _changes(spark):
    rows = [("U", 1, "b", "new", NOON, "t/20240302.parquet", 1),
            ("I", 3, "a", "new", NOON, "t/20240302.parquet", 2),
            ("U", None, "a", "no key", NOON, "t/20240302.parquet", 3)]
    return spark.createDataFrame(rows, "op string, customer bigint, number string, note string, "
                                       "dms_timestamp timestamp_ntz, src_file string, row_in_file bigint")


def test_latest_change_with_a_map_column(spark):
    rows = [(1, "f1", 1, {"a": 1}), (1, "f2", 1, {"b": 2}), (2, "f1", 2, None)]
    changes = spark.createDataFrame(rows, "id bigint, src_file string, row_in_file bigint, tags map<string,int>")
    got = latest_changes(changes, ["id"], ["src_file", "row_in_file"]).collect()
    assert {r.id: r.tags for r in got} == {1: {"b": 2}, 2: None}

"""Purging raw files, shares of rewritten files, and functions run on records, in plain Python."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import assert_same
from lakefold.functions.buckets import bucket
from lakefold.operators.asof import join_as_of
from lakefold.operators.compaction import valid_changes
from lakefold.operators.merge import apply_changes
from lakefold.operators.records import process_records
from lakefold.plans import changelog, history, merges
from lakefold.sources.raw import read_changes, read_snapshot
from lakefold.spec import CUSTOMERS


def file_bytes(root):
    return {os.path.join(f, n): open(os.path.join(f, n), "rb").read()
            for f, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def test_shares_of_rewritten_files(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        want = []
        for spec in changelog.SPECS:
            rows = read_snapshot(spark, folder, spec).withColumn("b", bucket(spec.bucket_column, 16)).collect()
            first = {}
            for r in valid_changes(read_changes(spark, folder, spec)).collect():
                order = (r["cdc_timestamp"], r["src_file"], r["row_in_file"])
                first[r["id"]] = min(first.get(r["id"], order), order)
            ids = sorted({r["id"] for r in rows} & first.keys(), key=first.get)
            files, buckets = ({r[c] for r in rows} for c in ("src_file", "b"))
            for name, share in changelog.SHARES.items():
                some = set(ids if share is None else ids[:-(-len(rows) * share // 1000)])
                f, b = ({r[c] for r in rows if r["id"] in some} for c in ("src_file", "b"))
                want.append((spec.name, name, len(some), len(files), len(f), len(f) / len(files), len(buckets),
                             len(b), len(b) / len(buckets)))
        assert_same(changelog.changed_file_share(spark, folder).collect(), want)


def test_functions_are_retried_and_fail_alone(spark):
    rows = [(f"r{i}", None if i == 3 else str(i)) for i in range(9)]
    records = spark.createDataFrame(rows, "record_id string, data string")
    calls = {}

    def process(record):
        calls[record["record_id"]] = n = calls.get(record["record_id"], 0) + 1
        if record["record_id"] == "r5" or record["record_id"] == "r7" and n < 3:
            raise ValueError
        return record["data"]

    got = {r["record_id"]: tuple(r)[1:] for r in process_records(records, process).collect()}
    want = {i: ("Ok", data, 1) for i, data in rows}
    assert got == want | {"r5": ("ProcessingFailed", "5", 4), "r7": ("Ok", "7", 3)}


def test_reload_merges_into_the_old_load(spark, small_dir):
    log = history.reload_as_changes(spark, small_dir)
    old = read_snapshot(spark, small_dir, CUSTOMERS).select(*CUSTOMERS.columns)
    assert_same(apply_changes(old, log, ["id"], CUSTOMERS.columns).collect(),
                merges.current_rows(spark, small_dir, CUSTOMERS).collect())


def test_a_hot_key_is_joined_chunk_by_chunk(spark):
    times = [f"2024-01-0{1 + i // 24} {i % 24:02d}:30:00" for i in range(72)]
    right = spark.createDataFrame([("a", None, -1)] + [("a", t, i) for i, t in enumerate(times)] + [("b", times[9], 0)],
                                  "k string, at string, n int").withColumn("at", F.col("at").cast("timestamp_ntz"))
    lefts = [("a", "2023-01-01 00:00:00", -1), ("a", times[5], 5), ("a", "2024-01-02 00:00:00", 23),
             ("a", "2025-01-01 00:00:00", 71), ("b", times[8], None), ("c", times[8], None)]
    left = spark.createDataFrame(lefts, "k string, date string, want int").withColumn(
        "date", F.col("date").cast("timestamp_ntz"))
    found = join_as_of(left, right, ["k"], "date", ["at", "n"]).collect()
    assert len(found) == len(lefts) and all(r["want"] == (r["found"] and r["found"]["n"]) for r in found)

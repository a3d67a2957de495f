"""Operator tests on small rows built here, checked by brute force in Python."""

from __future__ import annotations

import base64
import datetime as dt
import json
import struct

import pytest
from pyspark.sql import functions as F

from lakefold.functions.buckets import bucket, SEED_ZERO_PREFIX
from lakefold.operators.compaction import latest_changes, valid_changes
from lakefold.operators.merge import apply_changes
from lakefold.operators.ordering import hour_chunk, with_neighbours
from lakefold.operators.records import dead_letters, decode_activity, transform_records
from lakefold.spec import FILE_ORDER, TIME_ORDER


def murmur3_32(data: bytes, seed: int = 0) -> int:
    """Reference Murmur3 x86 32-bit, written out for the test."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    rounds = len(data) // 4
    for i in range(rounds):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket_by_hand(v: int, n: int = 16) -> int:
    return (murmur3_32(struct.pack("<q", v)) & 0x7FFFFFFF) % n


def test_seed_prefix_hashes_to_zero(spark):
    assert spark.range(1).select(F.hash(F.lit(SEED_ZERO_PREFIX))).first()[0] == 0


def test_bucket_matches_murmur3_by_hand(spark):
    values = [0, 1, 34, -1, 2**31, -(2**40), 2**63 - 1, -(2**63), 123456789, None]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint").select(
        "v", bucket("v").alias("b")).collect()
    got = {r.v: r.b for r in rows}
    assert got[34] == 3
    assert got[None] is None
    for v in values:
        if v is not None:
            assert got[v] == bucket_by_hand(v), v


CHANGE_SCHEMA = ("src_file string, row_in_file bigint, op string, id bigint, balance double, "
                 "customer_id bigint, cdc_timestamp timestamp_ntz, cdc_operation string")
LONG = {"I": "INSERT", "U": "UPDATE", "D": "DELETE"}


def golden(spark):
    """The small account case: id 3's file order and time order disagree."""
    t0 = dt.datetime(2024, 1, 1)
    raw = [("20240101-1", 0, "U", 1, 110.0, 10, 1), ("20240101-1", 1, "U", 1, 120.0, 10, 2),
           ("20240101-1", 2, "D", 2, None, None, 3), ("20240101-1", 3, "I", 6, 600.0, 60, 4),
           ("20240101-1", 4, "I", 7, 700.0, 70, 5), ("20240101-1", 5, "U", 3, 330.0, 31, 9),
           ("20240101-2", 0, "D", 7, None, None, 6), ("20240101-2", 1, "U", 8, 800.0, 80, 7),
           ("20240101-2", 2, "U", 3, 310.0, 30, 8), ("20240101-2", 3, "D", 9, None, None, 10)]
    changes = spark.createDataFrame(
        [(f, r, op, i, b, c, t0 + dt.timedelta(minutes=m), LONG[op])
         for f, r, op, i, b, c, m in raw], CHANGE_SCHEMA)
    target = spark.createDataFrame(
        [(1, 100.0, 10), (2, 200.0, 20), (3, 300.0, 30), (4, 400.0, 40), (5, 500.0, 50)],
        "id bigint, balance double, customer_id bigint")
    return target, changes


def as_map(df):
    return {r.id: r.balance for r in df.collect()}


def test_golden_time_order(spark):
    target, changes = golden(spark)
    latest = latest_changes(valid_changes(changes), ["id"], TIME_ORDER)
    out = apply_changes(target, latest, ["id"], ["id", "balance", "customer_id"])
    assert as_map(out) == {1: 120, 3: 330, 4: 400, 5: 500, 6: 600, 8: 800}


def test_golden_file_order(spark):
    target, changes = golden(spark)
    latest = latest_changes(changes, ["id"], FILE_ORDER)
    out = apply_changes(target, latest, ["id"], ["id", "balance", "customer_id"])
    assert as_map(out) == {1: 120, 3: 310, 4: 400, 5: 500, 6: 600, 8: 800}


def test_golden_unmatched_delete_insert(spark):
    target, changes = golden(spark)
    latest = latest_changes(valid_changes(changes), ["id"], TIME_ORDER)
    out = apply_changes(target, latest, ["id"], ["id", "balance", "customer_id"],
                        unmatched_delete="insert")
    assert as_map(out) == {1: 120, 3: 330, 4: 400, 5: 500, 6: 600, 7: None, 8: 800, 9: None}


def test_compaction_skips_invalid_and_keeps_other_changes(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("f1", 0, "U", 1, 1.0, 1, t, "UPDATE"),
            ("f1", 1, "U", 1, 2.0, 1, t + dt.timedelta(1), "update"),   # bad case
            ("f1", 2, "U", None, 3.0, 1, t, "UPDATE"),                   # no key
            ("f1", 3, "U", 2, 4.0, 1, None, "UPDATE"),                   # no time
            ("f1", 0, "U", 1, 1.0, 1, t, "UPDATE")]                      # exact repeat
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    latest = latest_changes(valid_changes(changes), ["id"], TIME_ORDER).collect()
    assert [(r.id, r.balance) for r in latest] == [(1, 1.0)]


def test_neighbours_across_chunks_match_python(spark):
    # One hot key spread over several hours plus a few small keys.
    base = dt.datetime(2024, 3, 1)
    rows = [(1, base + dt.timedelta(minutes=7 * i)) for i in range(200)]
    rows += [(k, base + dt.timedelta(hours=k, minutes=3 * i)) for k in range(2, 6) for i in range(5)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz")
    out = with_neighbours(df, ["k"], ["ts"], hour_chunk("ts")).collect()
    by_key = {}
    for k, ts in rows:
        by_key.setdefault(k, []).append(ts)
    for r in out:
        seq = sorted(by_key[r.k])
        i = seq.index(r.ts)
        assert r._pos == i + 1
        assert (r._prev.ts if r._prev else None) == (seq[i - 1] if i > 0 else None)
        assert (r._next.ts if r._next else None) == (seq[i + 1] if i + 1 < len(seq) else None)


def b64(obj) -> str:
    return base64.b64encode(json.dumps(obj).encode()).decode()


def python_reason(data):
    if data is None or data == "":
        return "missing"
    clean = data.replace("\n", "").replace("\r", "")
    try:
        raw = base64.b64decode(clean, validate=True)
    except Exception:
        return "bad_base64"
    try:
        msg = json.loads(raw.decode("utf-8"))
    except Exception:
        return "bad_json"
    if not (isinstance(msg, dict) and isinstance(msg.get("data"), dict)
            and isinstance(msg.get("metadata"), dict)):
        return "not_object"
    return None


def test_decoding_matches_python_on_made_up_records(spark):
    # Made-up stream records for the test, including broken payloads.
    good = {"data": {"id": 5, "account_number": "A5", "customer_id": 9,
                     "activity_type": " LOGIN", "activity_timestamp": "2024-03-01T10:00:00.123456",
                     "description": None},
            "metadata": {"schema": "public", "table": "account_activity_log",
                         "operation": "INSERT", "timestamp": "2024-03-01T10:00:01.000001"}}
    wrapped = b64(good)
    payloads = [wrapped, wrapped[:40] + "\n" + wrapped[40:], None, "", "%%%", "abc",
                b64([1, 2]), b64({"data": 1, "metadata": {}}),
                base64.b64encode(b'{"data": {"id": 1}, "metad').decode(),
                base64.b64encode(b"\xff\xfe{}").decode()]
    records = spark.createDataFrame(
        [(f"r{i}", "s", dt.datetime(2024, 3, 1), "p", d) for i, d in enumerate(payloads)],
        "record_id string, shard_id string, arrival_ts timestamp_ntz, partition_key string, "
        "data string")
    flagged = {r.record_id: r.result for r in transform_records(records).collect()}
    reasons = {r.record_id: r.reason for r in dead_letters(records).collect()}
    for i, d in enumerate(payloads):
        expected = python_reason(d)
        assert reasons.get(f"r{i}") == expected, (i, d)
        assert flagged[f"r{i}"] == ("Ok" if expected is None else "ProcessingFailed")
    decoded = decode_activity(records).where("record_id = 'r0'").first()
    assert decoded.id == 5 and decoded.activity_type == " LOGIN"
    assert decoded.activity_timestamp == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert decoded.commit_ts == dt.datetime(2024, 3, 1, 10, 0, 1, 1)


def test_decoding_matches_python_on_landed_records(spark, odd_dir):
    from lakefold.plans.activity import read_records

    records = read_records(spark, odd_dir)
    rows = records.select("record_id", "data").collect()
    reasons = {r.record_id: r.reason for r in dead_letters(records).collect()}
    for r in rows:
        assert reasons.get(r.record_id) == python_reason(r.data), r.record_id

"""Jobs checked against plain Python over the same rows."""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from lakefold.plans import activity, bronze, quality
from lakefold.sources.raw import read_raw

from helpers import assert_same


def python_decimal(x):
    if x is None:
        return None
    try:
        d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except Exception:
        return None
    return d if abs(d) < Decimal(10) ** 13 else None


def test_conform_types_matches_python_decimal(spark, odd_dir):
    rows = read_raw(spark, odd_dir, "acct_changes").dropDuplicates(
        ["src_file", "row_in_file"]).collect()
    got = {(r.src_file, r.row_in_file): r for r in quality.conform_types(spark, odd_dir).collect()}
    assert len(got) == len(rows)
    for r in rows:
        g = got[(r.src_file, r.row_in_file)]
        expected = python_decimal(r.balance)
        assert g.balance_dec == expected, (r.balance, g.balance_dec)
        assert g.conform_ok == (r.balance is None or expected is not None)


def decode(data):
    if not data:
        return None
    try:
        msg = json.loads(base64.b64decode(data.replace("\n", "").replace("\r", ""),
                                          validate=True).decode("utf-8"))
    except Exception:
        return None
    if not (isinstance(msg, dict) and isinstance(msg.get("data"), dict)
            and isinstance(msg.get("metadata"), dict)):
        return None
    return msg


def ts(text):
    try:
        return dt.datetime.fromisoformat(text) if isinstance(text, str) else None
    except ValueError:
        return None


def python_messages(spark, folder):
    out = {}
    for r in read_raw(spark, folder, "activity_records").collect():
        msg = decode(r.data)
        if msg is not None:
            out[r.record_id] = (r, msg)
    return out


def test_current_activity_log_matches_python(spark, odd_dir):
    best = {}
    for rid, (rec, msg) in python_messages(spark, odd_dir).items():
        d, m = msg["data"], msg["metadata"]
        key, commit, op = d.get("id"), ts(m.get("timestamp")), m.get("operation")
        if not isinstance(key, int) or commit is None or op not in ("INSERT", "UPDATE", "DELETE"):
            continue
        if key not in best or (commit, rid) > best[key][0]:
            best[key] = ((commit, rid), op, d)
    expected = [(k, d.get("account_number"), d.get("customer_id"), d.get("activity_type"),
                 ts(d.get("activity_timestamp")), d.get("description"))
                for k, (_, op, d) in best.items() if op != "DELETE"]
    got = activity.activity_log_current(spark, odd_dir).collect()
    assert_same(got, expected, "current activity log")


def test_late_arrivals_match_python(spark, odd_dir):
    expected = []
    for rid, (rec, msg) in python_messages(spark, odd_dir).items():
        commit = ts(msg["metadata"].get("timestamp"))
        if commit is None:
            continue
        late = (rec.arrival_ts - commit).total_seconds()
        if late > 600:
            key = msg["data"].get("id")
            expected.append((rid, key if isinstance(key, int) else None, commit, rec.arrival_ts,
                             late))
    assert_same(activity.activity_late_arrivals(spark, odd_dir).collect(), expected, "late")


def test_schema_drift_report(spark, odd_dir):
    got = {r.column_name: (r.change, r.declared_type, r.observed_type)
           for r in bronze.catalog_schema_sync(spark, odd_dir).collect()}
    assert got == {"id": ("retyped", "int", "bigint"),
                   "customer_id": ("retyped", "int", "bigint"),
                   "dms_timestamp": ("added", None, "timestamp_ntz"),
                   "src_file": ("added", None, "string"),
                   "row_in_file": ("added", None, "bigint"),
                   "legacy_flag": ("deprecated", "string", None)}

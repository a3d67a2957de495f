"""Laws of the merge operators on generated change logs (Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakefold.operators.compaction import latest_changes, valid_changes
from lakefold.operators.history import diff_snapshots
from lakefold.operators.merge import apply_changes
from lakefold.spec import FILE_ORDER, TIME_ORDER

from helpers import assert_same

T0 = dt.datetime(2024, 3, 1)
COLS = ["id", "balance", "customer_id"]
CHANGES = ("id bigint, balance double, customer_id bigint, cdc_timestamp timestamp_ntz, "
           "cdc_operation string, src_file string, row_in_file bigint")

change = st.tuples(st.integers(1, 6), st.sampled_from(["INSERT", "UPDATE", "DELETE", "update"]),
                   st.one_of(st.none(), st.integers(0, 9)), st.integers(0, 50))
logs = st.lists(change, min_size=0, max_size=25)
tables = st.dictionaries(st.integers(1, 6), st.tuples(st.one_of(st.none(), st.integers(0, 9)),
                                                      st.integers(0, 3)), max_size=6)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, ordered_like_files=False):
    out = []
    for pos, (key, operation, balance, minute) in enumerate(rows):
        if ordered_like_files:
            minute = pos
        out.append((key, None if balance is None else float(balance), key % 3,
                    T0 + dt.timedelta(minutes=minute), operation, f"f{pos // 4:03d}", pos % 4))
    return spark.createDataFrame(out, CHANGES)


def target(spark, rows):
    return spark.createDataFrame(
        [(k, None if b is None else float(b), c) for k, (b, c) in rows.items()],
        "id bigint, balance double, customer_id bigint")


def merge(target_df, changes, order=TIME_ORDER):
    latest = latest_changes(valid_changes(changes), ["id"], order)
    return apply_changes(target_df, latest, ["id"], COLS)


@SETTINGS
@given(old=tables, new=tables)
def test_applying_the_diff_gives_the_new_table(spark, old, new):
    a, b = target(spark, old), target(spark, new)
    diff = diff_snapshots(a, b, ["id"], ["balance", "customer_id"]).collect()
    rows = [(r.id, r.balance, r.customer_id, T0, r.cdc_operation, "f", i)
            for i, r in enumerate(diff)]
    changes = spark.createDataFrame(rows, CHANGES)
    assert_same(merge(a, changes).collect(), b.collect(), "diff round trip")


@SETTINGS
@given(base=tables, log=logs, cut=st.integers(0, 50))
def test_time_split_batches_give_the_same_table(spark, base, log, cut):
    # Two batches split at a commit time, applied in order, equal one batch.
    changes = frame(spark, log)
    whole = merge(target(spark, base), changes)
    first = changes.where(changes.cdc_timestamp < T0 + dt.timedelta(minutes=cut))
    second = changes.where(changes.cdc_timestamp >= T0 + dt.timedelta(minutes=cut))
    split = merge(merge(target(spark, base), first), second)
    assert_same(split.collect(), whole.collect(), "split")


@SETTINGS
@given(base=tables, log=logs)
def test_file_order_equals_time_order_when_they_agree(spark, base, log):
    changes = frame(spark, log, ordered_like_files=True)
    by_time = merge(target(spark, base), changes, TIME_ORDER)
    by_file = merge(target(spark, base), changes, FILE_ORDER)
    assert_same(by_file.collect(), by_time.collect(), "orders agree")


@SETTINGS
@given(base=tables, log=logs)
def test_replaying_a_batch_changes_nothing(spark, base, log):
    changes = frame(spark, log)
    once = merge(target(spark, base), changes)
    twice = merge(once, changes)
    assert_same(twice.collect(), once.collect(), "replay")

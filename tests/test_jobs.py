"""Job-level tests where no SQL statement states the result: approximate
answers against exact ones, stream against batch, round trips and laws."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lakefold.operators.compaction import drop_copies
from lakefold.operators.generate import generate_bank
from lakefold.plans import activity, bronze, changelog, merges
from lakefold.sources.raw import read_changes, read_raw
from lakefold.spec import BANK_ACCOUNTS
from lakefold.streaming import activity as stream_activity
from lakefold.streaming import merge as stream_merge

from helpers import assert_same


def test_changed_ids_estimate_within_three_percent(spark, odd_dir):
    est = {(r.source_table, r.day): r.ids for r in changelog.changed_ids_approx(spark, odd_dir).collect()}
    exact = (changelog.all_changes(spark, odd_dir, ["id", "cdc_timestamp"])
             .where("id is not null and cdc_timestamp is not null")
             .groupBy("source_table", F.to_date("cdc_timestamp").alias("day"))
             .agg(F.countDistinct("id").alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.source_table, r.day)] - r.n) <= 0.03 * r.n


def test_lag_percentiles_close_to_exact_ranks(spark, odd_dir):
    got = {(r.source_table, r.day): r for r in
           changelog.replication_lag_percentiles(spark, odd_dir).collect()}
    lags = (changelog.all_changes(spark, odd_dir, ["src_file", "row_in_file", "cdc_timestamp",
                                                     "dms_timestamp"])
            .dropDuplicates(["source_table", "src_file", "row_in_file"])
            .where("cdc_timestamp is not null")
            .select("source_table", F.to_date("dms_timestamp").alias("day"),
                    ((F.unix_micros(F.col("dms_timestamp").cast("timestamp"))
                      - F.unix_micros(F.col("cdc_timestamp").cast("timestamp"))) / 1e6).alias("lag"))
            .collect())
    groups = {}
    for r in lags:
        groups.setdefault((r.source_table, r.day), []).append(r.lag)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.99, row.p99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_stream_merge_equals_batch_whatever_the_cut(spark, odd_dir):
    raw = tempfile.mkdtemp(prefix="lakefold-stream-")
    read_raw(spark, odd_dir, "acct_snapshot").write.parquet(f"{raw}/acct_snapshot.parquet")
    # The change log landed as several files, streamed one file per micro-batch.
    read_raw(spark, odd_dir, "acct_changes").repartition(5, "src_file").write.parquet(
        f"{raw}/acct_changes.parquet")
    streamed = stream_merge.streaming_account_merge(spark, raw, max_files_per_trigger=1)
    batch = merges.accounts_merge(spark, odd_dir)
    assert_same(streamed.collect(), batch.collect(), "stream vs batch")


def test_delivery_stream_equals_batch_transform(spark, odd_dir):
    delivered = stream_activity.activity_stream_delivery(spark, odd_dir)
    batch = activity.record_transform(spark, odd_dir)
    assert_same(delivered.drop("arrival_hour").collect(), batch.collect(), "delivery")


def test_hourly_counts_match_batch_count(spark, odd_dir):
    streamed = stream_activity.activity_counts_hourly(spark, odd_dir)
    m = activity.decoded_messages(spark, odd_dir).where(
        "operation = 'INSERT' and activity_timestamp is not null")
    exact = m.groupBy(F.date_trunc("hour", "activity_timestamp").cast("timestamp_ntz").alias("hour"),
                      F.lower(F.trim("activity_type")).alias("activity_type")).count()
    assert_same(streamed.collect(), exact.collect(), "hourly counts")


def test_generator_is_seeded_and_independent_of_partitions(spark):
    a = generate_bank(spark, 500, 42, partitions=1).collect()
    b = generate_bank(spark, 500, 42, partitions=7).collect()
    assert_same(a, b, "partitions")
    assert len({r.account_number for r in a}) == 500
    assert {r.txn_type for r in a} <= {"deposit", "withdrawal"}
    assert all(0 <= r.txn_amount < 10**10 for r in a)
    days = {r.registration_datetime for r in a}
    assert min(days).year >= 2015 and max(days) <= max(days).replace(year=2023, month=1, day=1)


def test_landing_round_trip(spark, odd_dir):
    counts = {r.file_name: r.rows for r in bronze.bronze_landing(spark, odd_dir).collect()}
    changes = read_changes(spark, odd_dir, BANK_ACCOUNTS)
    snap = read_raw(spark, odd_dir, "acct_snapshot")
    expected = (changes.select("src_file", "row_in_file").unionByName(
        snap.select("src_file", "row_in_file")).groupBy("src_file")
        .agg(F.countDistinct("row_in_file").alias("n")).collect())
    assert counts == {r.src_file: r.n for r in expected}


def test_external_table_exposes_declared_columns(spark, odd_dir):
    table = bronze.external_bronze_tables(spark, odd_dir)
    assert table.columns[-1] == "extra_note"
    assert table.where("extra_note is not null").count() == 0
    assert table.count() == read_raw(spark, odd_dir, "acct_changes").count()


def test_encoded_messages_parse_to_the_stored_row(spark, odd_dir):
    import json

    from lakefold.operators.compaction import drop_copies

    rows = {(r.src_file, r.row_in_file): r for r in
            drop_copies(read_changes(spark, odd_dir, BANK_ACCOUNTS)).where("id is not null").collect()}
    got = activity.encode_change_messages(spark, odd_dir).collect()
    assert len(got) == len(rows)
    for m in got:
        r = rows[(m.src_file, m.row_in_file)]
        msg = json.loads(m.message)
        assert msg["data"] == {"id": r.id, "account_number": r.account_number,
                               "balance": r.balance, "customer_id": r.customer_id}
        ts = None if r.cdc_timestamp is None else r.cdc_timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert msg["metadata"] == {"schema": "public", "table": "bank_accounts",
                                   "operation": r.cdc_operation, "timestamp": ts}


def test_bucket_reports_match_python(spark, odd_dir):
    from test_operators import bucket_by_hand

    def b(c):
        return None if c is None else bucket_by_hand(c)

    old = {r.id: r.customer_id for r in read_raw(spark, odd_dir, "acct_snapshot").collect()}
    new = {r.id: r for r in merges.accounts_merge(spark, odd_dir).collect()}
    layout = {r.bucket: r.rows for r in changelog.layout_report(spark, odd_dir).collect()}
    expected_layout = {}
    for r in new.values():
        expected_layout[b(r.customer_id)] = expected_layout.get(b(r.customer_id), 0) + 1
    assert layout == expected_layout

    from lakefold.plans import history
    moves = {r.id: (r.old_bucket, r.new_bucket) for r in
             history.account_owner_moves(spark, odd_dir).collect()}
    assert moves == {i: (b(old[i]), b(new[i].customer_id)) for i in old
                     if i in new and old[i] != new[i].customer_id}

    snap = {r.id: r for r in read_raw(spark, odd_dir, "acct_snapshot").collect()}
    changed = {i for i in set(snap) | set(new)
               if i not in snap or i not in new
               or (snap[i].account_number, snap[i].balance, snap[i].customer_id)
               != (new[i].account_number, new[i].balance, new[i].customer_id)}
    touched = {b(snap[i].customer_id) for i in changed if i in snap} | {
        b(new[i].customer_id) for i in changed if i in new}
    before, after = {}, {}
    for r in snap.values():
        before[b(r.customer_id)] = before.get(b(r.customer_id), 0) + 1
    for r in new.values():
        after[b(r.customer_id)] = after.get(b(r.customer_id), 0) + 1
    got = {r.bucket: (r.rows_before, r.rows_after) for r in
           history.impacted_buckets(spark, odd_dir).collect()}
    assert got == {t: (before.get(t, 0), after.get(t, 0)) for t in touched}


def test_delivery_restart_neither_loses_nor_repeats(spark, odd_dir):
    raw = tempfile.mkdtemp(prefix="lakefold-delivery-")
    records = read_raw(spark, odd_dir, "activity_records")
    first, rest = records.where("arrival_ts < '2024-03-15'"), records.where(
        "arrival_ts >= '2024-03-15'")
    # The stream's folder first holds one landed file; a second lands later.
    first.coalesce(1).write.parquet(f"{raw}/activity_records.parquet")
    out, checkpoint = f"{raw}/out", f"{raw}/_checkpoint"
    stream_activity.deliver(stream_activity.read_record_stream(spark, raw), out, checkpoint)
    stream_activity.deliver(stream_activity.read_record_stream(spark, raw), out, checkpoint)
    assert spark.read.parquet(out).count() == first.count()
    rest.coalesce(1).write.mode("append").parquet(f"{raw}/activity_records.parquet")
    stream_activity.deliver(stream_activity.read_record_stream(spark, raw), out, checkpoint)
    delivered = spark.read.parquet(out).select("record_id", "result", "data").collect()
    assert_same(delivered, activity.record_transform(spark, odd_dir).collect(), "restarts")


def test_stream_merge_restart_applies_each_file_once(spark, odd_dir):
    raw = tempfile.mkdtemp(prefix="lakefold-restart-")
    changes = read_raw(spark, odd_dir, "acct_changes")
    cut = "public/bank_accounts/20240316"
    changes.where(f"src_file < '{cut}'").coalesce(1).write.parquet(f"{raw}/acct_changes.parquet")
    spec = BANK_ACCOUNTS
    work = tempfile.mkdtemp(prefix="run-")
    table, checkpoint = f"{work}/t", f"{work}/_checkpoint"
    stream_merge.load_versioned(spec, read_raw(spark, odd_dir, "acct_snapshot"), table)
    for _ in range(2):
        stream_merge.run_stream_merge(spark, spec, read_stream(spark, raw), table, work,
                                      checkpoint)
    changes.where(f"src_file >= '{cut}'").coalesce(1).write.mode("append").parquet(
        f"{raw}/acct_changes.parquet")
    stream_merge.run_stream_merge(spark, spec, read_stream(spark, raw), table, work, checkpoint)
    got = stream_merge.current_rows(spark, spec, table).collect()
    assert_same(got, merges.accounts_merge(spark, odd_dir).collect(), "restarted stream")


def read_stream(spark, raw):
    from lakefold.sources.raw import stream_changes

    return stream_changes(spark, raw, BANK_ACCOUNTS)


def test_generated_tables_keep_source_constraints(spark):
    from lakefold.operators import constraints as c
    from lakefold.operators.generate import bank_tables
    from lakefold.spec import CUSTOMERS, TRANSACTIONS

    t = bank_tables(spark, 300, seed=7, partitions=3)
    assert c.duplicate_keys(t["customers"], ["id"]).count() == 0
    assert c.duplicate_keys(t["customers"], ["email"]).count() == 0
    assert c.duplicate_keys(t["bank_accounts"], ["account_number"]).count() == 0
    assert c.null_violations(t["customers"], "customers", "id", CUSTOMERS.not_null).count() == 0
    assert c.null_violations(t["transactions"], "transactions", "id",
                             TRANSACTIONS.not_null).count() == 0
    assert c.dangling_references(t["bank_accounts"], t["customers"], "bank_accounts", "id",
                                 "customer_id", "id").count() == 0
    assert c.dangling_references(t["transactions"], t["bank_accounts"], "transactions", "id",
                                 "account_number", "account_number").count() == 0
    assert c.size_violations(t["customers"], "customers", "id", CUSTOMERS.text_limits).count() == 0

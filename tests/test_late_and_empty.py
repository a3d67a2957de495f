"""Input that lands late, in another order, or not at all; and reports that only read."""

from __future__ import annotations

import base64
import json
import tempfile

from pyspark.sql import functions as F

from lakefold.plans import activity as activity_jobs
from lakefold.functions.payload import failure_reason, field, parsed
from lakefold.plans import history, merges, quality
from lakefold.session import shared_dir
from lakefold.sources.fs import glob_files
from lakefold.sources.raw import read_changes, read_snapshot
from lakefold.spec import ACTIVITY_RECORDS, BANK_ACCOUNTS
from lakefold.streaming import activity


def bag(df):
    return sorted(map(str, df.collect()))


def test_files_that_land_late_are_merged(spark, small_dir):
    """The second run finds only files named below those of the first."""
    work = tempfile.mkdtemp()
    table = f"{work}/accounts"
    merges.load_snapshot(BANK_ACCOUNTS, read_snapshot(spark, small_dir, BANK_ACCOUNTS), table)
    changes = read_changes(spark, small_dir, BANK_ACCOUNTS)
    middle = changes.select(F.percentile_approx(F.unix_micros(F.col("dms_timestamp").cast("timestamp")), 0.5)
                            ).first()[0]
    late = F.unix_micros(F.col("dms_timestamp").cast("timestamp")) <= middle
    first = merges.merge_new_changes(spark, BANK_ACCOUNTS, table, changes.where(~late), work)
    second = merges.merge_new_changes(spark, BANK_ACCOUNTS, table, changes, work)
    assert first["change_rows"] + second["change_rows"] == changes.count()
    assert merges.merge_new_changes(spark, BANK_ACCOUNTS, table, changes, work) is None


def test_hourly_counts_do_not_depend_on_landing_order(spark, small_dir, tmp_path):
    records = spark.read.schema(ACTIVITY_RECORDS).parquet(f"{small_dir}/activity_records.parquet")
    ids = sorted(r[0] for r in records.select("record_id").distinct().collect())
    older = F.col("record_id") <= ids[len(ids) // 2]
    folder, out = f"{tmp_path}/activity_records.parquet", f"{tmp_path}/hourly"
    totals = []
    # The last part lands again, and then everything is read by a new stream.
    for part, checkpoint in ((records.where(~older), "one"), (records.where(older), "one"),
                             (records.where(older), "one"), (records.limit(0), "two")):
        part.coalesce(1).write.mode("append").parquet(folder)
        stream = activity.read_record_stream(spark, str(tmp_path), max_files_per_trigger=1)
        activity.count_hourly(stream, out, f"{tmp_path}/{checkpoint}")
        totals.append(activity.read_hourly_counts(spark, out).agg(F.sum("events")).first()[0])
    assert bag(activity.read_hourly_counts(spark, out)) == bag(activity.activity_counts_hourly(spark, small_dir))
    assert totals[0] < totals[1] == totals[2] == totals[3]


def test_replayed_counts_replace_their_own(spark, small_dir, tmp_path):
    """The last micro-batch is written, but its commit is lost."""
    out, checkpoint = f"{tmp_path}/hourly", f"{tmp_path}/checkpoint"
    records = spark.read.schema(ACTIVITY_RECORDS).parquet(f"{small_dir}/activity_records.parquet")
    records.repartition(2).write.parquet(f"{tmp_path}/activity_records.parquet")
    results = []
    for _ in range(2):
        stream = activity.read_record_stream(spark, str(tmp_path), max_files_per_trigger=1)
        activity.count_hourly(stream, out, checkpoint)
        results.append(bag(activity.read_hourly_counts(spark, out)))
        last = max((int(p.name), p) for p in (tmp_path / "checkpoint/commits").iterdir() if p.name.isdigit())
        for name in (last[1].name, f".{last[1].name}.crc"):
            (last[1].parent / name).unlink(missing_ok=True)
    assert results[0] == results[1]


def test_empty_activity_stream_is_delivered_empty(spark, tmp_path):
    spark.createDataFrame([], ACTIVITY_RECORDS).write.parquet(f"{tmp_path}/activity_records.parquet")
    assert activity.activity_stream_delivery(spark, str(tmp_path)).count() == 0


def test_messages_are_exactly_one_json_value(spark):
    """Payloads made up for the test; only whole JSON values decode."""
    good = {"data": {"id": 1}, "metadata": {}}
    texts = [json.dumps(good), json.dumps(good) + " xyz", json.dumps(good) + ", 1",
             '{"data": {"id": 1, "id": 2}, "metadata": {}}', "", '{"data": ']
    rows = [(i, base64.b64encode(t.encode()).decode()) for i, t in enumerate(texts)]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = (spark.createDataFrame(rows, "i int, data string").withColumn("v", parsed("data"))
           .select("i", failure_reason("data", F.col("v")), field(F.col("v"), "$.data.id", "int"))
           .orderBy("i").collect())
    assert [tuple(r)[1:] for r in got] == [(None, 1), ("bad_json", None), ("bad_json", None),
                                           (None, json.loads(texts[3])["data"]["id"]),
                                           ("missing", None), ("bad_json", None)]


def test_reports_write_nothing(spark, small_dir):
    before = glob_files(spark, f"{shared_dir(spark)}/lakefold/*/*/*")
    for report in (quality.silver_constraint_report, quality.customer_account_summary,
                   history.snapshot_diff, history.impacted_buckets):
        report(spark, small_dir).collect()
    assert glob_files(spark, f"{shared_dir(spark)}/lakefold/*/*/*") == before


def test_records_are_decoded_once(spark, small_dir, capsys):
    activity_jobs.decoded_messages(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1


def test_reports_sort_only_the_columns_they_need(spark, small_dir, capsys):
    for report, unused in ((quality.account_net_flow, "description"), (quality.transactions_daily_totals, "description"),
                           (quality.check_not_null, "dms_timestamp")):
        capsys.readouterr()
        report(spark, small_dir).explain()
        assert unused not in capsys.readouterr().out

"""Layout and recovery: what a merge rewrites, what it leaves alone, and reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lakefold.functions.buckets import bucket
from lakefold.plans.merges import load_snapshot, merge_batch, merge_new_changes
from lakefold.spec import BANK_ACCOUNTS

from helpers import assert_same

SPEC = BANK_ACCOUNTS
CHANGES = ("op string, id bigint, account_number string, balance double, customer_id bigint, "
           "cdc_timestamp timestamp_ntz, cdc_operation string, dms_timestamp timestamp_ntz, "
           "src_file string, row_in_file bigint")
SNAPSHOT = ("id bigint, account_number string, balance double, customer_id bigint, "
            "src_file string, row_in_file bigint, dms_timestamp timestamp_ntz")
T0 = dt.datetime(2024, 3, 1)


def files_by_folder(table: str) -> dict:
    out = {}
    for folder in sorted(os.listdir(table)):
        path = os.path.join(table, folder)
        if os.path.isdir(path):
            out[folder] = sorted((f, os.path.getsize(os.path.join(path, f)))
                                 for f in os.listdir(path) if f.endswith(".parquet"))
    return out


def snapshot(spark, n=40):
    return spark.createDataFrame(
        [(i, f"A{i}", float(i), i, f"public/bank_accounts/LOAD0000000{i % 2 + 1}.parquet", i, T0)
         for i in range(1, n + 1)], SNAPSHOT)


def change(i, op, customer, minute, file="public/bank_accounts/20240301-000000.parquet", row=0):
    long = {"I": "INSERT", "U": "UPDATE", "D": "DELETE"}[op]
    return (op, i, None if op == "D" else f"A{i}", None if op == "D" else 100.0 + i,
            None if op == "D" else customer, T0 + dt.timedelta(minutes=minute), long,
            T0 + dt.timedelta(minutes=minute + 1), file, row)


def test_merge_rewrites_only_impacted_buckets(spark):
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/t"
    load_snapshot(SPEC, snapshot(spark), table)
    before = files_by_folder(table)
    # id 3 moves to customer 34 (bucket 3); id 5 is deleted.
    changes = spark.createDataFrame([change(3, "U", 34, 1, row=0), change(5, "D", None, 2, row=1)],
                                    CHANGES)
    result = merge_batch(spark, SPEC, table, changes, work)
    buckets = {r.customer_id: r.b for r in spark.createDataFrame(
        [(3,), (5,), (34,)], "customer_id bigint").select(
        "customer_id", bucket("customer_id").alias("b")).collect()}
    assert set(result["impacted"]) == {buckets[3], buckets[5], buckets[34]}
    after = files_by_folder(table)
    for folder, files in before.items():
        b = int(folder.split("=")[1])
        if b not in result["impacted"]:
            assert after[folder] == files, folder
    rows = {r.id: r for r in spark.read.parquet(table).collect()}
    assert 5 not in rows and rows[3].customer_id == 34 and rows[3].bucket == 3
    assert len(rows) == 39


def test_bucket_emptied_by_deletes_disappears(spark):
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/t"
    snap = snapshot(spark)
    load_snapshot(SPEC, snap, table)
    target_bucket = snap.select(bucket("customer_id").alias("b")).first()["b"]
    victims = [r.id for r in snap.where(bucket("customer_id") == target_bucket).collect()]
    changes = spark.createDataFrame(
        [change(i, "D", None, k, row=k) for k, i in enumerate(victims)], CHANGES)
    result = merge_batch(spark, SPEC, table, changes, work)
    assert result["emptied"] == [target_bucket]
    left = spark.read.parquet(table)
    assert left.where(F.col("id").isin(victims)).count() == 0
    assert left.count() == 40 - len(victims)


def test_rerun_after_failure_before_progress_converges(spark):
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/t"
    load_snapshot(SPEC, snapshot(spark), table)
    changes = spark.createDataFrame(
        [change(3, "U", 7, 1), change(41, "I", 9, 2, row=1), change(2, "D", None, 3, row=2)],
        CHANGES)
    merge_batch(spark, SPEC, table, changes, work)
    once = spark.read.parquet(table).collect()
    # Publishing the same batch again, as a restart would, changes nothing.
    merge_batch(spark, SPEC, table, changes, work)
    assert_same(spark.read.parquet(table).collect(), once, "replayed batch")
    # With progress recorded, a run with no newer file writes nothing.
    assert merge_new_changes(spark, SPEC, table, changes, work) is None


def test_empty_batch_leaves_the_table_alone(spark):
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/t"
    load_snapshot(SPEC, snapshot(spark), table)
    before = files_by_folder(table)
    result = merge_batch(spark, SPEC, table, spark.createDataFrame([], CHANGES), work)
    assert result["impacted"] == [] and result["change_rows"] == 0
    assert files_by_folder(table) == before


def test_rerun_after_crash_during_publish_restores_from_staging(spark, monkeypatch):
    import shutil

    import pytest

    import lakefold.plans.merges as merges_module
    from lakefold.operators.compaction import latest_changes, valid_changes
    from lakefold.operators.merge import apply_changes
    from lakefold.spec import TIME_ORDER

    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/t"
    snap = snapshot(spark)
    load_snapshot(SPEC, snap, table)
    changes = spark.createDataFrame(
        [change(3, "U", 34, 1), change(5, "D", None, 2, row=1), change(41, "I", 9, 3, row=2)],
        CHANGES)
    original = merges_module.publish_staged
    hit = {}

    def crash(spark_, schema, table_path, staging_path, impacted, column, *args):
        # A publish that dies after removing an impacted bucket's folder.
        bucket_value = sorted(r[0] for r in impacted.collect())[0]
        hit["bucket"] = bucket_value
        shutil.rmtree(f"{table_path}/{column}={bucket_value}")
        raise RuntimeError("publish interrupted")

    monkeypatch.setattr(merges_module, "publish_staged", crash)
    with pytest.raises(RuntimeError):
        merge_new_changes(spark, SPEC, table, changes, work)
    monkeypatch.setattr(merges_module, "publish_staged", original)
    assert not os.path.exists(f"{table}/bucket={hit['bucket']}")
    merge_new_changes(spark, SPEC, table, changes, work)
    expected = apply_changes(snap.select(*SPEC.columns),
                             latest_changes(valid_changes(changes), ["id"], TIME_ORDER),
                             ["id"], SPEC.columns)
    assert_same(spark.read.parquet(table).select(*SPEC.columns).collect(), expected.collect(),
                "resumed publish")


def test_folders_are_listed_by_few_tasks(spark):
    from lakefold.session import apply_defaults

    apply_defaults(spark)
    path = f"{tempfile.mkdtemp(prefix='run-')}/t"
    spark.range(80).selectExpr("id", "id AS part").coalesce(1).write.partitionBy("part").parquet(path)
    context = spark.sparkContext
    context.setJobGroup("listing", "folders of a table")
    try:
        assert spark.read.schema("id bigint, part bigint").parquet(path).columns == ["id", "part"]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(j) for j in context.statusTracker().getJobIdsForGroup("listing")]
    tasks = [context.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= 32


def test_figures_are_written_without_a_python_worker(spark):
    from lakefold.sinks.progress import PROGRESS_SCHEMA, one_row

    row = one_row(spark, ("t", "b", None, 3, "2024-03-01T10:00:00.000001"), PROGRESS_SCHEMA)
    assert "ExistingRDD" not in row._jdf.queryExecution().executedPlan().toString()
    assert tuple(row.first()) == ("t", "b", None, 3, dt.datetime(2024, 3, 1, 10, 0, 0, 1))

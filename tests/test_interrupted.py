"""Runs that stop while publishing, after which more files land before the next run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from lakefold.plans import merges
from lakefold.sinks.bucketed import publish_staged
from lakefold.spec import BANK_ACCOUNTS, SRC_FILE

TABLES = ["acct_snapshot", "acct_changes", "txn_snapshot", "txn_changes", "landed_files", "sync_control"]


@pytest.fixture
def earlier_dir(spark, small_dir, tmp_path):
    """The small tables as they were before the later half of the change files landed."""
    cut = "20240315"
    for name in TABLES:
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name.endswith("_changes"):
            rows = rows.where(F.substring_index(SRC_FILE, "/", -1) < cut)
        if name == "landed_files":
            last = F.substring_index("key", "/", -1)
            rows = rows.where(last.startswith("LOAD") | (last < cut))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def stop_halfway(module, monkeypatch):
    """Publish some partitions only, then fail, once."""
    def stop(spark, schema, table_path, staging_path, impacted, column, **options):
        monkeypatch.setattr(module, "publish_staged", publish_staged)
        first = spark.read.schema(schema).parquet(staging_path).agg(F.min(column)).first()[0]
        (spark.read.schema(schema).parquet(staging_path).where(F.col(column) == first).limit(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
         .parquet(table_path))
        raise RuntimeError("stopped")

    monkeypatch.setattr(module, "publish_staged", stop)


def test_merge_completes_the_batch_before_reading_new_files(spark, small_dir, earlier_dir, tmp_path, monkeypatch):
    def run(folders, work):
        table = f"{work}/table"
        merges.load_snapshot(BANK_ACCOUNTS, merges.read_snapshot(spark, small_dir, BANK_ACCOUNTS), table)
        for folder in folders:
            changes = merges.read_changes(spark, folder, BANK_ACCOUNTS)
            try:
                merges.merge_new_changes(spark, BANK_ACCOUNTS, table, changes, str(work))
            except RuntimeError:
                pass
        return merges.read_current(spark, BANK_ACCOUNTS, table, changes).collect()

    undisturbed = run([earlier_dir, small_dir], tmp_path / "a")
    stop_halfway(merges, monkeypatch)
    assert_same(run([earlier_dir, small_dir], tmp_path / "b"), undisturbed)

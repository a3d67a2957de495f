"""Surrogate ids by range, catalog entries changed in place, and deletes kept by key."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakefold.operators.keys import assign_ids
from lakefold.sources import catalog
from lakefold.sources.raw import read_changes, read_snapshot
from lakefold.spec import BANK_ACCOUNTS
from lakefold.streaming import merge


def test_ids_of_one_moment_are_numbered_by_several_tasks(spark, tmp_path):
    rows = spark.range(20_000).select(
        F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz").alias("at"),
        F.when(F.col("id") > 0, F.sha1(F.col("id").cast("string"))).alias("file"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = assign_ids(rows, ["at", "file"], 7, f"{tmp_path}/ids").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got.sort(key=lambda r: r["new_id"])
    assert [r["new_id"] for r in got] == list(range(8, 20_008))
    assert [r["file"] or "" for r in got] == sorted(r["file"] or "" for r in got)
    assert len(list((tmp_path / "ids").glob("part-*"))) > 1
    assert assign_ids(rows.limit(0), ["at", "file"], 7, f"{tmp_path}/none").count() == 0


def test_catalog_entry_is_changed_in_place(spark, tmp_path):
    name = f"drifting_{uuid.uuid4().hex[:8]}"
    declared = StructType.fromDDL("ID int, gone string, kept string")
    spark.createDataFrame([(1 << 40, "a", 2.5)], "id bigint, kept string, `new col` double").write.parquet(
        f"{tmp_path}/t")
    catalog.register_external(spark, name, f"{tmp_path}/t", declared)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('owner_team' = 'lake')")
    observed = spark.read.parquet(f"{tmp_path}/t").schema
    drift = catalog.sync_table_schema(spark, name, declared, observed)
    assert {(c, change) for c, change, *_ in drift} == {
        ("id", "retyped"), ("gone", "deprecated"), ("new col", "added")}
    assert [tuple(r) for r in spark.table(name).select("id", "gone", "kept", "new col").collect()] == [
        (1 << 40, None, "a", 2.5)]
    comments = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE {name}").collect()}
    assert comments["gone"] == catalog.DEPRECATED_COMMENT and not comments["kept"]
    assert spark.sql(f"SHOW TBLPROPERTIES {name} ('owner_team')").first()["value"] == "lake"


def test_deletes_are_kept_by_key_and_stay_deleted(spark, odd_dir, tmp_path):
    """Newer changes come first; the older ones must not bring deleted accounts back."""
    spec, table = BANK_ACCOUNTS, f"{tmp_path}/accounts"
    merge.load_versioned(spec, read_snapshot(spark, odd_dir, spec), table)
    changes = read_changes(spark, odd_dir, spec)
    late = F.col("cdc_timestamp") >= F.lit("2024-03-12").cast("timestamp_ntz")
    parts = [changes.where(late), changes.where(~late | F.col("cdc_timestamp").isNull()), changes]
    for number, part in enumerate(parts):
        merge.apply_versioned_batch(spark, spec, table, part, str(tmp_path), f"batch-{number}")
    from lakefold.plans.merges import accounts_merge

    got = merge.current_rows(spark, spec, table)
    assert sorted(map(str, got.collect())) == sorted(map(str, accounts_merge(spark, odd_dir).collect()))
    deleted = merge.read_deleted(spark, spec, table)
    assert deleted.select("bucket").distinct().count() > 1
    assert deleted.where("bucket is null or batch = 'batch-2'").count() == 0

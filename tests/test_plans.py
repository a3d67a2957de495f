"""Physical plans of the core operators: map-side combining, no Python in the
row path, no single-partition exchange of table data, pruning at the scan."""

from __future__ import annotations

import contextlib
import io
import tempfile

from lakefold.operators.compaction import latest_changes, valid_changes
from lakefold.operators.history import change_events, diff_snapshots, version_history
from lakefold.operators.merge import apply_changes
from lakefold.operators.records import decode_activity, transform_records
from lakefold.plans.activity import read_records
from lakefold.plans.merges import load_snapshot
from lakefold.sinks.bucketed import bucket_filter
from lakefold.sources.raw import read_changes, read_snapshot
from lakefold.spec import BANK_ACCOUNTS, CUSTOMERS, TIME_ORDER

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def assert_jvm_only(text: str) -> None:
    for node in PYTHON_NODES:
        assert node not in text, node
    assert "SinglePartition" not in text


def test_compaction_combines_before_the_shuffle(spark, small_dir):
    latest = latest_changes(valid_changes(read_changes(spark, small_dir, BANK_ACCOUNTS)),
                            ["id"], TIME_ORDER)
    text = plan(latest)
    assert "partial_max" in text
    assert text.index("partial_max") > text.index("Exchange hashpartitioning(id")
    assert_jvm_only(text)


def test_merge_and_diff_plans_stay_in_the_jvm(spark, small_dir):
    spec = BANK_ACCOUNTS
    snap = read_snapshot(spark, small_dir, spec)
    changes = read_changes(spark, small_dir, spec)
    latest = latest_changes(valid_changes(changes), ["id"], TIME_ORDER)
    merged = apply_changes(snap.select(*spec.columns), latest, ["id"], spec.columns)
    assert_jvm_only(plan(merged))
    assert_jvm_only(plan(diff_snapshots(snap.select(*spec.columns), merged, ["id"],
                                        spec.value_columns)))
    history = version_history(spec, change_events(spec, snap, changes))
    assert_jvm_only(plan(history))


def test_snapshot_scan_reads_only_needed_columns(spark, small_dir):
    spec = BANK_ACCOUNTS
    snap = read_snapshot(spark, small_dir, spec).select("id", "customer_id")
    assert "ReadSchema: struct<id:bigint,customer_id:bigint>" in plan(snap)


def test_decoding_stays_in_the_jvm(spark, small_dir):
    records = read_records(spark, small_dir)
    assert_jvm_only(plan(decode_activity(records)))
    assert_jvm_only(plan(transform_records(records)))


def test_bucket_filter_prunes_folders(spark, small_dir):
    path = f"{tempfile.mkdtemp(prefix='run-')}/t"
    load_snapshot(CUSTOMERS, read_snapshot(spark, small_dir, CUSTOMERS), path)
    text = plan(spark.read.parquet(path).where(bucket_filter([2, 7])).select("id"))
    assert "PartitionFilters: [isnotnull(bucket" in text or "bucket#" in text
    assert "IN (2,7)" in text


def test_records_pass_the_base64_check_once_besides_the_failure_reason(spark):
    from lakefold.operators.records import with_message

    records = spark.createDataFrame([("r1", "e30=")], "record_id string, data string")
    plan = with_message(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 2


def test_tasks_read_little_shuffled_data_unless_the_session_says_otherwise(spark):
    from lakefold.session import ADVISORY, apply_defaults
    from lakefold.sinks.bucketed import target_file_size

    before = spark.conf.get(ADVISORY, None)
    try:
        spark.conf.unset(ADVISORY)
        apply_defaults(spark)
        assert spark.conf.get(ADVISORY) == "16m"
        spark.conf.set(ADVISORY, "8m")
        apply_defaults(spark)
        assert spark.conf.get(ADVISORY) == "8m"
        with target_file_size(spark):
            assert int(spark.conf.get(ADVISORY).removesuffix("b")) <= 128 * 2 ** 20
    finally:
        spark.conf.unset(ADVISORY) if before is None else spark.conf.set(ADVISORY, before)


def test_tasks_read_small_parts_of_files_unless_the_session_says_otherwise(spark):
    from lakefold.session import apply_defaults

    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size, None)
    try:
        spark.conf.unset(size)
        apply_defaults(spark)
        assert spark.conf.get(size) == "32m"
        spark.conf.set(size, "64m")
        apply_defaults(spark)
        assert spark.conf.get(size) == "64m"
    finally:
        spark.conf.unset(size) if before is None else spark.conf.set(size, before)


def test_null_check_drops_whole_snapshot_rows_at_the_scan(spark, small_dir):
    from lakefold.plans.quality import check_not_null

    scans = check_not_null(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Or(Or(IsNull(date),IsNull(type)),IsNull(amount))" in scans


def test_late_records_are_found_before_the_shuffle(spark, small_dir):
    from lakefold.plans.activity import activity_late_arrivals

    text = plan(activity_late_arrivals(spark, small_dir))
    assert text.index("Exchange") < text.rindex("timestampdiff")


def test_message_check_reads_no_schema(spark):
    from base64 import b64encode

    from lakefold.operators.records import with_message

    # Made-up messages, whole and broken.
    texts = {'{"data": {}, "metadata": {"a": 1}}': None, '{"data": [], "metadata": {}}': "not_object",
             '{"data": {}}': "not_object", "[1]": "not_object", "null": "not_object", "{": "bad_json"}
    cases = [(b64encode(t.encode()).decode(), reason) for t, reason in texts.items()]
    cases += [(t, "bad_base64") for t in ("e30", "e30==", "e===", "=e30", "e30 ")]
    checked = with_message(spark.createDataFrame(cases, "data string, expected string"))
    assert "schemaOfVariant" not in plan(checked)
    assert [r.reason for r in checked.collect()] == [reason for _, reason in cases]

"""Per-record processing of the activity stream, identical in batch and streaming.

Every operator here is a plain projection or filter, so the same function
applies to a batch DataFrame and to a streaming one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefold.functions import payload as p

OK = "Ok"
FAILED = "ProcessingFailed"
MESSAGE = "_message"

RecordHook = Callable[[DataFrame], DataFrame]
#: Takes one record as a dictionary of its columns and returns its new data, or raises.
RecordFunction = Callable[[dict], str | None]
RETRIES = 3


def identity_hook(records: DataFrame) -> DataFrame:
    """The default per-record hook: records pass through unchanged."""
    return records


def once(records: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a costly column that is computed once per record, however often it is used.

    Spark copies the expression of a plain column into the filters and columns that use
    it, and then decodes a record dozens of times. It doesn't do so with exploded ones.
    """
    return records.select("*", F.explode(F.array(value)).alias(name))


def with_message(records: DataFrame, data: str = "data") -> DataFrame:
    """Add the parsed message (VARIANT) and the failure reason of each record."""
    raw = once(once(records, p.strip_line_breaks(data), "_clean"), p.decoded_bytes("_clean"), "_raw")
    texts = once(raw, p.utf8_text("_raw"), "_text").drop("_clean", "_raw")
    pairs = once(texts, p.parsed_pair("_text"), "_pair")
    parsed = once(pairs, p.only_value("_text", "_pair"), MESSAGE).drop("_text", "_pair")
    return once(parsed, p.failure_reason(data, F.col(MESSAGE)), "reason")


def transform_records(records: DataFrame, hook: RecordHook = identity_hook,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """One output per input record: same id, a result flag and unchanged data.

    A record that fails to decode is flagged, never dropped, and never
    affects another record.  ``hook`` may rewrite records before the check.
    """
    checked = with_message(hook(records))
    result = F.when(F.col("reason").isNull(), F.lit(OK)).otherwise(F.lit(FAILED))
    return checked.select("record_id", result.alias("result"), "data", *keep)


def process_records(records: DataFrame, process: RecordFunction, retries: int = RETRIES,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Each record's data as a Python function returns it, with ``result`` and ``attempts``.

    A call that raises is repeated up to ``retries`` times. A record whose calls all
    fail is flagged and keeps its data; other records never notice.
    """
    @F.pandas_udf("result string, data string, attempts int")
    def run(rows):
        import pandas as pd

        out = []
        for record in rows.astype(object).where(rows.notna(), None).to_dict("records"):
            for attempt in range(1, retries + 2):
                try:
                    out.append((OK, process(dict(record)), attempt))
                    break
                except Exception:  # whatever a user's function raises concerns this record only
                    continue
            else:
                out.append((FAILED, record["data"], retries + 1))
        return pd.DataFrame(out, columns=["result", "data", "attempts"])

    return records.withColumn("_out", run(F.struct("*"))).select("record_id", "_out.*", *keep)


def decode_activity(records: DataFrame) -> DataFrame:
    """Typed activity columns, operation and commit time of decodable records."""
    return typed_activity(with_message(records).where(F.col("reason").isNull()))


def checked_activity(records: DataFrame) -> DataFrame:
    """Every record once through the decoder: its failure reason (NULL when it
    decodes) and, for decodable records, the typed activity columns."""
    return typed_activity(with_message(records), keep=("data", "reason"))


def typed_activity(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    m = F.col(MESSAGE)
    return checked.select(
        *keep,
        "record_id", "arrival_ts",
        p.field(m, "$.data.id", "bigint").alias("id"),
        p.field(m, "$.data.account_number").alias("account_number"),
        p.field(m, "$.data.customer_id", "bigint").alias("customer_id"),
        p.field(m, "$.data.activity_type").alias("activity_type"),
        p.iso_timestamp(m, "$.data.activity_timestamp").alias("activity_timestamp"),
        p.field(m, "$.data.description").alias("description"),
        p.field(m, "$.metadata.operation").alias("operation"),
        p.iso_timestamp(m, "$.metadata.timestamp").alias("commit_ts"))


def dead_letters(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the reason."""
    return (with_message(records).where(F.col("reason").isNotNull())
            .select("record_id", "arrival_ts", "data", "reason"))


def encode_messages(changes: DataFrame, payload_columns: list[str], schema_name: str,
                    table_name: str, operation: str = "cdc_operation",
                    ts: str = "cdc_timestamp") -> DataFrame:
    """JSON messages with a data part and a metadata part, NULLs written as null."""
    message = F.struct(
        F.struct(*payload_columns).alias("data"),
        F.struct(F.lit(schema_name).alias("schema"), F.lit(table_name).alias("table"),
                 F.col(operation).alias("operation"),
                 F.date_format(ts, p.ISO_MICROS).alias("timestamp")).alias("metadata"))
    return changes.withColumn("message", F.to_json(message, {"ignoreNullFields": "false"}))

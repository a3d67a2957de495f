"""Declared schemas of the replicated bank tables and their lake layout.

A ``TableSpec`` replaces per-table job copies: it names the payload columns,
the key, the column the silver table is hash-bucketed on and the raw tables
that hold the snapshot and the change log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# Change envelope added by the replication rules, in the order it is landed.
OP = "op"
CDC_TIMESTAMP = "cdc_timestamp"
CDC_OPERATION = "cdc_operation"
DMS_TIMESTAMP = "dms_timestamp"
SRC_FILE = "src_file"
ROW_IN_FILE = "row_in_file"

# Landing lineage shared by snapshots and change logs.
LINEAGE = [StructField(SRC_FILE, StringType()), StructField(ROW_IN_FILE, LongType())]

# Ordering that decides which change of a key wins: commit time, then the
# landed file name, then the position inside that file.
TIME_ORDER = (CDC_TIMESTAMP, SRC_FILE, ROW_IN_FILE)
# Ordering by landing only, as a file-by-file loader sees the changes.
FILE_ORDER = (SRC_FILE, ROW_IN_FILE)


@dataclass(frozen=True)
class TableSpec:
    """One replicated table: payload schema, key and silver layout."""

    name: str
    payload: StructType
    keys: tuple[str, ...] = ("id",)
    bucket_column: str = "id"
    num_buckets: int = 16
    snapshot_table: str = ""
    changes_table: str = ""
    not_null: tuple[str, ...] = ()
    text_limits: dict = field(default_factory=dict)
    money: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.payload.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    def snapshot_schema(self) -> StructType:
        return StructType(list(self.payload.fields) + LINEAGE
                          + [StructField(DMS_TIMESTAMP, TimestampNTZType())])

    def change_schema(self) -> StructType:
        return StructType([StructField(OP, StringType())] + list(self.payload.fields) + [
            StructField(CDC_TIMESTAMP, TimestampNTZType()),
            StructField(CDC_OPERATION, StringType()),
            StructField(DMS_TIMESTAMP, TimestampNTZType()),
        ] + LINEAGE)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in cols])


CUSTOMERS = TableSpec(
    name="customers",
    payload=_schema(("id", LongType()), ("name", StringType()), ("address", StringType()),
                    ("phone", StringType()), ("email", StringType()),
                    ("registration_datetime", TimestampNTZType())),
    bucket_column="id",
    snapshot_table="cust_snapshot",
    changes_table="cust_changes",
    not_null=("name", "address", "phone", "email", "registration_datetime"),
    # Source column sizes in characters: VARCHAR(100) and VARCHAR(255).
    text_limits={"name": 100, "address": 255, "phone": 100, "email": 100},
)

BANK_ACCOUNTS = TableSpec(
    name="bank_accounts",
    payload=_schema(("id", LongType()), ("account_number", StringType()),
                    ("balance", DoubleType()), ("customer_id", LongType())),
    bucket_column="customer_id",
    snapshot_table="acct_snapshot",
    changes_table="acct_changes",
    not_null=("balance",),
    text_limits={"account_number": 50},
    money=("balance",),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    payload=_schema(("id", LongType()), ("account_number", StringType()),
                    ("date", TimestampNTZType()), ("type", StringType()),
                    ("amount", DoubleType()), ("description", StringType())),
    bucket_column="id",
    snapshot_table="txn_snapshot",
    changes_table="txn_changes",
    not_null=("date", "type", "amount"),
    text_limits={"account_number": 50, "type": 255, "description": 255},
    money=("amount",),
)

ACTIVITY = _schema(("id", LongType()), ("account_number", StringType()),
                   ("customer_id", LongType()), ("activity_type", StringType()),
                   ("activity_timestamp", TimestampNTZType()), ("description", StringType()))

ACTIVITY_RECORDS = _schema(("record_id", StringType()), ("shard_id", StringType()),
                           ("arrival_ts", TimestampNTZType()), ("partition_key", StringType()),
                           ("data", StringType()))

LANDED_FILES = _schema(("key", StringType()), ("bucket", StringType()),
                       ("size_bytes", LongType()), ("last_modified", TimestampNTZType()))

SYNC_CONTROL = _schema(("path", StringType()), ("bucket", StringType()), ("prefix", StringType()),
                       ("out_path", StringType()), ("primary_key", StringType()),
                       ("partition_key", StringType()), ("last_full_load_date", StringType()),
                       ("last_incremental_file", StringType()))

SPECS = {s.name: s for s in (CUSTOMERS, BANK_ACCOUNTS, TRANSACTIONS)}

__all__ = ["TableSpec", "CUSTOMERS", "BANK_ACCOUNTS", "TRANSACTIONS", "SPECS", "ACTIVITY",
           "ACTIVITY_RECORDS", "LANDED_FILES", "SYNC_CONTROL", "TIME_ORDER", "FILE_ORDER",
           ]

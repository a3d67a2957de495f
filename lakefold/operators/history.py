"""Change history: events per key, versions, point-in-time tables and diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefold.operators.compaction import drop_copies, latest_changes, valid_changes
from lakefold.operators.merge import apply_changes
from lakefold.operators.ordering import NEXT, POS, PREV, time_chunk, with_neighbours
from lakefold.spec import CDC_OPERATION, CDC_TIMESTAMP, OP, ROW_IN_FILE, SRC_FILE, TIME_ORDER, TableSpec

KIND = "_kind"  # 0 for the snapshot row, 1 for a change: the snapshot comes first
EVENT_ORDER = (KIND, CDC_TIMESTAMP, SRC_FILE, ROW_IN_FILE)
SNAPSHOT_EVENT = "SNAPSHOT"


def change_events(spec: TableSpec, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows followed by valid changes, one row per landed position."""
    cols = spec.columns
    snap = snapshot.select(*cols, F.lit(None).cast("timestamp_ntz").alias(CDC_TIMESTAMP),
                           F.lit(SNAPSHOT_EVENT).alias(CDC_OPERATION), SRC_FILE, ROW_IN_FILE,
                           F.lit(0).alias(KIND))
    chg = drop_copies(valid_changes(changes, spec.keys)).select(
        *cols, CDC_TIMESTAMP, CDC_OPERATION, SRC_FILE, ROW_IN_FILE, F.lit(1).alias(KIND))
    return snap.unionByName(chg)


def as_of(spec: TableSpec, snapshot: DataFrame, changes: DataFrame, instant) -> DataFrame:
    """The table as it stood at ``instant``: only changes committed by then apply."""
    valid = valid_changes(changes, spec.keys).where(
        F.col(CDC_TIMESTAMP) <= F.lit(instant).cast("timestamp_ntz"))
    latest = latest_changes(valid, spec.keys, TIME_ORDER)
    return apply_changes(snapshot.select(*spec.columns), latest, spec.keys, spec.columns)


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str],
                   compare: Sequence[str]) -> DataFrame:
    """Net changes turning ``old`` into ``new``: INSERT, UPDATE or DELETE per key.

    The payload is the new row (NULL for a delete); NULL equals NULL.
    """
    keys = list(keys)
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in compare],
                   F.lit(True).alias("_in_old"))
    n = new.select(*keys, *compare, F.lit(True).alias("_in_new"))
    joined = o.join(n, keys, "full_outer")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    operation = (F.when(F.col("_in_old").isNull(), F.lit("INSERT"))
                 .when(F.col("_in_new").isNull(), F.lit("DELETE"))
                 .when(differs, F.lit("UPDATE")))
    return (joined.withColumn(CDC_OPERATION, operation)
            .where(F.col(CDC_OPERATION).isNotNull())
            .select(*keys, CDC_OPERATION, *compare))


def as_change_log(differences: DataFrame, spec: TableSpec, taken_at) -> DataFrame:
    """Differences between two full loads in the layout of a change log.

    Every change is dated ``taken_at``, the time of the newer load: when it really
    happened, no load can tell.
    """
    return differences.select(
        F.substring(CDC_OPERATION, 1, 1).alias(OP), *spec.columns,
        F.lit(taken_at).cast("timestamp_ntz").alias(CDC_TIMESTAMP), CDC_OPERATION)


def version_history(spec: TableSpec, events: DataFrame, unit: str = "hour") -> DataFrame:
    """Type-2 history: each non-delete event starts a version that lasts until
    the key's next event; a delete only ends the version before it."""
    keys = list(spec.keys)
    chunk = time_chunk(CDC_TIMESTAMP, unit)
    nexted = with_neighbours(events, keys, EVENT_ORDER, chunk, position=False)
    versions = (nexted.where(F.col(CDC_OPERATION) != "DELETE")
                .withColumn("valid_to", F.col(f"{NEXT}.{CDC_TIMESTAMP}"))
                .drop(PREV, NEXT))
    numbered = with_neighbours(versions, keys, EVENT_ORDER, chunk, position=True)
    return numbered.select(
        *keys, F.col(POS).cast("int").alias("seq"), F.col(CDC_TIMESTAMP).alias("valid_from"),
        "valid_to", *spec.value_columns, F.col("valid_to").isNull().alias("is_current"))


def deleted_keys(spec: TableSpec, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Keys whose latest valid change is a delete, with the last values before it.

    The delete wins over every other valid change of its key, so the last
    earlier version is simply the newest non-delete event: a per-key
    aggregate, combined map-side, then a one-to-one join.
    """
    keys = list(spec.keys)
    events = change_events(spec, snapshot, changes)
    winners = latest_changes(valid_changes(changes, keys), keys, TIME_ORDER).where(
        F.col(CDC_OPERATION) == "DELETE").select(*keys, F.col(CDC_TIMESTAMP).alias("deleted_at"))
    last_version = (events.where(F.col(CDC_OPERATION) != "DELETE").groupBy(*keys)
                    .agg(F.max(F.struct(*EVENT_ORDER, *spec.value_columns)).alias("_v")))
    return winners.join(last_version, keys, "inner").select(
        *keys, "deleted_at", *[F.col(f"_v.{c}").alias(c) for c in spec.value_columns])


def changed_columns(spec: TableSpec, events: DataFrame, unit: str = "hour") -> DataFrame:
    """For each valid UPDATE that directly follows a non-delete event of its
    key, the payload columns whose value differs from that event."""
    keys = list(spec.keys)
    cols = spec.value_columns
    framed = with_neighbours(events, keys, EVENT_ORDER, time_chunk(CDC_TIMESTAMP, unit),
                             carry=[CDC_OPERATION] + cols, position=False)
    prev = F.col(PREV)
    names = F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in cols])
    return (framed.where((F.col(CDC_OPERATION) == "UPDATE") & prev.isNotNull()
                         & (prev[CDC_OPERATION] != "DELETE"))
            .select(SRC_FILE, ROW_IN_FILE, *keys,
                    F.array_compact(names).alias("changed_columns")))

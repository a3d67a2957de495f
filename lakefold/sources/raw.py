"""Read raw snapshot and change tables with their declared schemas.

Reading with a declared schema (rather than inferring it from file footers)
keeps types stable across files, widens narrower integer columns and turns
declared columns that a file lacks into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakefold.session import apply_defaults
from lakefold.spec import TableSpec


def table_path(root: str, table: str) -> str:
    """Location of one raw table under a data folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str,
             schema: StructType | None = None) -> DataFrame:
    # Hours and dates of zone-less times must not depend on where a session runs.
    apply_defaults(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, table))


def read_snapshot(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Full-load snapshot of a table: payload, landed file, row and landing time."""
    return read_raw(spark, root, spec.snapshot_table, spec.snapshot_schema())


def read_changes(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Change log of a table with the declared envelope and payload types."""
    return read_raw(spark, root, spec.changes_table, spec.change_schema())


def stream_changes(spark: SparkSession, root: str, spec: TableSpec,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log read as a stream of landed files.

    ``root`` may hold the log as one file named after the table or as a
    folder of landed change files; in both cases only new files are read on
    each trigger.
    """
    reader = spark.readStream.schema(spec.change_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_files(spark, reader, root, spec.changes_table)


def stream_files(spark: SparkSession, reader, root: str, table: str) -> DataFrame:
    """Stream one table's files from ``root``.

    A folder named ``<table>.parquet`` is streamed as a whole; a single
    file of that name is picked out of its parent folder by name, since the
    streaming file source lists folders, not files.
    """
    from lakefold.sources import fs

    path = table_path(root, table)
    if fs.is_file(spark, path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)
    return reader.parquet(path)


def landed_schema(spark: SparkSession, folder: str, names: str) -> StructType:
    """All columns held by any of a folder's files whose names match ``names``."""
    return (spark.read.option("mergeSchema", "true").option("pathGlobFilter", names)
            .parquet(folder).schema)


def read_full_load_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The full-load snapshot files (``LOAD*.parquet``) of one bronze table folder."""
    return spark.read.schema(schema).option("pathGlobFilter", "LOAD*.parquet").parquet(folder)


def read_change_files(spark: SparkSession, files: list[str], schema: StructType) -> DataFrame:
    """An explicit, frozen list of change files, read with the declared schema."""
    return spark.read.schema(schema).parquet(*files)

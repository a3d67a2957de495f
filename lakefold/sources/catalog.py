"""Catalog tables over raw files and schema drift between declared and landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

ADDED, RETYPED, DEPRECATED = "added", "retyped", "deprecated"
DEPRECATED_COMMENT = "deprecated: no longer in the landed files"


def register_external(spark: SparkSession, name: str, location: str,
                      schema: StructType) -> DataFrame:
    """Declare a Parquet table over raw files; declared columns missing from
    the files read as NULL and undeclared file columns are not exposed.

    ``location`` may be a folder or a single landed file.
    """
    from lakefold.sources import fs

    options = {}
    if fs.is_file(spark, location):
        location, file_name = location.rstrip("/").rsplit("/", 1)
        options["pathGlobFilter"] = file_name
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema, **options)
    return spark.table(name)


def schema_drift(declared: StructType, observed: StructType) -> list[tuple]:
    """(column, change, declared type, observed type) for each differing column;
    names compare case-insensitively."""
    dec = {f.name.lower(): f for f in declared.fields}
    obs = {f.name.lower(): f for f in observed.fields}
    out = []
    for f in observed.fields:
        d = dec.get(f.name.lower())
        if d is None:
            out.append((f.name, ADDED, None, f.dataType.simpleString()))
        elif d.dataType != f.dataType:
            out.append((f.name, RETYPED, d.dataType.simpleString(), f.dataType.simpleString()))
    for f in declared.fields:
        if f.name.lower() not in obs:
            out.append((f.name, DEPRECATED, f.dataType.simpleString(), None))
    return out


def sync_table_schema(spark: SparkSession, name: str, declared: StructType,
                      observed: StructType) -> list[tuple]:
    """Bring a catalog table's definition in line with the landed files, in place.

    The entry is never dropped, so its grants, properties and readers stay.
    Added columns are appended and retyped columns take the observed type;
    columns no longer landed stay declared, marked deprecated in their
    comment, so no data is dropped.
    """
    drift = schema_drift(declared, observed)
    quoted = {c: "`" + c.replace("`", "``") + "`" for c, *_ in drift}
    added = [f"{quoted[c]} {kind}" for c, change, _, kind in drift if change == ADDED]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
    for column, change, *_ in drift:
        if change == DEPRECATED:
            spark.sql(f"ALTER TABLE {name} ALTER COLUMN {quoted[column]} COMMENT '{DEPRECATED_COMMENT}'")
    retyped = {c.lower() for c, change, *_ in drift if change == RETYPED}
    if retyped:
        types = {f.name.lower(): f.dataType for f in observed.fields}
        fields = [StructField(f.name, types[f.name.lower()], f.nullable, f.metadata)
                  if f.name.lower() in retyped else f for f in spark.table(name).schema.fields]
        _replace_schema(spark, name, StructType(fields))
    return drift


def _replace_schema(spark: SparkSession, name: str, schema: StructType) -> None:
    """Set the column types of a table over files, for which ALTER TABLE has no statement."""
    state = spark._jsparkSession.sessionState()
    state.catalog().alterTableDataSchema(state.sqlParser().parseTableIdentifier(name),
                                         spark._jsparkSession.parseDataType(schema.json()))
    spark.catalog.refreshTable(name)

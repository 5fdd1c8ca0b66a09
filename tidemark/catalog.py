"""Catalog operators: publish written tables by name, keep their partitions,
properties and schema in step with the files, and drop names safely.

Tables are external Parquet tables in the session catalog. A location switch
(``ALTER TABLE ... SET LOCATION``) is how a rewrite is published: the new
files are written first, then the name moves, so a failed write leaves the
previous table readable. Each partition of a partitioned table has a location
of its own, so a rewrite can publish single partitions in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.utils import AnalysisException


#: Folder value of rows whose partition column is null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ddl_columns(schema: T.StructType, skip: Sequence[str] = ()) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").where(f"key = '{key}'").collect()
    return rows[0]["value"] if rows else None


def own_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties this library has set on a table, such as marks and policies."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").where("key LIKE 'tidemark.%'").collect()
    return {r["key"]: r["value"] for r in rows}


def set_properties(spark: SparkSession, name: str, props: dict) -> None:
    if props:
        body = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({body})")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: str | None = None,
    properties: dict | None = None,
) -> None:
    """Make written Parquet files queryable by name, keeping declared types (timestamps stay timestamps).

    An existing table of the same shape keeps its entry and is switched to the
    new location; if it is partitioned, each partition is switched, and those
    not found under the new location go. So readers always meet the name.
    Properties set by this library (marks, policies) stay with it.
    """
    cols = ddl_columns(schema, skip=[partition_by] if partition_by else [])
    part_type = schema[partition_by].dataType.simpleString() if partition_by else None
    if table_exists(spark, name) and _shape(spark.table(name).schema) == _shape(schema, last=partition_by) and (
        partition_columns(spark, name) == ([partition_by] if partition_by else [])
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        if partition_by:
            served = serve_partitions(spark, name, partition_by, path)
            drop_partitions(spark, name, partition_by, partition_folders(spark, name) - served.keys())
    else:
        kept = own_properties(spark, name) if table_exists(spark, name) else {}
        drop_tables(spark, [name])
        part_col = f", {quote(partition_by)} {part_type}" if partition_by else ""
        parts = f"PARTITIONED BY ({quote(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({cols}{part_col}) USING parquet {parts} LOCATION '{path}'")
        properties = {**kept, **(properties or {})}
        sync_partitions(spark, name, partition_by)
    if properties:
        set_properties(spark, name, properties)
    spark.catalog.refreshTable(name)


def _shape(schema: T.StructType, last: str | None = None) -> list[tuple[str, str]]:
    """Names and types, with the partition column last; whether a column may be null does not matter to a catalog entry."""
    return [(f.name, f.dataType.simpleString()) for f in sorted(schema.fields, key=lambda f: f.name == last)]


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def sync_partitions(spark: SparkSession, name: str, partition_by: str | None) -> None:
    """Publish the partitions found on storage; an unpartitioned table needs nothing."""
    if partition_by:
        spark.catalog.recoverPartitions(name)


def show_partitions(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"SHOW PARTITIONS {name}")


def partition_folders(spark: SparkSession, name: str) -> set[str]:
    """Partitions in the catalog, as folder names (``column=value``, escaped)."""
    return {r[0] for r in show_partitions(spark, name).collect()}


def written_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder name and location of every partition written under ``path``."""
    files = spark.read.schema("unread int").parquet(path).inputFiles()
    folders = {unquote(file).rpartition("/")[0] for file in files}
    return {folder.rpartition("/")[2]: folder for folder in folders}


def partition_value(folder: str) -> str | None:
    """The value in a partition's folder name."""
    value = folder.partition("=")[2]
    return None if value == NO_VALUE else unquote(value)


def _partition_clause(column: str, folder: str) -> str:
    value = partition_value(folder)
    written = "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"PARTITION ({quote(column)} = {written})"


def serve_partitions(spark: SparkSession, name: str, column: str, path: str) -> dict[str, str]:
    """Serve the partitions written under ``path`` from there; the table's others stay as they are.

    Each partition switches in one catalog call, and no file is replaced, so a
    reader sees a partition as it was or as it is. Returns what was switched,
    as ``written_partitions`` does.
    """
    written, have = written_partitions(spark, path), partition_folders(spark, name)
    new = " ".join(f"{_partition_clause(column, folder)} LOCATION '{place}'" for folder, place in written.items() if folder not in have)
    if new:
        spark.sql(f"ALTER TABLE {name} ADD {new}")
    for folder, place in written.items():
        if folder in have:
            spark.sql(f"ALTER TABLE {name} {_partition_clause(column, folder)} SET LOCATION '{place}'")
    spark.catalog.refreshTable(name)
    return written


def drop_partitions(spark: SparkSession, name: str, column: str, folders: Iterable[str]) -> None:
    """Take partitions, given by folder name, out of the catalog; their files stay."""
    clauses = ", ".join(_partition_clause(column, folder) for folder in sorted(folders))
    if clauses:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clauses}")
        spark.catalog.refreshTable(name)


def create_or_replace_view(spark: SparkSession, name: str, sql: str) -> None:
    try:
        kind = spark.catalog.getTable(name).tableType
    except AnalysisException:
        kind = None
    if kind and kind != "VIEW":
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def drop_tables(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Drop each name if present, as a table or a view by its type.

    Failures are reported, not raised; the result has one row per name.
    """
    out = []
    for name in names:
        try:
            if not spark.catalog.tableExists(name):
                out.append((name, "absent", None))
                continue
            kind = spark.catalog.getTable(name).tableType
            if kind == "VIEW":
                spark.sql(f"DROP VIEW IF EXISTS {name}")
            elif kind == "TEMPORARY":
                spark.catalog.dropTempView(name)
            else:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
            out.append((name, "dropped", None))
        except AnalysisException as e:
            out.append((name, "error", str(e).splitlines()[0]))
    return spark.createDataFrame(out, "name string, action string, error string")


class SchemaEvolutionError(ValueError):
    """A batch changes the type of an existing column."""


def evolve_schema(current: T.StructType, batch: T.StructType) -> tuple[T.StructType, list[T.StructField]]:
    """The widened schema and the columns a batch adds.

    New columns are appended; an existing column must keep its type exactly.
    """
    have = {f.name: f for f in current.fields}
    added = []
    for f in batch.fields:
        if f.name in have:
            if have[f.name].dataType != f.dataType:
                raise SchemaEvolutionError(
                    f"column {f.name} is {have[f.name].dataType.simpleString()} in the table "
                    f"but {f.dataType.simpleString()} in the batch"
                )
        else:
            added.append(f)
    return T.StructType(list(current.fields) + added), added


def add_columns(spark: SparkSession, name: str, fields: Sequence[T.StructField]) -> None:
    """Widen the catalog schema; files written earlier read the new columns as null."""
    if fields:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")


# Types that a column may take on without any stored value changing, from each type to wider ones.
SAFE_PROMOTIONS = {
    "tinyint": ("smallint", "int", "bigint"),
    "smallint": ("int", "bigint"),
    "int": ("bigint",),
    "float": ("double",),
}


def widen_schema(current: T.StructType, batch: T.StructType) -> T.StructType:
    """The schema that holds both: new columns are appended, and a column takes the wider of its two types."""
    incoming = {f.name: f.dataType for f in batch.fields}
    fields = []
    for f in current.fields:
        have, new = f.dataType, incoming.get(f.name, f.dataType)
        if new.simpleString() in SAFE_PROMOTIONS.get(have.simpleString(), ()):
            have = new
        elif new != have and have.simpleString() not in SAFE_PROMOTIONS.get(new.simpleString(), ()):
            raise SchemaEvolutionError(f"column {f.name} cannot hold both {have.simpleString()} and {new.simpleString()}")
        fields.append(T.StructField(f.name, have))
    return T.StructType(fields + [f for f in batch.fields if f.name not in current.names])


def append_widening(spark: SparkSession, name: str, location: str, batch: DataFrame) -> None:
    """Append a batch to the files at ``location``, published as ``name``, widening columns where it needs to.

    Earlier files stay as written and are read as the wider types. The catalog
    cannot change a column's type, so ``name`` is a view of a table entry named
    for its version; a widening adds an entry and then replaces the view, so
    readers always meet the name.
    """
    version = int(table_property(spark, name, "tidemark.version")) if table_exists(spark, name) else 0
    stored = spark.table(name).schema if version else None
    schema = widen_schema(stored, batch.schema) if version else batch.schema
    batch.write.mode("append").parquet(location)
    if version and _shape(stored) == _shape(schema):
        spark.catalog.refreshTable(f"{name}_v{version}")
        return
    register_table(spark, f"{name}_v{version + 1}", location, schema)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('tidemark.version' = '{version + 1}') AS SELECT * FROM {name}_v{version + 1}")
    if version:
        drop_tables(spark, [f"{name}_v{version}"])

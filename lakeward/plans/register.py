"""Register written Parquet datasets as partitioned catalog tables.

One table per first-level folder of a root, named after the folder, with the schema merged
from the data files and the partition columns read from the folder layout. Every partition
is made visible at once, and registering again changes nothing.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeward import fs
from lakeward.operators.partitioning import (
    HIVE_DEFAULT_PARTITION, SNAPSHOT_COLUMN, schema_ddl, write_partitioned, write_snapshot,
)
from lakeward.session import read_table, unique_name, work_dir
from lakeward.sources.catalog import qualified, quote_ident

#: Partitions that one catalog statement adds or drops.
PARTITIONS_PER_STATEMENT = 500


class RegistrationError(RuntimeError):
    """A dataset could not be registered; the message names the table."""


REGISTER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_columns", T.ArrayType(T.StringType())),
    T.StructField("partitions", T.LongType()),
])


def partition_columns_of(spark: SparkSession, folder: str) -> list[str]:
    """Partition columns of a dataset, outermost first, read from its folder names.

    Follows the first ``<col>=<value>`` folder at each level; conflicting layouts deeper in
    the tree are caught when the data is read.
    """
    cols: list[str] = []
    current = folder
    while True:
        subdirs = [e for e in fs.list_dir(spark, current)
                   if e.is_dir and "=" in e.name and not e.name.startswith(("_", "."))]
        if not subdirs:
            return cols
        first = sorted(subdirs, key=lambda e: e.name)[0]
        cols.append(first.name.split("=", 1)[0])
        current = first.path


def dataset_schema(spark: SparkSession, folder: str, table: str) -> T.StructType:
    """Schema merged across every file of the dataset; a conflict raises naming the table."""
    try:
        return spark.read.option("mergeSchema", True).parquet(folder).schema
    except Exception as exc:
        raise RegistrationError(f"cannot register {table}: {exc}") from exc


def register_dataset(
    spark: SparkSession, folder: str, database: str, table: str,
    hint: T.StructType | None = None, written_schema: T.StructType | None = None,
) -> tuple[str, list[str], int]:
    """Create or replace ``database.table`` over the dataset in ``folder``.

    Partition column types: ``date`` is a date, others take their type from ``hint`` (the
    source schema) and are text otherwise, so values such as ``007`` keep their spelling.
    ``written_schema``, when the caller has just written every file of the dataset with
    that schema, saves the pass that merges the schemas of all data files.
    """
    part_cols = partition_columns_of(spark, folder)
    merged = written_schema if written_schema is not None else dataset_schema(spark, folder, table)
    lowered = {c.lower() for c in part_cols}
    hints = {f.name.lower(): f.dataType for f in (hint.fields if hint else [])}
    data_fields = [f for f in merged.fields if f.name.lower() not in lowered]
    part_fields = []
    for c in part_cols:
        if c.lower() == SNAPSHOT_COLUMN:
            dtype: T.DataType = T.DateType()
        else:
            dtype = hints.get(c.lower(), T.StringType())
        part_fields.append(T.StructField(c, dtype))
    schema = T.StructType(data_fields + part_fields)
    name = qualified(database, table)
    location = fs.qualify(spark, folder).replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    partitioned = (
        f" PARTITIONED BY ({', '.join(quote_ident(c) for c in part_cols)})" if part_cols else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl(schema)}) USING parquet{partitioned} "
        f"LOCATION '{location}'"
    )
    partitions = 0
    if part_cols:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        partitions = spark.sql(f"SHOW PARTITIONS {name}").count()
    spark.catalog.refreshTable(name)
    return table, part_cols, partitions


def table_location(spark: SparkSession, name: str) -> str | None:
    """Folder of a catalog table, or null if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").collect()
    return fs.qualify(spark, rows[-1]["data_type"]) if rows else None


def _partition_specs(folders: list[str]) -> list[str]:
    """``PARTITION (...)`` clauses for folder paths such as ``date=2024-01-02/code=a%2Fb``."""
    def value(text: str) -> str:
        if text == HIVE_DEFAULT_PARTITION:
            return "null"
        return "'" + unquote(text).replace("\\", "\\\\").replace("'", "\\'") + "'"

    pairs = [[part.split("=", 1) for part in f.split("/")] for f in folders]
    return [f"PARTITION ({', '.join(f'{quote_ident(c)}={value(v)}' for c, v in own)})" for own in pairs]


def _add_columns(spark: SparkSession, name: str, table: str, schema: T.StructType) -> None:
    """Add the columns of ``schema`` that the table lacks; refuse those that change their type."""
    before = {f.name.lower(): f.dataType.simpleString() for f in spark.table(name).schema.fields}
    changed = [f.name for f in schema.fields
               if before.get(f.name.lower(), f.dataType.simpleString()) != f.dataType.simpleString()]
    if changed:
        raise RegistrationError(f"cannot register {table}: columns {changed} change their type")
    added = T.StructType([f for f in schema.fields if f.name.lower() not in before])
    if added.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({schema_ddl(added)})")


def drop_partitions(spark: SparkSession, name: str, partitions: list[str]) -> None:
    """Take partitions, named as SHOW PARTITIONS does, out of an external table; files stay."""
    for k in range(0, len(partitions), PARTITIONS_PER_STATEMENT):
        specs = _partition_specs(partitions[k:k + PARTITIONS_PER_STATEMENT])
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs)}")


def _align_partitions(spark: SparkSession, name: str, there: dict[str, str], listed: set[str]) -> tuple[int, int]:
    """Make the ``listed`` partitions those that are ``there``, by name and folder; (added, removed)."""
    gone, new = sorted(listed - there.keys()), sorted(there.keys() - listed)
    drop_partitions(spark, name, gone)
    for k in range(0, len(new), PARTITIONS_PER_STATEMENT):
        own = new[k:k + PARTITIONS_PER_STATEMENT]
        places = [there[p].replace("\\", "\\\\").replace("'", "\\'") for p in own]
        specs = [f"{spec} LOCATION '{place}'" for spec, place in zip(_partition_specs(own), places)]
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")
    return len(new), len(gone)


def register_day(
    spark: SparkSession, day_folder: str, database: str, table: str, schema: T.StructType,
) -> tuple[str, list[str], int]:
    """Add one written snapshot day to ``database.table``, reading no file of earlier days.

    ``schema`` is that of the rows just written to ``day_folder``. New columns are added to
    the table, and the day's partitions replace those it had before. A column that changes
    type, or another partition key, is refused. A table that doesn't exist yet, or lies over
    another folder, is registered from all its files.
    """
    folder, day = day_folder.rstrip("/").rsplit("/", 1)
    name = qualified(database, table)
    if table_location(spark, name) != fs.qualify(spark, folder):
        return register_dataset(spark, folder, database, table, schema)
    keys = [day.split("=", 1)[0], *partition_columns_of(spark, day_folder)]
    known = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if [c.lower() for c in keys] != [c.lower() for c in known]:
        raise RegistrationError(f"cannot register {table}: the new day is partitioned by {keys}, the table by {known}")
    _add_columns(spark, name, table, schema)
    there = {f"{day}/{e.name}": e.path for e in fs.list_dir(spark, day_folder) if e.is_dir and "=" in e.name}
    listed = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name} {_partition_specs([day])[0]}").collect()}
    _align_partitions(spark, name, there, listed)
    spark.catalog.refreshTable(name)
    return table, known, spark.sql(f"SHOW PARTITIONS {name}").count()


def _partition_folders(spark: SparkSession, folder: str, depth: int) -> dict[str, str]:
    """Path of every partition folder ``depth`` levels down, by its name below ``folder``."""
    found = {"": folder}
    for _ in range(depth):
        found = {f"{name}/{e.name}".lstrip("/"): e.path for name, path in found.items()
                 for e in fs.list_dir(spark, path) if e.is_dir and "=" in e.name and not e.name.startswith(("_", "."))}
    return found


def _refresh_table(spark: SparkSession, folder: str, database: str, table: str, hint: T.StructType | None) -> tuple[str, int, int, int]:
    name = qualified(database, table)
    if table_location(spark, name) != fs.qualify(spark, folder):
        partitions = register_dataset(spark, folder, database, table, hint)[2]
        return table, partitions, partitions, 0
    known = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    keys = partition_columns_of(spark, folder)
    if keys and [c.lower() for c in keys] != [c.lower() for c in known]:
        raise RegistrationError(f"cannot refresh {table}: its files are partitioned by {keys}, the table by {known}")
    there = _partition_folders(spark, folder, len(known)) if known else {}
    listed = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} if known else set()
    # One run writes all files of a day, or of an undated table, with one schema.
    written = {p.split("/")[0] if len(known) > 1 else "": path for p, path in sorted(there.items()) if len(known) == 1 or p not in listed}
    for path in written.values() if known else [folder]:
        _add_columns(spark, name, table, spark.read.parquet(path).schema)
    added, removed = _align_partitions(spark, name, there, listed)
    spark.catalog.refreshTable(name)
    return table, len(there), added, removed


def refresh_catalog(spark: SparkSession, root: str, database: str, hints: dict[str, T.StructType] | None = None) -> DataFrame:
    """Bring the tables of ``database`` in line with the datasets written under ``root``.

    Partition folders are compared with the catalog in both directions: new ones become visible,
    vanished ones are taken out. New columns are added to their table, new folders registered as
    tables, with the column types of ``hints`` for their partition keys. No file of a day that is
    registered already is read. A column that changes its type, or another partition key, raises
    an error that names the table. Returns table_name, partitions, added and removed; refreshing
    again adds and removes nothing.
    """
    folders = [e for e in fs.list_dir(spark, root) if e.is_dir and not e.name.startswith(("_", "."))]
    rows = [_refresh_table(spark, e.path, database, e.name, (hints or {}).get(e.name)) for e in sorted(folders, key=lambda e: e.name)]
    return spark.createDataFrame(rows, "table_name string, partitions long, added long, removed long")


def register_tables(
    spark: SparkSession, root: str, database: str,
    hints: dict[str, T.StructType] | None = None, tables: list[str] | None = None,
) -> DataFrame:
    """Register every first-level folder of ``root`` (or just ``tables``) in ``database``.

    Returns one row per table: its partition columns, outermost first, and the number of
    partition folders visible to queries.
    """
    hints = hints or {}
    folders = [
        e for e in fs.list_dir(spark, root)
        if e.is_dir and not e.name.startswith(("_", "."))
        and (tables is None or e.name in tables)
    ]
    rows = [register_dataset(spark, e.path, database, e.name, hints.get(e.name))
            for e in sorted(folders, key=lambda e: e.name)]
    return spark.createDataFrame(rows, REGISTER_SCHEMA)


def register_written_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the HR tables (the company dimension as a 2024-01-01 snapshot by companycode,
    the change lookup by year_month), register both from the files, and report them."""
    root = work_dir(spark, "registered")
    dim = read_table(spark, tables_dir, "dimcompany")
    changes = read_table(spark, tables_dir, "division_changes")
    write_snapshot(dim, root, "dimcompany", "companycode", "2024-01-01")
    write_partitioned(changes, f"{root}/division_changes", "year_month")
    database = unique_name("registered")
    hints = {"dimcompany": dim.schema, "division_changes": changes.schema}
    register_tables(spark, root, database, hints)
    return register_tables(spark, root, database, hints)


REGISTERED_TABLES_SQL = """
SELECT 'dimcompany' AS table_name, ['date', 'companycode'] AS partition_columns,
       count(DISTINCT coalesce(nullif(companycode, ''), chr(0))) AS partitions FROM dimcompany
UNION ALL
SELECT 'division_changes', ['year_month'],
       count(DISTINCT coalesce(nullif(year_month, ''), chr(0))) FROM division_changes
"""

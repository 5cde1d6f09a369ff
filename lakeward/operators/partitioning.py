"""Partitioned Parquet rewrites: full overwrite, dated snapshots and a published table.

Layouts written here:

* overwrite: ``<root>/<table>/<key>=<value>/part-*.parquet``; partitions missing from the new
  data disappear (static overwrite, whatever the session default).
* snapshot: ``<root>/<table>/date=<YYYY-MM-DD>/<key>=<value>/...``; a rerun on the same day
  replaces that day only, other days stay.
* publish: a snapshot, then table ``<table>_ctas_partitioned`` recreated over that day.

Every check runs before anything is deleted or written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward import fs
from lakeward.sources.catalog import qualified, quote_ident, scan_table

PUBLISHED_SUFFIX = "_ctas_partitioned"
SNAPSHOT_COLUMN = "date"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionSpecError(ValueError):
    """A partitioned write was refused before touching any output."""


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` that ``name`` designates, matching case-insensitively."""
    for f in df.schema.fields:
        if f.name == name:
            return f.name
    matches = [f.name for f in df.schema.fields if f.name.lower() == name.lower()]
    if len(matches) == 1:
        return matches[0]
    if not matches:
        raise PartitionSpecError(f"partition key {name!r} is not a column of the source")
    raise PartitionSpecError(f"partition key {name!r} matches several columns: {matches}")


def validate_partition_key(df: DataFrame, key: str) -> str:
    """Check that ``key`` can partition ``df``; return its exact column name.

    Refused: a missing key, a list, map or struct key, and a table whose only column is the
    key (Parquet files would hold no column).
    """
    name = resolve_column(df, key)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        raise PartitionSpecError(
            f"partition key {name!r} has type {dtype.simpleString()}, which cannot name a folder"
        )
    if len(df.columns) < 2:
        raise PartitionSpecError(f"partition key {name!r} would leave no other column")
    return name


def partition_key_last(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the partition key moved to the last column, the others in order."""
    name = resolve_column(df, key)
    return df.select(*[F.col(quote_ident(c)) for c in df.columns if c != name],
                     F.col(quote_ident(name)))


def _ddl_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        inner = ",".join(f"{quote_ident(f.name)}:{_ddl_type(f.dataType)}" for f in dtype.fields)
        return f"struct<{inner}>"
    if isinstance(dtype, T.ArrayType):
        return f"array<{_ddl_type(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"map<{_ddl_type(dtype.keyType)},{_ddl_type(dtype.valueType)}>"
    return dtype.simpleString()


def schema_ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, every name quoted."""
    return ", ".join(f"{quote_ident(f.name)} {_ddl_type(f.dataType)}" for f in schema.fields)


def _place(uri: str) -> str:
    """A location without its scheme's empty authority, for comparison."""
    return uri.replace(":///", ":/").rstrip("/")


def source_roots(df: DataFrame) -> set[str]:
    """The paths that the tables and datasets behind ``df`` are read from.

    They come from the plan, so no file is listed.
    """
    roots = set()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.getClass().getSimpleName() == "HiveTableRelation":
            roots.add(leaf.tableMeta().location().toString())
        elif leaf.getClass().getSimpleName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                paths = relation.location().rootPaths().iterator()
                while paths.hasNext():
                    roots.add(paths.next().toString())
    return {_place(root) for root in roots}


def check_target(spark: SparkSession, df: DataFrame, target: str,
                 allow_dated: bool = True, key: str | None = None) -> str:
    """Refuse a target that overlaps the source or, for overwrites, holds dated snapshots.

    Overwriting a folder the source reads from deletes the input before it is read, and an
    overwrite above dated snapshots erases their history; both are refused up front.
    """
    qt = fs.qualify(spark, target).rstrip("/")
    place = _place(qt)
    for root in source_roots(df):
        if f"{place}/".startswith(f"{root}/") or f"{root}/".startswith(f"{place}/"):
            raise PartitionSpecError(f"target {target} overlaps the source folder ({root})")
    if not allow_dated and (key or "").lower() != SNAPSHOT_COLUMN:
        for e in fs.list_dir(spark, target):
            if e.is_dir and e.name.startswith(SNAPSHOT_COLUMN + "="):
                raise PartitionSpecError(
                    f"target {target} holds dated snapshot folders ({e.name}); "
                    "an overwrite would erase them"
                )
    return qt


def _write(df: DataFrame, path: str, key: str, rebalance: bool) -> None:
    data = df.hint("rebalance", key) if rebalance else df
    (
        data.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(key)
        .parquet(path)
    )


def write_partitioned(
    df: DataFrame, path: str, key: str, rebalance: bool = True, check: bool = True
) -> str:
    """Replace the whole dataset at ``path`` with ``df`` partitioned by ``key``.

    The overwrite is static: partitions absent from ``df`` disappear. With ``rebalance`` the
    rows are shuffled by key first (adaptive execution splits hot keys and merges small
    ones), so each folder gets a few large files instead of one file per task.
    """
    spark = df.sparkSession
    name = validate_partition_key(df, key)
    if check:
        check_target(spark, df, path, allow_dated=False, key=name)
    _write(df, path, name, rebalance)
    return path


def run_date_text(run_date: dt.date | str | None) -> str:
    """The run date as ``YYYY-MM-DD``; today when not given. Take it once per run."""
    if run_date is None:
        return dt.date.today().isoformat()
    if isinstance(run_date, dt.date):
        return run_date.isoformat()
    return dt.date.fromisoformat(str(run_date)).isoformat()


def snapshot_path(root: str, table: str, run_date: dt.date | str | None,
                  date_column: str = SNAPSHOT_COLUMN) -> str:
    return f"{root.rstrip('/')}/{table}/{date_column}={run_date_text(run_date)}"


def check_compatible(spark: SparkSession, df: DataFrame, table_root: str, table: str,
                     key: str, date_column: str = SNAPSHOT_COLUMN, replaced: str | None = None) -> None:
    """Refuse a snapshot whose columns change type, or whose key differs, from the newest
    existing day of the table, the ``replaced`` day left out. Added columns are fine: older
    days read them as null."""
    days = sorted(e for e in (x.name for x in fs.list_dir(spark, table_root) if x.is_dir)
                  if e.startswith(date_column + "=") and e != replaced)
    if not days:
        return
    newest = f"{table_root.rstrip('/')}/{days[-1]}"
    keys = [e.name.split("=", 1)[0] for e in fs.list_dir(spark, newest)
            if e.is_dir and "=" in e.name]
    if keys and keys[0].lower() != key.lower():
        raise PartitionSpecError(
            f"snapshot of {table} is partitioned by {key!r}, earlier days by {keys[0]!r}")
    try:
        old = spark.read.parquet(newest).schema
    except Exception:
        return
    before = {f.name.lower(): f.dataType for f in old.fields if f.name.lower() != key.lower()}
    for f in df.schema.fields:
        prev = before.get(f.name.lower())
        # Compared as text, which leaves out whether values may be null.
        if prev is not None and prev.simpleString() != f.dataType.simpleString():
            raise PartitionSpecError(
                f"snapshot of {table} changes column {f.name!r} from "
                f"{prev.simpleString()} to {f.dataType.simpleString()}")


def check_snapshot(df: DataFrame, root: str, table: str, key: str,
                   run_date: dt.date | str | None = None, date_column: str = SNAPSHOT_COLUMN) -> str:
    """Every check that can refuse a snapshot; returns the partition key's exact name."""
    spark = df.sparkSession
    name = validate_partition_key(df, key)
    if any(c.lower() == date_column.lower() for c in df.columns):
        raise PartitionSpecError(
            f"source of {table} has its own {date_column!r} column, "
            "which the snapshot folder would shadow; pass another date_column"
        )
    day = snapshot_path(root, table, run_date, date_column)
    check_target(spark, df, day, allow_dated=True, key=name)
    check_compatible(spark, df, f"{root.rstrip('/')}/{table}", table, name, date_column, day.rsplit("/", 1)[-1])
    return name


def write_snapshot(
    df: DataFrame, root: str, table: str, key: str,
    run_date: dt.date | str | None = None, rebalance: bool = True,
    date_column: str = SNAPSHOT_COLUMN,
) -> str:
    """Write a full copy of ``df`` as the ``run_date`` snapshot of ``table``.

    The day folder is written with Spark's static overwrite, so a rerun (also one after a
    run that stopped part-way) replaces exactly that day and leaves the other days alone. A source with its own column named like the snapshot column is refused, since
    the folder value would shadow it when the table root is read; ``date_column`` names the
    snapshot column differently for such sources.
    """
    spark = df.sparkSession
    day = snapshot_path(root, table, run_date, date_column)
    name = check_snapshot(df, root, table, key, run_date, date_column)
    _write(df, day, name, rebalance)
    spark.catalog.refreshByPath(day)
    return day


def publish_partitioned(
    spark: SparkSession, database: str, table: str, root: str, key: str,
    run_date: dt.date | str | None = None, source: DataFrame | None = None,
) -> str:
    """Publish ``table`` partitioned by ``key`` as ``<table>_ctas_partitioned`` over one day.

    Order: validate the key, write the day's snapshot (key as last column), then drop and
    recreate the table over that day and make its partitions visible. Earlier days stay on
    disk but are not part of the table. Returns the qualified table name.
    """
    src = source if source is not None else scan_table(spark, database, table)
    name = validate_partition_key(src, key)
    data = partition_key_last(src, name)
    day = write_snapshot(data, root, table, name, run_date)
    published = qualified(database, table + PUBLISHED_SUFFIX)
    location = fs.qualify(spark, day).replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {published}")
    spark.sql(
        f"CREATE TABLE {published} ({schema_ddl(data.schema)}) USING parquet "
        f"PARTITIONED BY ({quote_ident(name)}) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {published} RECOVER PARTITIONS")
    spark.catalog.refreshTable(published)
    return published


# Characters Spark escapes in partition folder names, besides control characters below 0x20
# and 0x7F: each becomes '%' and two upper-case hex digits of its code.
PATH_ESCAPED_CHARS = "\"#%'*/:=?\\{[]^"


def escaped_for(v: Column) -> Column:
    """Escape one non-empty string value character by character."""
    specials = F.array(*[F.lit(c) for c in PATH_ESCAPED_CHARS])
    chars = F.split(v, "")
    return F.array_join(
        F.transform(
            chars,
            lambda c: F.when(
                (F.ascii(c) < 32) | (F.ascii(c) == 127) | F.array_contains(specials, c),
                F.concat(F.lit("%"), F.lpad(F.upper(F.hex(F.ascii(c))), 2, "0")),
            ).otherwise(c),
        ),
        "",
    )


def partition_folder_name(key: str, value: Column) -> Column:
    """``<key>=<escaped value>``, the folder a row with this value is written to."""
    return F.concat(
        F.lit(key + "="),
        F.when(value.isNull() | (value == ""), F.lit(HIVE_DEFAULT_PARTITION))
        .otherwise(escaped_for(value)),
    )

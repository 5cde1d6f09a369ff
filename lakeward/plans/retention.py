"""Retiring old daily snapshots from registered tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.partitioning import SNAPSHOT_COLUMN
from lakeward.plans.register import drop_partitions, table_location
from lakeward.sources.catalog import catalog_entries, qualified

RETIRED_SCHEMA = "snapshot_date string, folder string"


def served_folders(spark: SparkSession, databases: list[str] | None = None) -> set[str]:
    """Locations of all catalog tables, or of those in ``databases``."""
    tables = [qualified(db, name) for db, name, kind in catalog_entries(spark, databases) if kind == "TABLE"]
    return {place.rstrip("/") for place in (table_location(spark, t) for t in tables) if place}


def retire_snapshots(spark: SparkSession, database: str, table: str, keep: int,
                     date_column: str = SNAPSHOT_COLUMN, databases: list[str] | None = None) -> DataFrame:
    """Take old days out of a registered table of snapshots and report their folders.

    The newest ``keep`` registered days stay, and so does every day that another table of the
    catalog (or of ``databases``) is served from. Files are left on disk: the returned rows
    (snapshot_date, folder) name what can be deleted. Running it again retires nothing.
    """
    if keep < 0:
        raise ValueError("keep must not be negative")
    name = qualified(database, table)
    root = table_location(spark, name).rstrip("/")
    by_day: dict[str, list[str]] = {}
    for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
        first = partition.split("/", 1)[0]
        if first.split("=", 1)[0].lower() == date_column.lower():
            by_day.setdefault(first, []).append(partition)
    served = served_folders(spark, databases)
    in_use = {day for day in by_day if any(f"{place}/".startswith(f"{root}/{day}/") for place in served)}
    old = [day for day in sorted(by_day)[:max(len(by_day) - keep, 0)] if day not in in_use]
    drop_partitions(spark, name, [p for day in old for p in by_day[day]])
    spark.catalog.refreshTable(name)
    return spark.createDataFrame([(unquote(day.split("=", 1)[1]), f"{root}/{day}") for day in old], RETIRED_SCHEMA)

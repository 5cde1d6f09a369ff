"""Spec-driven partitioned rewrites: a table of specs says which catalog table to rewrite,
by which key, where and in which layout. All specs are validated before anything is written.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeward import fs
from lakeward.operators.partitioning import (
    PartitionSpecError, check_snapshot, check_target, publish_partitioned, run_date_text, snapshot_path,
    validate_partition_key, write_partitioned, write_snapshot,
)
from lakeward.plans.register import register_dataset, register_day
from lakeward.session import table_path, work_dir
from lakeward.sources.catalog import attach_parquet_tables, qualified, quote_ident

LAYOUTS = ("overwrite", "snapshot", "publish")

RUN_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("partitions", T.LongType()),
    T.StructField("reason", T.StringType()),
])


@dataclass
class Spec:
    spec_id: int
    database_name: str
    table_name: str
    partition_key: str
    target_bucket: str | None
    layout: str
    enabled: bool
    run_order: int
    status: str = ""
    reason: str | None = None
    key: str | None = None
    rows: int | None = None
    partitions: int | None = None


def read_specs(specs: DataFrame) -> list[Spec]:
    """The spec table is configuration (a handful of rows), so it is read on the driver."""
    cols = ["spec_id", "database_name", "table_name", "partition_key", "target_bucket",
            "layout", "enabled", "run_order"]
    return [Spec(*[r[c] for c in cols]) for r in specs.select(*cols).collect()]


def _table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Exact-name lookup: the catalog must hold ``table`` spelled exactly this way."""
    if database not in {r[0] for r in spark.sql("SHOW DATABASES").collect()}:
        return False
    names = {r["tableName"] for r in spark.sql(f"SHOW TABLES IN {quote_ident(database)}").collect()
             if not r["isTemporary"]}
    return table in names


def target_of(base: str, spec: Spec) -> str:
    return f"{base.rstrip('/')}/{spec.target_bucket}/{spec.table_name}"


def validate_specs(spark: SparkSession, specs: list[Spec], base: str,
                   run_date: dt.date | str | None = None) -> list[Spec]:
    """Mark each spec skipped, rejected or ready. Nothing is written here.

    Rejected: a missing table (exact name), a missing key (case-insensitive), a list key,
    a key that leaves no other column, a null target, an unknown layout, and every spec
    sharing its target with another remaining spec, or whose target refuses the write.
    """
    for s in specs:
        if not s.enabled:
            s.status = "skipped"
            continue
        if s.layout not in LAYOUTS:
            s.status, s.reason = "rejected", f"unknown layout {s.layout!r}"
        elif s.target_bucket is None:
            s.status, s.reason = "rejected", "no target"
        elif not _table_exists(spark, s.database_name, s.table_name):
            s.status, s.reason = "rejected", f"table {s.database_name}.{s.table_name} not found"
        else:
            df = spark.table(qualified(s.database_name, s.table_name))
            try:
                s.key = validate_partition_key(df, s.partition_key)
                s.status = "ready"
            except PartitionSpecError as exc:
                s.status, s.reason = "rejected", str(exc)
    ready = [s for s in specs if s.status == "ready"]
    by_target: dict[str, list[Spec]] = {}
    for s in ready:
        by_target.setdefault(target_of(base, s), []).append(s)
    for target, group in by_target.items():
        if len(group) > 1:
            for s in group:
                s.status, s.reason = "rejected", f"target {target} shared by several specs"
    for s in specs:
        if s.status == "ready":
            df, target = spark.table(qualified(s.database_name, s.table_name)), target_of(base, s)
            try:
                if s.layout == "overwrite":
                    check_target(spark, df, target, allow_dated=False, key=s.key)
                else:
                    check_snapshot(df, target.rsplit("/", 1)[0], s.table_name, s.key, run_date)
            except PartitionSpecError as exc:
                s.status, s.reason = "rejected", str(exc)
    return specs


def _partition_count(spark: SparkSession, folder: str) -> int:
    return sum(1 for e in fs.list_dir(spark, folder) if e.is_dir and "=" in e.name)


def _database_for(bucket: str) -> str:
    return re.sub(r"[^0-9a-zA-Z_]", "_", bucket)


def run_specs(spark: SparkSession, specs: list[Spec], base: str,
              run_date: dt.date | str | None = None) -> DataFrame:
    """Validate all specs, then write the ready ones in ``run_order`` and register them.

    Overwrite and snapshot outputs are registered in a database named after the target
    bucket; a publish creates ``<table>_ctas_partitioned`` in the source's database.
    """
    day = run_date_text(run_date)
    validate_specs(spark, specs, base, day)
    for s in sorted((s for s in specs if s.status == "ready"),
                    key=lambda s: (s.run_order, s.spec_id)):
        source = spark.table(qualified(s.database_name, s.table_name))
        target = target_of(base, s)
        root = target.rsplit("/", 1)[0]
        if s.layout == "overwrite":
            write_partitioned(source, target, s.key)
            register_dataset(spark, target, _database_for(s.target_bucket), s.table_name,
                             source.schema, written_schema=source.schema)
            written = target
        elif s.layout == "snapshot":
            written = write_snapshot(source, root, s.table_name, s.key, day)
            register_day(spark, written, _database_for(s.target_bucket), s.table_name, source.schema)
        else:
            publish_partitioned(spark, s.database_name, s.table_name, root, s.key, day,
                                source=source)
            written = snapshot_path(root, s.table_name, day)
        s.rows = spark.read.parquet(written).count()  # from the footers of the written files
        s.partitions = _partition_count(spark, written)
        s.status = "written"
    rows = [(int(s.spec_id), s.status, s.rows, s.partitions, s.reason) for s in specs]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def attach_spec_sources(spark: SparkSession, tables_dir: str, specs: list[Spec]) -> None:
    """Catalogue each source table under every database a spec names it in.

    Only exact table names that exist in ``tables_dir`` are catalogued.
    """
    for db, table in sorted({(s.database_name, s.table_name) for s in specs}):
        if fs.exists(spark, table_path(tables_dir, table)):
            attach_parquet_tables(spark, tables_dir, db, [table])


def spec_driven_partition_run(spark: SparkSession, tables_dir: str,
                              run_date: dt.date | str | None = None) -> DataFrame:
    """Run every enabled spec of the spec table; one status row per spec."""
    specs = read_specs(spark.read.parquet(table_path(tables_dir, "partition_specs")))
    attach_spec_sources(spark, tables_dir, specs)
    report = run_specs(spark, specs, work_dir(spark, "spec_run"), run_date)
    return report.drop("reason")

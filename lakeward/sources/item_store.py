"""A keyed item store on shared storage, written through Spark as a data source.

A load is a folder of Parquet files and, once all its tasks are done, one manifest that names
them. Readers follow manifests only, so they see a load whole or not at all, and never what
failed or repeated tasks left behind. Rows are a key and its ``item``. Per key the latest load
counts, as a put replaces an item; a null item deletes the key.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from lakeward.arrow_fs import open_location
from lakeward.functions.digests import row_digest
from lakeward.session import work_dir

FORMAT = "keyed_items"
#: Groups of keys whose digests are compared; the driver sees one row per differing group.
CHECK_GROUPS = 1024


class ItemsDiffer(RuntimeError):
    """The store does not hold exactly the items that were sent."""


@dataclass
class _Written(WriterCommitMessage):
    file: str | None


class _ItemWriter(DataSourceArrowWriter):
    def __init__(self, path: str, schema: StructType, batch_size: int, replaces_all: bool):
        number = max((int(load["name"].split("-")[1]) for load in _loads(path)), default=0) + 1
        self.path, self.schema, self.batch_size, self.replaces_all = path, schema.json(), batch_size, replaces_all
        self.name = f"load-{number:08d}-{uuid.uuid4().hex[:12]}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        filesystem, base = open_location(self.path)
        folder, name, out = f"{base}/items/load={self.name}", f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if out is None:
                filesystem.create_dir(folder, recursive=True)
                out = pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=filesystem, compression="zstd")
            for first in range(0, batch.num_rows, self.batch_size):
                out.write_batch(batch.slice(first, self.batch_size))
        if out is None:
            return _Written(None)
        out.close()
        return _Written(f"items/load={self.name}/{name}")

    def commit(self, messages: list[_Written | None]) -> None:
        filesystem, base = open_location(self.path)
        manifest = {"name": self.name, "replaces_all": self.replaces_all, "schema": self.schema,
                    "files": sorted(m.file for m in messages if m and m.file)}
        filesystem.create_dir(f"{base}/loads", recursive=True)
        draft = f"{base}/loads/{self.name}.draft"
        with filesystem.open_output_stream(draft) as out:
            out.write(json.dumps(manifest).encode("utf-8"))
        filesystem.move(draft, f"{base}/loads/{self.name}.json")

    def abort(self, messages: list[_Written | None]) -> None:
        """Remove what this load has written; without a manifest no reader found it."""
        filesystem, base = open_location(self.path)
        folder = f"{base}/items/load={self.name}"
        if filesystem.get_file_info(folder).type == pafs.FileType.Directory:
            filesystem.delete_dir(folder)


class ItemStore(DataSource):
    """Data source ``keyed_items``: option ``path``, and ``batchSize`` items written at a time."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> _ItemWriter:
        return _ItemWriter(self.options["path"], schema, int(self.options.get("batchSize", "10000")), overwrite)


def _loads(path: str) -> list[dict]:
    """Manifests of all finished loads, oldest first."""
    filesystem, base = open_location(path)
    found = filesystem.get_file_info(pafs.FileSelector(f"{base}/loads", allow_not_found=True))
    loads = []
    for entry in sorted(found, key=lambda e: e.path):
        if entry.path.endswith(".json"):
            with filesystem.open_input_stream(entry.path) as source:
                loads.append(json.loads(source.read()))
    return loads


def store_items(items: DataFrame, path: str, batch_size: int = 10_000, replace_all: bool = False) -> None:
    """Write ``items``, a key column and ``item``, as one load of the store at ``path``.

    Keys are expected once each. The store keeps items with other keys unless ``replace_all`` is
    set. If the load fails, the store serves what it did before.
    """
    items.sparkSession.dataSource.register(ItemStore)
    writer = items.write.format(FORMAT).option("path", path).option("batchSize", batch_size)
    writer.mode("overwrite" if replace_all else "append").save()


def stored_items(spark: SparkSession, path: str, key: str) -> DataFrame:
    """What the store at ``path`` holds: one row per ``key``, from the latest load that has it."""
    loads = _loads(path)
    if not loads:
        raise FileNotFoundError(f"no finished load in {path}")
    first = max((i for i, load in enumerate(loads) if load["replaces_all"]), default=0)
    schema = StructType.fromJson(json.loads(loads[-1]["schema"]))
    files = [f"{path.rstrip('/')}/{file}" for load in loads[first:] for file in load["files"]]
    if not files:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema.add("load", "string")).option("basePath", f"{path.rstrip('/')}/items").parquet(*files)
    latest = F.max(F.struct("load", "item"))
    return rows.groupBy(key).agg(latest["item"].alias("item")).where("item is not null")


def check_stored(sent: DataFrame, stored: DataFrame, key: str) -> None:
    """Raise :class:`ItemsDiffer` unless ``stored`` has exactly the rows of ``sent``.

    Both sides are reduced to a count and a sum of row digests per group of keys. Only groups
    that differ are compared row by row, to name some of the keys.
    """
    group = F.pmod(F.xxhash64(key), F.lit(CHECK_GROUPS)).alias("group")

    def digests(df: DataFrame, side: str) -> DataFrame:
        rows = df.select(group, row_digest(df).alias("d"))
        total = [F.sum(F.col(f"d.{part}").cast("decimal(20,0)")) for part in "ab"]
        return rows.groupBy("group").agg(F.struct(F.count("*"), *total).alias(side))

    both = digests(sent, "sent").join(digests(stored, "stored"), "group", "full")
    differing = [r["group"] for r in both.where(~F.col("sent").eqNullSafe(F.col("stored"))).select("group").collect()]
    if not differing:
        return
    rows = lambda df, side: df.where(group.isin(differing)).select(F.col(key), row_digest(df).alias("d"), F.lit(side).alias("side"))
    faults = rows(sent, "sent").unionByName(rows(stored, "stored")).groupBy(key).agg(
        F.collect_set("side").alias("sides"), F.collect_set("d").alias("d"), F.count("*").alias("n"))
    fault = F.when(F.size("sides") == 2, "differing").when(F.col("sides")[0] == "sent", "missing").otherwise("surplus")
    faults = faults.where((F.size("sides") < 2) | (F.size("d") > 1) | (F.col("n") != 2))
    found = faults.groupBy(fault.alias("fault")).agg(F.count("*").alias("n"), F.min(key).alias("first")).orderBy("fault").collect()
    raise ItemsDiffer("; ".join(f"{r['n']} {r['fault']}, first {key} {r['first']}" for r in found))


def sync_store(items: DataFrame, path: str, key: str) -> DataFrame:
    """Make the store at ``path`` hold exactly ``items``, sending only what differs, in one load.

    Returns what was sent: ``key``, action (``insert``, ``replace`` or ``delete``) and the new
    item, null for a deletion. Where nothing differs, no load is written.
    """
    spark = items.sparkSession
    old = stored_items(spark, path, key).withColumnRenamed("item", "old")
    action = F.when(F.col("old").isNull(), "insert").when(F.col("item").isNull(), "delete").otherwise("replace")
    both = items.select(key, "item").join(old, key, "full").where(~F.col("item").eqNullSafe(F.col("old")))
    folder = work_dir(spark, "item-changes")
    both.select(key, action.alias("action"), "item").write.parquet(folder)
    changes = spark.read.parquet(folder)
    if not changes.isEmpty():
        store_items(changes.select(key, "item"), path)
    check_stored(items.select(key, "item"), stored_items(spark, path, key), key)
    return changes

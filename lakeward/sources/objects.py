"""Object listings: the keys, sizes and contents of a bucket or folder tree as a DataFrame.

An object frame has ``object_key`` (path relative to the bucket root, ``/``-separated),
``size_bytes``, ``last_modified`` and, when contents are needed, ``body``. A bucket
inventory table already has this shape, which is how very large buckets should be listed;
:func:`list_tree` lists a folder tree through the file system for smaller ones.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward import fs
from lakeward.arrow_fs import open_location
from lakeward.functions.text import folder_of, is_json_file, is_json_named, name_of

LISTING_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])


def list_tree(spark: SparkSession, root: str, exclude: list[str] | None = None) -> DataFrame:
    """Every file below ``root`` (hidden names included), keys relative to ``root``.

    Files under any ``exclude`` folder, such as an output root inside the input tree, are
    left out. Spark tasks list the tree level by level through Arrow's file systems, so the
    driver holds folder names and never file names. Where Arrow does not support the scheme,
    the Hadoop API walks the tree from the driver.
    """
    base = arrow_base(root)
    if base is None:
        return spark.createDataFrame(_hadoop_walk(spark, root, exclude or []), LISTING_SCHEMA)
    skip = tuple(open_location(e)[1] + "/" for e in (exclude or []))
    level, folders = [base], []
    while level:
        folders += level
        below = _spread(spark, level).mapInArrow(_lister(root, base, skip, folders=True), "folder string")
        level = [r["folder"] for r in below.collect()]
    return _spread(spark, folders).mapInArrow(_lister(root, base, skip, folders=False), LISTING_SCHEMA)


def _spread(spark: SparkSession, folders: list[str]) -> DataFrame:
    tasks = min(len(folders), 4 * spark.sparkContext.defaultParallelism)
    return spark.createDataFrame([(f,) for f in folders], "folder string").repartition(tasks)


def arrow_base(root: str) -> str | None:
    """Path of ``root`` within its Arrow file system, or None where Arrow cannot open it."""
    try:
        filesystem, base = open_location(root)
        filesystem.get_file_info(base)
        return base
    except (pa.ArrowException, OSError):
        return None


def _row(info, base: str):
    mtime = info.mtime.astimezone(dt.timezone.utc).replace(tzinfo=None) if info.mtime else None
    return (info.path[len(base) + 1:], int(info.size or 0), mtime)


def _lister(root: str, base: str, skip: tuple, folders: bool):
    """Task function listing what is directly in each folder: its subfolders or its files."""
    def run(batches):
        import pyarrow.fs as pafs

        filesystem, _ = open_location(root)
        kind = pafs.FileType.Directory if folders else pafs.FileType.File
        columns, types = (["folder"], [pa.string()]) if folders else (LISTING_SCHEMA.names, [pa.string(), pa.int64(), pa.timestamp("us")])
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                entries = filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
                found = [e for e in entries if e.type == kind and not f"{e.path}/".startswith(skip)]
                if found:
                    rows = zip(*((e.path,) if folders else _row(e, base) for e in found))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], columns)

    return run


def _hadoop_walk(spark: SparkSession, root: str, exclude: list[str]):
    base = fs.qualify(spark, root).rstrip("/") + "/"
    skip = [fs.qualify(spark, e).rstrip("/") + "/" for e in exclude]
    rows = []
    for f in fs.walk_files(spark, root):
        if any(f.path.startswith(s) for s in skip):
            continue
        key = f.path[len(base):]
        ts = dt.datetime.fromtimestamp(f.modified_ms / 1000, dt.timezone.utc).replace(tzinfo=None)
        rows.append((key, f.length, ts))
    return rows


def with_names(objects: DataFrame) -> DataFrame:
    """Add ``folder`` (text before the last ``/``, ``''`` for none) and ``name``."""
    return objects.withColumn("folder", folder_of(F.col("object_key"))).withColumn(
        "name", name_of(F.col("object_key")))


def discover_json_folders(objects: DataFrame) -> DataFrame:
    """Folders holding at least one file whose name contains ``json`` (case-sensitive).

    Reads only the key column; a folder holding only subfolders is not listed.
    """
    named = with_names(objects.select("object_key"))
    return named.where(is_json_named(F.col("name"))).select("folder").distinct()


def conversion_candidates(objects: DataFrame) -> DataFrame:
    """Objects a folder conversion reads: ``.json`` names, not hidden, with a body. Adds
    ``folder`` and ``name``. Such a name contains ``json``, so its folder is a discovered one."""
    return with_names(objects).where(is_json_file(F.col("name")) & F.col("body").isNotNull())


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark reads ``path`` literally."""
    out = []
    for ch in path:
        if ch in "{}[]*?\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)

"""Session-level helpers: the shared work folder and table locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "lakeward-work"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage that every executor can reach, so it is
    read from the session. Only a local session without the setting gets a fresh local
    folder, which is then also installed as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for work files"
            )
        base = tempfile.mkdtemp(prefix="lakeward-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder, for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, used for per-run databases."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))

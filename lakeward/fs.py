"""File-system helpers over the Hadoop FileSystem API of the session.

Paths are Hadoop-compatible URIs, so the same code works on local disk, HDFS and object
stores. Only the driver calls these; they move names and sizes, never rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    is_dir: bool
    length: int
    modified_ms: int


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, jpath):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    p = _path(spark, path)
    return bool(_fs(spark, p).exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p = _path(spark, path)
    fs = _fs(spark, p)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority added)."""
    p = _path(spark, path)
    return str(_fs(spark, p).makeQualified(p).toString())


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Entries directly in ``path``; an absent folder lists as empty."""
    p = _path(spark, path)
    fs = _fs(spark, p)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(
            FileEntry(
                str(sp.toString()), str(sp.getName()), bool(st.isDirectory()),
                int(st.getLen()), int(st.getModificationTime()),
            )
        )
    return out


def walk_files(spark: SparkSession, root: str) -> Iterator[FileEntry]:
    """Every file below ``root``, recursively, hidden names included."""
    p = _path(spark, root)
    fs = _fs(spark, p)
    if not fs.exists(p):
        return
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        sp = st.getPath()
        yield FileEntry(
            str(sp.toString()), str(sp.getName()), False,
            int(st.getLen()), int(st.getModificationTime()),
        )


def mkdirs(spark: SparkSession, path: str) -> None:
    p = _path(spark, path)
    _fs(spark, p).mkdirs(p)


def delete(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively. Callers pass only paths their own run created."""
    p = _path(spark, path)
    return bool(_fs(spark, p).delete(p, True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    s = _path(spark, src)
    return bool(_fs(spark, s).rename(s, _path(spark, dst)))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file (overwriting)."""
    p = _path(spark, path)
    out = _fs(spark, p).create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def data_files(spark: SparkSession, root: str) -> list[FileEntry]:
    """Visible data files below ``root``: names not starting with ``_`` or ``.``."""
    out = []
    for f in walk_files(spark, root):
        rel = f.path[len(qualify(spark, root).rstrip("/")) + 1:]
        if any(part.startswith(("_", ".")) for part in rel.split("/")):
            continue
        out.append(f)
    return out

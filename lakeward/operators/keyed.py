"""Keyed items: generate the product table, encode rows as type-tagged items for a key-value
store, send them in batches, and apply keyed puts to a lake table."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.arrow_fs import open_location

# Fixed name carried by every generated product item.
PRODUCT_NAME = "Testname this is for test"
PRODUCT_VERSION = 23
PRODUCT_COLUMNS = ("product_id", "version", "pro_ver", "name", "order_id")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def generate_products(spark: SparkSession, start: int = 100, end: int = 1_000_000) -> DataFrame:
    """One product item per id in ``[start, end)``, computed in parallel by ``spark.range``.

    version is 23, pro_ver equals the id, order_id is the id plus 10.
    """
    ids = spark.range(start, end)
    return ids.select(
        F.col("id").alias("product_id"),
        F.lit(PRODUCT_VERSION).cast("bigint").alias("version"),
        F.col("id").alias("pro_ver"),
        F.lit(PRODUCT_NAME).alias("name"),
        (F.col("id") + 10).alias("order_id"),
    )


def _tagged(name: str, c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, _INTEGRAL) or (isinstance(dtype, T.DecimalType) and dtype.scale == 0):
        tag, text = "N", c.cast("string")
    elif isinstance(dtype, T.StringType):
        tag, text = "S", c
    else:
        raise TypeError(
            f"column {name!r} has type {dtype.simpleString()}; only integers (N) and "
            "strings (S) can be encoded"
        )
    value = F.to_json(F.struct(text.alias(tag)))
    return F.when(c.isNotNull(), F.concat(F.lit(_json_name(name) + ":"), value))


def _json_name(name: str) -> str:
    return json.dumps(name, ensure_ascii=False)


def item_column(df: DataFrame, attributes: Iterable[str]) -> Column:
    """Compact JSON item of the given attributes, in order: integers as ``{"N":"..."}``,
    strings as ``{"S":"..."}``, null attributes left out, ``{}`` when none is present."""
    parts = []
    for a in attributes:
        dtype = df.schema[a].dataType
        parts.append(_tagged(a, F.col(a), dtype))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def encode_items(df: DataFrame, key: str, attributes: Iterable[str]) -> DataFrame:
    """(key, item) per row of ``df``."""
    return df.select(key, item_column(df, list(attributes)).alias("item"))


class JsonLinesItemWriter:
    """Item writer that stores each shard's items as one JSON-lines file in a folder.

    ``folder`` is an absolute path or a URI of storage that every machine can reach and Arrow
    can open. A file is named after its shard, so a retried task replaces its own file.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, shard: int) -> Callable[[list[str] | None], None]:
        filesystem, base = open_location(self.folder)
        filesystem.create_dir(base, recursive=True)
        out = filesystem.open_output_stream(f"{base}/items-{shard:05d}.jsonl")

        def send(batch: list[str] | None) -> None:
            if batch is None:
                out.close()
            else:
                out.write("".join(item + "\n" for item in batch).encode("utf-8"))

        return send


def write_items(items: DataFrame, open_writer: Callable[[int], Callable], batch_size: int = 500,
                shards: int = 32):
    """Send the ``item`` column of ``items`` to a key-value store in batches, per shard.

    ``open_writer(shard)`` returns a ``send(batch)`` function; ``send(None)`` closes it.
    Writers must be idempotent because Spark retries failed tasks. An item's text decides its
    shard, so loading the same items again sends each to the same shard, however many tasks
    computed them.
    """

    def run(rows):
        send = open_writer(TaskContext.get().partitionId())
        batch: list[str] = []
        for row in rows:
            batch.append(row["item"])
            if len(batch) >= batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)
        send(None)

    items.select("item").repartition(shards, "item").foreachPartition(run)


class UpsertRejected(ValueError):
    """The incoming rows have null or repeated keys; the target was left unchanged."""


def upsert_by_key(
    target: DataFrame, rows: DataFrame, key: str, order: list[str] | None = None
) -> DataFrame:
    """Insert each incoming row, or replace the whole target row with the same key.

    Incoming keys must be non-null and, without ``order``, unique; otherwise
    :class:`UpsertRejected` is raised before anything is computed. With ``order`` the
    incoming row with the greatest ``order`` values wins per key. Target rows whose key does
    not come in are left as they are, null and repeated keys included, and Spark can
    broadcast a small input, so that the target isn't shuffled.
    """
    order = list(order or [])
    bad = rows.where(F.col(key).isNull()).select(key)
    if not order:
        bad = bad.union(rows.groupBy(key).count().where("count > 1").select(key))
    if not bad.isEmpty():
        raise UpsertRejected(f"incoming rows have null or repeated {key!r} values")
    own = F.struct(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    # Maps can't be compared, so rows that hold one are told apart by their text.
    tie = F.to_json(own) if "map<" in target.schema.simpleString() else own
    winners = rows.groupBy(F.col(key).alias("_k")).agg(
        F.max_by(own, F.struct(F.struct(F.lit(0), *order), tie)).alias("row")).select("row.*")
    return target.join(winners.select(key), key, "left_anti").select(*target.columns).unionByName(winners)

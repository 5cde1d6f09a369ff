"""Token ids on disk as compressed planes, with an index of their chunks.

Ids are laid out in document order and cut into blocks of a fixed number. A block is turned
into planes - all lowest bytes, then all second bytes, and so on, or single bits - because
the high planes of token ids hardly vary, and each plane is compressed by itself. Chunks are
rows of a Parquet dataset, so Spark commits them whole, on any store, and reads them in
parallel; a smaller dataset beside it says which ids each chunk holds.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.batches import byte_view, row_slices
from lakeward.llm.tokens import piece_encoder, tokenizer_text
from lakeward.session import read_table, shared_dir, work_dir

TOKENIZER, END_ID = "byte_bpe_50k.json", 2
BLOCK_IDS = 1 << 16
CHUNK = "part int, chunk int, start long, n_ids long, plane_bits int, doc_ids array<{}>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The planes of one block, lowest first, each compressed with zstandard."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        columns = np.packbits(np.unpackbits(columns, axis=1, bitorder="little"), axis=0, bitorder="little")
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(plane.tobytes()) for plane in columns.T]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int = 8) -> np.ndarray:
    """The ids of one block."""
    expand = zstandard.ZstdDecompressor().decompress
    columns = np.stack([np.frombuffer(expand(p), np.uint8) for p in planes], axis=1)
    if plane_bits == 1:
        columns = np.packbits(np.unpackbits(columns, axis=0, count=n_ids, bitorder="little"), axis=1, bitorder="little")
    return np.ascontiguousarray(columns).view("<u4")[:, 0]


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                    block_ids: int = BLOCK_IDS, plane_bits: int = 8) -> None:
    """Write the ids of all documents to ``path``, in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text``. Null ids come first, rows with equal ids are ordered by a
    hash of their text, and a null text is an empty one; every document ends with ``end_id``.
    ``path``/chunks holds the planes, ``path``/index the first id and number of ids of every
    chunk.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", "tie"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches):
        encoder, part, chunk, start = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            for first, last in row_slices(offsets):
                base = offsets[first]
                ids, at = encoder.encode(data[base:offsets[last]], offsets[first:last + 1] - base, end_id)
                planes = [p for k in range(0, len(ids), block_ids) for p in to_planes(ids[k:k + block_ids], plane_bits)]
                own = [part, chunk, start, len(ids), plane_bits, batch.column(0)[first:last].to_pylist(), np.diff(at), planes]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(own, types)], names)
                chunk, start = chunk + 1, start + len(ids)

    doc_type = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(doc_type), pa.list_(pa.int64()), pa.list_(pa.binary())]
    names = ["part", "chunk", "start", "n_ids", "plane_bits", "doc_ids", "lengths", "planes"]
    chunks = rows.drop("tie").mapInArrow(encode, CHUNK.format(kind))
    chunks.withColumn("block_ids", F.lit(block_ids)).write.option("compression", "none").parquet(f"{path}/chunks")

    own = docs.sparkSession.read.parquet(f"{path}/chunks").select("part", "chunk", "start", "n_ids")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = own.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    own.join(parts, "part").select(
        "part", "chunk", (F.col("start") + F.col("before")).alias("first_id"), "n_ids").write.parquet(f"{path}/index")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents written by ``write_token_ids``: doc_id, start (ids of all before it), n_tokens,
    ids (little-endian 32-bit integers)."""
    chunks = spark.read.parquet(f"{path}/chunks")
    first = spark.read.parquet(f"{path}/index").where("chunk = 0").select("part", F.col("first_id").alias("before"))
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                n, step, bits = (row[c].as_py() for c in ("n_ids", "block_ids", "plane_bits"))
                planes, each = row["planes"].as_py(), 32 // bits
                blocks = [from_planes(planes[each * i:each * (i + 1)], min(step, n - i * step), bits) for i in range(-(-n // step))]
                lengths = row["lengths"].values.to_numpy()
                stops = np.cumsum(lengths)
                raw = memoryview(np.concatenate(blocks)).cast("B")
                for a in range(0, len(stops), 1000):
                    b = a + 1000
                    ids = [bytes(raw[4 * (e - n):4 * e]) for e, n in zip(stops[a:b].tolist(), lengths[a:b].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("part")[k:k + 1].take(pa.array(np.zeros(len(ids), int))), row["doc_ids"].values[a:b],
                         pa.array((stops - lengths)[a:b] + row["start"].as_py()), pa.array(lengths[a:b]), pa.array(ids, pa.binary())],
                        ["part", "doc_id", "start", "n_tokens", "ids"])

    found = chunks.mapInArrow(decode, f"part int, doc_id {kind}, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(first), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as planes, and digest what reading them back gives."""
    shared_dir(spark)
    path = work_dir(spark, "token-ids")
    write_token_ids(read_table(spark, tables_dir, "documents"), path, tokenizer_text(TOKENIZER))
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

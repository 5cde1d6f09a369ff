"""Packing documents into training sequences by exact complements of their lengths.

How pieces combine depends only on how many there are of each length, a table of at most
``sequence_length`` rows. The plan is made from that table alone: a sequence starts with the
longest piece left and its gap is closed by one, two or three pieces whose lengths add up to
it exactly; where no such combination is left, the best-fitting piece goes in and the search
repeats. Each combination is used as often as its lengths last. Pieces then look up their
place by length and rank.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.batches import byte_view, row_slices
from lakeward.llm.tokens import piece_encoder, tokenizer_text
from lakeward.session import read_table, shared_dir, work_dir

SEQUENCE_LENGTH = 4096
TOKENIZER, END_ID = "word_bpe_49k.json", 1
#: Pieces of one length that are ranked together, about.
PIECES_PER_PART = 2000


def _exact_pair(lengths: np.ndarray, left: np.ndarray, gap: int) -> list[int]:
    """Two available lengths that add up to ``gap``, the longer as long as possible."""
    long = lengths[(2 * lengths >= gap) & (lengths < gap)]
    fits = long[(left[long] > 0) & (left[gap - long] > (2 * long == gap))]
    return [int(fits[-1]), gap - int(fits[-1])] if len(fits) else []


def _exact_fill(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to ``gap`` exactly, or none."""
    if left[gap]:
        return [gap]
    lengths = np.flatnonzero(left[:gap])
    if pair := _exact_pair(lengths, left, gap):
        return pair
    for longest in lengths[3 * lengths >= gap][::-1].tolist():
        left[longest] -= 1
        pair = _exact_pair(lengths[lengths <= longest], left, gap - longest)
        left[longest] += 1
        if pair:
            return [longest, *pair]
    return []


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """(times, lengths) combinations that use up ``counts[length]`` pieces of every length."""
    left, plan = counts.astype(np.int64).copy(), []
    while len(there := np.flatnonzero(left)):
        own = [int(there[-1])]
        left[own[0]] -= 1
        while gap := size - sum(own):
            more = _exact_fill(left, gap)
            if not more:
                fitting = np.flatnonzero(left[:gap])
                more = [int(fitting[-1])] if len(fitting) else []
            if not more:
                break
            own += more
            np.subtract.at(left, more, 1)
        kinds, uses = np.unique(own, return_counts=True)
        again = int((left[kinds] // uses).min())
        left[kinds] -= again * uses
        plan.append((1 + again, sorted(own, reverse=True)))
    return plan


def _places(plan: list[tuple[int, list[int]]], size: int) -> np.ndarray:
    """Rows (length, first rank, uses per sequence, first sequence, offset), sorted."""
    rows, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for times, own in plan:
        offset = 0
        for length in dict.fromkeys(own):
            uses = own.count(length)
            rows.append((length, used[length], uses, sequence, offset))
            used[length] += times * uses
            offset += length * uses
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID,
                   sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place all documents, as token ids with an end id, in as few sequences as possible.

    Reads ``doc_id`` and ``text``; ``tokenizer`` is the definition of one for the tokenizers
    library. Only documents longer than a sequence are cut. Returns a row per piece: doc_id,
    piece (from 0), start (the document's ids before it), length, ids (little-endian 32-bit
    integers), sequence_id, offset. A sequence is the ids of its pieces in order of offset. A
    null text is an empty one, which still has its end id; repeated rows are packed as often
    as they occur.
    """
    spark = docs.sparkSession
    shared_dir(spark)

    def cut(batches):
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            for first, last in row_slices(offsets):
                base = offsets[first]
                ids, at = encoder.encode(data[base:offsets[last]], offsets[first:last + 1] - base, end_id)
                size = np.diff(at)
                pieces = -(-size // sequence_length)
                row = np.repeat(np.arange(last - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * sequence_length
                length = np.minimum(size[row] - start, sequence_length)
                begin = at[row] + start
                view = memoryview(ids.astype("<u4")).cast("B")
                own_ids = [view[4 * a:4 * (a + n)].tobytes() for a, n in zip(begin.tolist(), length.tolist())]
                own = batch.slice(first, last - first).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), *map(pa.array, (piece.astype(np.int32), start, length)), pa.array(own_ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    pieces = docs.select("doc_id", "text")
    kind = pieces.schema["doc_id"].dataType.simpleString()
    # Parquet, unlike a checkpoint, lets the counts below leave the ids unread. The written number tells repeated rows apart.
    folder = work_dir(spark, "pieces")
    pieces.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    ).withColumn("number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)

    counts = np.zeros(sequence_length + 1, np.int64)
    of_length = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("alike")).checkpoint()  # a row per length
    for length, n in of_length.collect():
        counts[length] = n
    places = _places(plan_sequences(counts, sequence_length), sequence_length)
    keys = (places[:, 0] << 44) + places[:, 1]

    parts = F.ceil(F.col("alike") / PIECES_PER_PART)
    pieces = pieces.join(F.broadcast(of_length), "length").withColumn("part", F.pmod(F.xxhash64("number"), parts))
    fill = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = fill.select("length", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("number")
    ranked = pieces.withColumn("rank", F.row_number().over(own) - 1).join(before, ["length", "part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, lowest, uses, sequence, offset = places[np.searchsorted(keys, (length << 44) + rank, side="right") - 1].T
        nth = rank - lowest
        return pd.DataFrame({"sequence_id": sequence + nth // uses, "offset": offset + nth % uses * length})

    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in sequences of 4096 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_text(TOKENIZER))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

"""Drawing documents that resemble a target corpus, by importance weights of hashed word runs.

Both corpora are counted in hashed buckets of word runs. A document weighs more the more of
its runs lie in buckets that the target uses more often than the documents do; random noise of
the Gumbel distribution on top of the weights turns the highest scores into a random draw in
proportion to them. Texts are read in batches: a batch is joined with separators that no word
contains, one pass of a regular expression finds all its words, their positions tell which
document each belongs to, and runs that reach into the next document are masked out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.ordered import running_sum
from lakeward.llm.batches import byte_view, row_slices
from lakeward.session import read_table, shared_dir

#: Stands between two texts; words never contain it.
SEPARATOR = b"\0"
#: ASCII letters and digits, and everything beyond ASCII, in lower-cased UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Runs:
    """Which word runs are counted: up to ``longest`` words, in ``buckets`` hashed buckets."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words of each text, text of each run, bucket of each run)."""
        begins = np.cumsum([0, *(len(t) + len(SEPARATOR) for t in texts[:-1])])
        matches = list(_WORD.finditer(SEPARATOR.join(texts).lower()))  # bytes.lower() changes A-Z only
        words = [m[0] for m in matches]
        owner = np.searchsorted(begins, np.fromiter((m.start() for m in matches), np.int64, len(matches)), side="right") - 1
        hashes, owners, buckets = list(map(crc32, words)), [owner], []
        buckets.append(np.array(hashes, np.int64) % self.buckets)
        for n in range(1, self.longest):
            hashes = [crc32(b" " + word, h) for h, word in zip(hashes, words[n:])]
            whole = owner[:-n] == owner[n:]
            owners.append(owner[:-n][whole])
            buckets.append(np.array(hashes, np.int64)[whole] % self.buckets)
        return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(buckets)


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, list[bytes]]]:
    data, offsets = byte_view(batch.column(column))
    for first, last in row_slices(offsets):
        raw, at = data[offsets[first]:offsets[last]].tobytes(), (offsets[first:last + 1] - offsets[first]).tolist()
        yield first, last, [raw[a:b] for a, b in zip(at, at[1:])]


def bucket_counts(texts: DataFrame, runs: Runs) -> np.ndarray:
    """Word runs of all texts in each bucket; tasks send one row per bucket they met."""

    def count(batches):
        total = np.zeros(runs.buckets, np.int64)
        for batch in batches:
            for _, _, own in _slices(batch, 0):
                total += np.bincount(runs.of(own)[2], minlength=runs.buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(runs.buckets, np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target over documents, rounded down."""
    n, s_all, t_all = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weigher(runs: Runs, gains: np.ndarray) -> Callable:
    def weigh(batches):
        for batch in batches:
            for first, last, own in _slices(batch, 1):
                words, owner, bucket = runs.of(own)
                weight = np.bincount(owner, gains[bucket], len(own)).astype(np.int64)  # whole numbers, exact in doubles
                features = np.bincount(owner, minlength=len(own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *map(pa.array, (words, features, weight))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def rank_by_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                   seed: int = 2024, runs: Runs = Runs()) -> DataFrame:
    """Score all documents by likeness to ``target`` and rank the ``percent`` drawn ones.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``. Returns a row per
    document: doc_id, n_words, n_features, weight, score, rank. Rank counts from 1 at the highest
    score, ties by doc_id, and is null for documents not drawn; those with fewer than
    ``min_words`` words are never drawn. A null text has no words. Repeated rows each count, and
    rows without an id share one noise value. An empty target leaves a draw by the documents'
    own rarity.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, runs), bucket_counts(target, runs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weigher(runs, gains), f"doc_id {kind}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise).checkpoint()
    take = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    ordered = scored.select("*", (F.col("n_words") < min_words).alias("short"), (-F.col("score")).alias("down"), F.lit(1).alias("one"))
    ranked = running_sum(ordered, [], ["short", "down", "doc_id"], "one", "rank")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= take, F.col("rank")).alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The whole rows of the drawn documents; takes the options of ``rank_by_target``."""
    drawn = rank_by_target(docs, target, **options).where("rank is not null")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth drawn by it."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return rank_by_target(docs, target).select("doc_id", "n_features", "weight", "score", "rank", "n_words")

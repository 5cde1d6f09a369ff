"""Benchmark decontamination with a broadcast set of n-grams, in DataFrame functions only.

Benchmarks are small and fixed, training text is not: the benchmark's normalised n-grams are
hashed and broadcast, every token window of the documents is looked up while the documents
are scanned, and only the few windows found are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import ROW_KEY, row_key
from lakeward.session import read_table, shared_dir

WINDOW = 13
#: Benchmark windows that are still broadcast; a larger set is joined by shuffling.
MAX_BROADCAST_WINDOWS = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def benchmark_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda w: w != "")


def _hashed_windows(size: int) -> Column:
    """(at, size, hash) of every window of ``size`` words; empty for shorter texts."""
    starts = F.when(F.size("hashes") >= size, F.sequence(F.lit(1), F.size("hashes") - size + 1))
    found = F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.lit(size).alias("size"), F.xxhash64(F.slice("hashes", i, size)).alias("hash")))
    return F.coalesce(found, F.array().cast("array<struct<at:int,size:int,hash:bigint>>"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(size, hash, gram, items) of every window of ``window`` words in benchmark items.

    An item of fewer words, but not none, is one window.
    """
    words = benchmark.select(F.col("item_id").cast("string"), benchmark_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    return (
        words.select("item_id", "w", F.least(F.size("w"), F.lit(window)).alias("size"))
        .select("item_id", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("i"))
        .select("item_id", "size", F.slice("w", F.col("i"), F.col("size")).alias("gram"))
        .groupBy("size", "gram").agg(F.collect_set("item_id").alias("items"))
        .withColumn("hash", F.xxhash64(F.transform("gram", lambda w: F.xxhash64(w))))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Measure how much of each document stands in benchmark windows.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.
    Returns a row per document: doc_id, n_words, n_hit (words inside any occurrence of a
    window), item_ids (items with occurring windows, sorted), contaminated (n_hit is at least
    a twentieth of the words) and ``__row_key``. Null texts have no words; repeated rows get
    equal results; without benchmark words nothing is contaminated.
    """
    shared_dir(docs.sparkSession)
    grams = item_windows(benchmark, window).checkpoint()
    parts = -(-grams.count() // MAX_BROADCAST_WINDOWS)
    sizes = sorted(r[0] for r in grams.select("size").distinct().collect())

    own = docs.select("doc_id", row_key("doc_id", "text").alias(ROW_KEY), benchmark_words(F.col("text")).alias("words"))
    counts = own.select("doc_id", ROW_KEY, F.size("words").cast("long").alias("n_words"))
    hashed = own.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    hits = None
    for part in range(parts):
        known = grams.where(F.pmod("hash", F.lit(parts)) == part)
        found = (
            hashed.select(ROW_KEY, "words", F.explode(F.concat(*map(_hashed_windows, sizes))).alias("x"))
            .select(ROW_KEY, "words", "x.*").join(F.broadcast(known), ["size", "hash"])
            .where(F.slice("words", F.col("at"), F.col("size")) == F.col("gram"))
            .select(ROW_KEY, "at", "size", "items")
        )
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = counts.where("false").select(
            ROW_KEY, F.lit(0).alias("at"), F.lit(0).alias("size"), F.array(F.lit("")).alias("items"))
    per_doc = hits.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_set(F.struct("at", "size"))).alias("at"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))

    end = lambda x: x["at"] + x["size"]
    covered = F.aggregate(
        "at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), end(x) - F.greatest(x["at"], a["reach"]))).alias("n"),
            F.greatest(a["reach"], end(x)).alias("reach")),
        lambda a: a["n"])
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counts.join(per_doc.select(ROW_KEY, "item_ids", covered.alias("n_hit")), ROW_KEY, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), ROW_KEY)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that ``find_contamination`` doesn't call contaminated, as they came."""
    bad = find_contamination(docs, benchmark, window).where("contaminated").select(ROW_KEY).distinct()
    return docs.withColumn(ROW_KEY, row_key("doc_id", "text")).join(bad, ROW_KEY, "left_anti").drop(ROW_KEY)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")

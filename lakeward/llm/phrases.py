"""Phrases whose words belong together, from one count of the longest word windows.

At every word the window of the longest phrase starts; it is shorter where the piece of text
ends. Only these windows are counted. Their counts add up to those of all phrases, because every
phrase is the beginning of exactly one window wherever it occurs.

Most windows are rare, and a rare phrase cannot be part of a frequent one. Two earlier passes
therefore count hashed buckets, first of word pairs, then of the longer windows made of frequent
pairs. A window ends before the first word with which its bucket is too rare, so nothing frequent
is lost, and few different windows remain.

Most of what tasks exchange are counts of one, so many of them share a row: the counts of a range
of buckets, and windows whose hashes fall into the same part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.batches import byte_view, row_slices
from lakeward.llm.rolling import RollingHash, mixed
from lakeward.session import read_table, shared_dir

#: Buckets of each pass. They stay sharp up to about ``min_count`` times as many words; beyond,
#: more windows pass, with the same results.
BUCKETS = 1 << 25
#: Buckets whose counts travel together.
RANGE = 1 << 15
#: Parts into which windows are dealt by hash. A task adds up one part at a time.
PARTS = 1 << 7
#: Windows that a task gathers before it hands them on, or adds them up.
GATHERED = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_INSIDE = ~_BREAK & ~np.isin(np.arange(256), [0x20, 0x09])


def _ahead(values: np.ndarray, k: int) -> np.ndarray:
    """The value ``k`` places further on, or zero beyond the end."""
    out = np.zeros_like(values)
    out[:max(len(values) - k, 0)] = values[k:]
    return out


class Words:
    """The words of some texts: their codes, and whether the next word follows in the same piece."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, langs: pa.Array):
        data = _LOWER[data]
        inside = _INSIDE[data]
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True  # a word never runs on into the next text
        edge = np.diff(inside, prepend=False) | first[:-1]
        self.starts = np.flatnonzero(inside & edge)
        after = np.append(~inside[1:] | first[1:-1], True) if len(data) else inside
        self.stops = np.flatnonzero(inside & after) + 1
        self.text = np.searchsorted(bounds, self.starts, side="right") - 1
        piece = np.cumsum(_BREAK[data])[self.starts]
        self.joined = np.zeros(len(self.starts), bool)
        self.joined[:-1] = (self.text[1:] == self.text[:-1]) & (piece[1:] == piece[:-1])
        self.data, self.inside = data, inside
        self.lang_names = langs.dictionary_encode()
        self.lang = self.lang_names.indices.to_numpy(zero_copy_only=False).astype(np.int64)[self.text]

    def buckets(self, longest: int) -> list[np.ndarray]:
        """For each number of words up to ``longest``, the bucket of that many from every word on."""
        salt = np.array([crc32(x.encode()) for x in self.lang_names.dictionary.to_pylist()], np.uint64)
        word = mixed(RollingHash(self.data).of(self.starts, self.stops) + salt[self.lang])
        runs = [word]
        for k in range(1, longest):
            runs.append(mixed(runs[-1] * np.uint64(0x9E3779B97F4A7C15) + _ahead(word, k)))
        return [(x % np.uint64(BUCKETS)).astype(np.int64) for x in runs]

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """A code for every word, and the words that the codes stand for."""
        ends = np.concatenate(([0], np.cumsum(self.stops - self.starts)))
        words = pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(self.data[self.inside]))
        coded = words.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _read(batches) -> Iterator[Words]:
    for batch in batches:
        data, offsets = byte_view(batch.column(1))
        for a, b in row_slices(offsets):
            yield Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], batch.column(0).slice(a, b - a))


def _packed(counts: np.ndarray) -> bytes:
    """A range's counts in few bytes: a bit for every bucket, then the counts that aren't zero."""
    return compress(np.packbits(counts > 0).tobytes() + counts[counts > 0].tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    data = np.frombuffer(decompress(packed), np.uint8)
    counts = np.zeros(RANGE, np.uint16)
    counts[np.unpackbits(data[:RANGE // 8]).view(bool)] = data[RANGE // 8:].view(np.uint16)
    return counts


def _frequent_buckets(texts: DataFrame, min_count: int, counted: Callable) -> np.ndarray:
    """Bits of the buckets that sum up to ``min_count``, four megabytes in all.

    ``counted`` gives (buckets, of which some are sure to be frequent) for some words.
    """
    most = min(min_count, 60_000)

    def count(batches):
        total = np.zeros(BUCKETS, np.uint16)
        for words in _read(batches):
            buckets, sure = counted(words)
            met, n = np.unique(buckets, return_counts=True)
            total[met] = np.minimum(total[met] + n, most)
            total[sure] = most
        for number, counts in enumerate(total.reshape(-1, RANGE)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([_packed(counts)])], ["range", "counts"])

    def frequent(ranges: pa.Table) -> pa.Table:
        total = np.zeros(RANGE, np.int64)
        for packed in ranges["counts"]:
            total += _unpacked(packed.as_py())
        bits = np.packbits(total >= most, bitorder="little").tobytes()
        return pa.table({"range": ranges["range"][:1], "bits": pa.array([bits])})

    counts = texts.mapInArrow(count, "range int, counts binary")
    bits = np.zeros((BUCKETS // RANGE, RANGE // 8), np.uint8)
    for number, found in counts.groupBy("range").applyInArrow(frequent, "range int, bits binary").collect():
        bits[number] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def _is_set(bits: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return (bits[bucket >> 3] >> (bucket & 7).astype(np.uint8)) & 1 > 0


def _filters(texts: DataFrame, longest: int, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of frequent pairs; bits of frequent longer windows and of the words in frequent pairs."""
    pairs = _frequent_buckets(texts, min_count, lambda words: (words.buckets(2)[1][words.joined], []))
    known = texts.sparkSession.sparkContext.broadcast(pairs)

    def longer(words):
        buckets = words.buckets(longest)
        linked = words.joined & _is_set(known.value, buckets[1])
        goes_on, found = linked, []
        for k in range(2, longest):
            goes_on = goes_on & _ahead(linked, k - 1)
            found.append(buckets[k][goes_on])
        sure = np.concatenate((buckets[0][linked], buckets[0][1:][linked[:-1]]))
        return np.concatenate([sure[:0], *found]), sure

    return pairs, _frequent_buckets(texts, min_count, longer)


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(first row, number) of every different row of equally long integer columns."""
    key = columns[0]
    for column in columns[1:]:
        key = np.unique(key, return_inverse=True)[1] * (int(column.max(initial=0)) + 1) + column
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return first, n


def _as_texts(lists: pa.ListArray) -> pa.Array:
    """Every list of strings as one compressed text, a line each."""
    return pa.array([compress(x.as_py()) for x in pc.binary_join(lists, b"\n")], pa.binary())


def _lines(packed: pa.Scalar) -> pa.Array:
    return pc.split_pattern(pa.scalar(decompress(packed.as_py()).decode()), "\n").values


def _by_part(windows: pa.Table) -> Iterator[pa.RecordBatch]:
    """(part, lang, windows, n): all windows of a part and language as one compressed text, and their counts as another."""
    merged = windows.group_by(["part", "lang", "words"]).aggregate([("n", "sum")]).sort_by([("part", "ascending"), ("lang", "ascending"), ("words", "ascending")])
    part, lang, words, n = (merged[c].combine_chunks() for c in ("part", "lang", "words", "n_sum"))
    new = pc.or_(pc.not_equal(part[1:], part[:-1]), pc.not_equal(lang[1:], lang[:-1])).to_numpy(zero_copy_only=False)
    first = np.concatenate(([0], np.flatnonzero(new) + 1))
    ends = pa.array(np.append(first, len(part)), pa.int32())
    texts = [_as_texts(pa.ListArray.from_arrays(ends, c.cast(pa.binary()))) for c in (words, n.cast(pa.string()))]
    rows = pa.RecordBatch.from_arrays([part.take(pa.array(first)), lang.take(pa.array(first)), *texts], ["part", "lang", "windows", "n"])
    for a in range(0, len(rows), 64):
        yield rows.slice(a, 64)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, words, n) of the different windows in one part's rows of :func:`_by_part`."""
    def added(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(["lang", "words"]).aggregate([("n", "sum")])
        return sums.select(["lang", "words", "n_sum"]).rename_columns(["lang", "words", "n"])

    tables, size, known = [], 0, 0
    for batch in batches:
        for lang, packed, n in zip(batch["lang"], batch["windows"], batch["n"]):
            words = _lines(packed)
            tables.append(pa.table({"lang": pa.repeat(lang, len(words)), "words": words, "n": _lines(n).cast(pa.int64())}))
            size += len(words)
            if size >= max(GATHERED, 2 * known):
                tables = [added(tables)]
                size = known = len(tables[0])
    yield from added(tables).to_batches(1 << 16)


def count_windows(texts: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(lang, words, n): the window at every word, joined by spaces; empty for words in no frequent pair."""
    bits = texts.sparkSession.sparkContext.broadcast(_filters(texts, longest, min_count))

    def windows(batches):
        pairs, others = bits.value
        gathered, size = [], 0
        for words in _read(batches):
            if not len(words.starts):
                continue
            buckets = words.buckets(longest)
            codes, spelled = words.coded()
            goes_on = _is_set(others, buckets[0])
            columns = [np.where(goes_on, codes + 1, 0)]  # 0: no word
            part = np.where(goes_on, buckets[0], 0)
            for k in range(1, longest):
                goes_on = goes_on & _ahead(words.joined, k - 1) & _is_set(pairs if k == 1 else others, buckets[k])
                columns.append(np.where(goes_on, _ahead(codes, k) + 1, 0))
                part = np.where(goes_on, buckets[k], part)
            first, n = _distinct([words.lang, *columns])
            spelled = pa.concat_arrays([pa.array([""], pa.large_string()), spelled])
            joined = pc.binary_join_element_wise(*[spelled.take(pa.array(c[first])) for c in columns], pa.scalar(" ", pa.large_string()))
            gathered.append(pa.table({
                "part": pa.array((part[first] % PARTS).astype(np.int32)), "lang": words.lang_names.dictionary.take(pa.array(words.lang[first])),
                "words": pc.utf8_rtrim(joined, " ").cast(pa.string()), "n": n}))
            size += len(first)
            if size >= GATHERED:
                yield from _by_part(pa.concat_tables(gathered))
                gathered, size = [], 0
        if gathered:
            yield from _by_part(pa.concat_tables(gathered))

    parts = texts.mapInArrow(windows, "part int, lang string, windows binary, n binary")
    return parts.groupBy("part").applyInArrow(_added_up, "lang string, words string, n long")


def frequent_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30) -> DataFrame:
    """(lang, phrase, f) of all phrases of 1 to ``longest`` words with ``min_count`` occurrences.

    An empty ``phrase`` has the number of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    beginnings = F.expr("""transform(sequence(0, if(words = '', 0, size(split(words, ' ')))), k -> substring_index(words, ' ', k))""")
    phrases = count_windows(texts, longest, min_count).select("lang", F.explode(beginnings).alias("phrase"), "n")
    return phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where((F.col("phrase") == "") | (F.col("f") >= min_count))


def mine_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, inside_percent: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than apart.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty). A phrase of 2 to ``longest`` words
    and a occurrences is cut in two where that gives the lowest score 2000000 * a / (l + r),
    rounded down, l and r being the occurrences of its parts. Phrases that lie inside a longer
    one in ``inside_percent`` of their occurrences are left out. Returns lang, rank, phrase, a, l, r, n
    (words of the language) and score. Repeated rows count each time; an empty table gives
    no rows.
    """
    shared_dir(docs.sparkSession)
    found = frequent_phrases(docs, longest, min_count).checkpoint()
    totals = found.where("phrase = ''").select("lang", F.col("f").alias("n"))
    known = found.where("phrase <> ''")
    candidates = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    parts = F.expr("""flatten(transform(sequence(2, size(words) - 1), m ->
        transform(sequence(1, size(words) - m + 1), s -> array_join(slice(words, s, m), ' '))))""")
    inner = candidates.where(F.size("words") > 2).select("lang", F.explode(parts).alias("phrase"), F.col("f").alias("longer"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < inside_percent * F.col("f"), F.lit(True)))

    cut = kept.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
                     F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("tail"))
    cut = cut.join(known.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cut = cut.join(known.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    whole = lambda c: f"cast({c} as decimal(19, 0))"  # products may pass 64 bits
    cut = cut.withColumn("score", F.expr(f"cast(2000000 as decimal(7, 0)) * {whole('a')} div {whole('l + r')}"))
    lowest = cut.groupBy("lang", F.concat_ws(" ", "head", "tail").alias("phrase")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("a").alias("a"))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of 2 to 4 words in each language of the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))

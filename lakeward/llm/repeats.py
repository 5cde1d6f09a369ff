"""Removal of long repeated byte strings, by suffix buckets refined with later pointers.

Sorting every suffix of a corpus would move each byte many times over. Instead every
``length``-byte string is filed under its anchor: its q-gram with the lowest hash. Equal
strings have equal anchors, so a string whose anchor q-gram occurs once in the corpus is
unique, and one anchor serves about a hundred neighbouring strings. Only the text around
anchors that repeat is gathered, by q-gram, and there the suffixes are bucketed: buckets of
their first eight bytes are refined by the bucket numbers found at later offsets, each round
reusing the last one's numbers, until the bucket of a suffix stands for ``length`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward import fs
from lakeward.llm.batches import ROW_KEY, byte_view, ranges, row_key, row_slices
from lakeward.llm.rolling import RollingHash, mixed
from lakeward.session import read_table, shared_dir, work_dir

LENGTH = 200
QGRAM = 24
#: Bytes of context that one task refines at a time; so few stay in a processor's cache.
REFINE_BYTES = 1 << 18
#: Buckets with more distinct contexts are counted string by string, spread over all tasks.
HOT_CONTEXTS = 20_000


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: (document, first start, last start, q-gram, context).

    Starts count from the document's first byte. ``q-gram`` and ``context`` are hashes; equal
    contexts hold equal strings.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    rolling, n = RollingHash(data), len(data)
    place = np.arange(n - QGRAM + 1)
    grams = rolling.of(slice(0, n - QGRAM + 1), slice(QGRAM, n + 1))
    low = np.uint64((1 << max(n.bit_length(), 1)) - 1)
    best = (_window_minimum((grams & ~low) | place.astype(np.uint64), length - QGRAM + 1) & low).astype(np.int64)
    starts = ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = best[starts]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 0) | (np.diff(starts) != 1))))
    a, b = starts[first], starts[np.concatenate((first[1:], [len(starts)])) - 1]
    at = at[first]
    shape = ((at - a).astype(np.uint64) << np.uint64(32)) | (b - a).astype(np.uint64)
    context = mixed(rolling.of(a, b + length) + mixed(shape))
    doc = np.searchsorted(bounds, a, side="right") - 1
    return doc, a - bounds[doc], b - bounds[doc], grams[at].view(np.int64), context.view(np.int64)


def _text_segments(offsets: np.ndarray, length: int, limit: int = 1 << 19) -> Iterator[tuple[int, int, int, int]]:
    """(first row, last row, from byte, to byte) slices; a long row comes in overlapping parts."""
    for first, last in row_slices(offsets, limit):
        start, stop = int(offsets[first]), int(offsets[last])
        while True:
            end = min(stop, start + 2 * limit)
            yield first, last, start, end
            if end == stop:
                break
            start = end - length + 1


def refine(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket number of every suffix by its first ``length`` bytes; past the end reads as zeros.

    Starts from buckets of eight bytes. A bucket number for ``d`` bytes, together with the
    number found ``d`` bytes later, gives the number for ``2 d`` bytes. A suffix that is alone
    in its bucket keeps that number, so each round sorts only those that are not.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + n]
    bucket = np.zeros(n + 1, np.int64)
    bucket[n] = -1  # what lies past the end
    depth, shared = 0, np.arange(n)
    while True:
        order = np.argsort(key)
        shared, key = shared[order], key[order]
        first, sizes = _groups(key)
        # A bucket is numbered by its first place, so its parts get numbers that no other bucket has.
        begin, members = _groups(bucket[shared])
        bucket[shared] += np.repeat(first, sizes) - np.repeat(begin, members)
        depth = min(length, 2 * depth) if depth else 8
        if depth == length:
            return bucket[:n]
        shared = shared[np.repeat(sizes > 1, sizes)]
        step = min(depth, length - depth)
        later = bucket[np.minimum(shared + step, n)] + 1
        key = (bucket[shared].astype(np.uint64) << np.uint64(32)) | later.astype(np.uint64)


def _groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of each run of equal values."""
    first = np.flatnonzero(np.concatenate((np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1])))
    return first, np.diff(np.append(first, len(ordered)))


def byte_view_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets


def _runs_of(flags: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true flags within one group."""
    same = groups[1:] == groups[:-1]
    opens = flags & np.concatenate(([True], ~flags[:-1] | ~same))
    closes = flags & np.concatenate((~flags[1:] | ~same, [True]))
    return np.flatnonzero(opens), np.flatnonzero(closes)


def _refined_spans(length: int):
    """Spans of repeated strings among contexts that arrive sorted by q-gram."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        # Equal contexts are refined once; all their strings repeat.
        coded = table.column("context").combine_chunks().dictionary_encode()
        code = coded.indices.to_numpy()
        data, offsets = byte_view_binary(coded.dictionary)
        runs = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(runs)), runs)
        inner = ranges(np.zeros_like(runs), runs)
        bucket = refine(data[offsets[0]:offsets[-1]], length)[offsets[owner] - offsets[0] + inner]
        first, last = _runs_of((np.bincount(bucket)[bucket] > 1) | (np.bincount(code)[owner] > 1), owner)
        # The spans of a context hold for every row that has it.
        per_code = np.bincount(owner[first], minlength=len(runs))
        row = np.repeat(np.arange(len(code)), per_code[code])
        span = ranges((np.cumsum(per_code) - per_code)[code], per_code[code])
        start = table.column("start").to_numpy()[row]
        return pa.RecordBatch.from_arrays([
            pa.array(table.column("text_key").to_numpy()[row]), pa.array((start + inner[first][span]).astype(np.int32)),
            pa.array((start + inner[last][span] + length).astype(np.int32))], ["text_key", "start", "stop"])

    def run(batches):
        held, size = [], 0
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            held.append(batch)
            size += batch.column("context").nbytes
            if size < REFINE_BYTES:
                continue
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))  # the last q-gram may go on
            if cut:
                yield spans(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.column("context").nbytes for b in held)
        if held:
            yield spans(pa.Table.from_batches(held))

    return run


def _single_strings(length: int):
    """(string hash, text_key, start) of every string of some contexts."""
    def run(batches):
        for batch in batches:
            data, offsets = byte_view_binary(batch.column("context"))
            for first, last in row_slices(offsets):
                part = data[offsets[first]:offsets[last]]
                runs = batch.column("run").to_numpy()[first:last].astype(np.int64)
                at = ranges(offsets[first:last] - offsets[first], runs)
                hashes = RollingHash(part).of(at, at + length)
                begin = np.repeat(batch.column("start").to_numpy()[first:last], runs) + ranges(np.zeros_like(runs), runs)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.view(np.int64)), pa.array(np.repeat(batch.column("text_key").to_numpy()[first:last], runs)),
                    pa.array(begin.astype(np.int32))], ["string", "text_key", "start"])

    return run


def _contexts(length: int):
    """The text around each marked run of strings: ``marks`` holds gram, start, more and hot."""
    def run(batches):
        for batch in batches:
            data, offsets = byte_view(batch.column("text"))
            marks = batch.column("marks")
            n = np.diff(marks.offsets.to_numpy())
            start, more, gram, hot = (marks.flatten().field(k) for k in ("start", "more", "gram", "hot"))
            begin = start.to_numpy().astype(np.int64) + np.repeat(offsets[:-1], n)
            size = more.to_numpy().astype(np.int64) + length
            keys = np.repeat(batch.column("text_key").to_numpy(), n)
            for a in range(0, len(keys), 8192):
                b = min(a + 8192, len(keys))
                text = data[ranges(begin[a:b], size[a:b])]
                cuts = np.concatenate(([0], np.cumsum(size[a:b]))).astype(np.int32)
                context = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(cuts), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([
                    gram[a:b], hot[a:b], pa.array(keys[a:b]), start[a:b],
                    pa.array((size[a:b] - length + 1).astype(np.int32)), context],
                    ["gram", "hot", "text_key", "start", "run", "context"])

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH, hot_contexts: int = HOT_CONTEXTS) -> DataFrame:
    """Byte ranges of each text covered by strings of ``length`` bytes that also start elsewhere.

    Reads ``doc_id`` and ``text``. Returns (text_key, spans) for each different text that has
    such ranges: text_key is ``xxhash64(text)``, spans an array of start * 2**32 + stop in no
    order, where ranges may overlap. Texts with copies are one range.
    """
    shared_dir(docs.sparkSession)
    texts = docs.where(F.octet_length("text") >= length).select(
        F.xxhash64("text").alias("text_key"), row_key("doc_id", "text").alias(ROW_KEY), "text")
    copies = texts.groupBy("text_key").agg(F.min(ROW_KEY).alias("keeper"), F.count(F.lit(1)).alias("copies")).checkpoint()

    def find(batches):
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            keys = batch.column(0).to_numpy()
            for first, last, start, stop in _text_segments(offsets, length):
                bounds = np.clip(offsets[first:last + 1], start, stop) - start
                doc, a, b, gram, context = anchors(data[start:stop], bounds, length)
                shift = np.maximum(start - offsets[first:last], 0)[doc]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[first:last][doc]), pa.array((a + shift).astype(np.int32)),
                    pa.array((b - a).astype(np.int16)), pa.array(gram), pa.array(context)],
                    ["text_key", "start", "more", "gram", "context"])

    spark, anchored = docs.sparkSession, work_dir(docs.sparkSession, "anchors")
    texts.select("text_key", "text").mapInArrow(
        find, "text_key long, start int, more short, gram long, context long").write.parquet(anchored)
    found = spark.read.parquet(anchored)
    again = (
        found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("n > 1").select("gram", (F.col("low") != F.col("high")).alias("mixed"), (F.col("n") > hot_contexts).alias("hot"))
        .checkpoint()  # the join below can then split a q-gram that very many texts have
    )
    marked = (
        found.drop("context").join(again, "gram").distinct()
        .groupBy("text_key").agg(
            F.collect_list(F.when(~F.col("mixed"), F.struct("start", "more"))).alias("same"),
            F.collect_list(F.when(F.col("mixed"), F.struct("start", "more", "gram", "hot"))).alias("marks"))
        .checkpoint()
    )
    fs.delete(spark, anchored)
    span = lambda start, stop: (F.shiftleft(start.cast("long"), 32) + stop).alias("span")
    equal = marked.select("text_key", F.explode("same").alias("m")).select(
        "text_key", span(F.col("m.start"), F.col("m.start") + F.col("m.more") + length))

    # Strings around an anchor with differing contexts are compared; one copy of a text will do.
    keepers = marked.where(F.size("marks") > 0).join(copies, "text_key").select(F.col("keeper").alias(ROW_KEY), "marks")
    folder = work_dir(spark, "contexts")
    (
        texts.join(keepers, ROW_KEY).select("text_key", "text", "marks")
        .mapInArrow(_contexts(length), "gram long, hot boolean, text_key long, start int, run int, context binary")
        .write.parquet(folder)
    )
    contexts = spark.read.parquet(folder)
    refined = (
        contexts.where("not hot").repartition("gram").sortWithinPartitions("gram")
        .mapInArrow(_refined_spans(length), "text_key long, start int, stop int")
    )
    single = contexts.where("hot").mapInArrow(_single_strings(length), "string long, text_key long, start int")
    often = single.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    counted = single.join(often, "string").select("text_key", "start", (F.col("start") + length).alias("stop"))
    whole = copies.where("copies > 1").select("text_key", F.lit((1 << 31) - 1).cast("long").alias("span"))
    parts = equal.union(refined.union(counted).select("text_key", span(F.col("start"), F.col("stop")))).union(whole)
    spans = parts.groupBy("text_key").agg(F.collect_set("span").alias("spans")).checkpoint()
    fs.delete(spark, folder)
    return spans


def _merged(spans: np.ndarray, size: int) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for code in np.sort(spans).tolist():
        start, stop = code >> 32, min(code & 0xFFFFFFFF, size)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


_COUNTS = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}


def remove_repeats(docs: DataFrame, length: int = LENGTH, hot_contexts: int = HOT_CONTEXTS, counts: bool = True) -> DataFrame:
    """Cut every byte out that a ``length``-byte string covers which also starts elsewhere.

    "Elsewhere" is any other place in any text, the same one included; strings never cross
    texts, may overlap, and are judged on the texts as they came. Returns all columns of
    ``docs`` with ``text`` cut (a character cut in two goes altogether), and ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the remaining
    bytes), which replace columns of the same names unless ``counts`` is off. A null text counts
    as empty and stays null; copies lose everything from ``length`` bytes on.
    """
    spans = repeated_spans(docs, length, hot_contexts)
    joined = docs.withColumn("__text_key", F.xxhash64("text")).join(
        spans.toDF("__text_key", "__spans"), "__text_key", "left").drop("__text_key")
    added = _COUNTS if counts else {}
    names = [c for c in docs.columns if c.lower() not in added]

    def cut(batches):
        for batch in batches:
            texts, found = batch.column("text"), batch.column("__spans")
            kept, measured = [], []
            for text, codes in zip(texts, found):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                runs = _merged(codes.values.to_numpy(), len(raw)) if codes.is_valid else []
                edges = [0, *(e for run in runs for e in run), len(raw)]
                rest = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])) if runs else raw
                kept.append(rest.decode("utf-8", "ignore") if text.is_valid else None)
                measured.append((len(raw), len(raw) - len(rest), len(runs), hashlib.sha256(rest).hexdigest()))
            columns = [pa.array(kept, pa.string()) if c == "text" else batch.column(c) for c in names]
            columns += [pa.array([row[i] for row in measured], kind) for i, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    schema = joined.select(*names).schema
    for name, kind in added.items():
        schema = schema.add(name, "string" if kind == pa.string() else "long")
    return joined.select(*names, "__spans").mapInArrow(cut, schema)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut from their texts, and no other change."""
    return remove_repeats(docs, length, counts=False)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")

"""SimHash near-duplicates, found exactly with vantage-point trees over Hamming distance.

Every text gets a 64-bit fingerprint. Distinct fingerprints are dealt to shards by a
vantage-point tree: at each node they go to the inner or outer side by their distance to a
vantage fingerprint. Two fingerprints within ``max_bits`` of each other differ by at most
``max_bits`` in that distance (triangle inequality), so an outer fingerprint has to visit
the inner side only if it lies that close to the boundary. Every close pair thus meets in
at least one shard, and each shard repeats the same search in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import ROW_KEY, byte_view, row_key, row_slices
from lakeward.llm.components import connected_components
from lakeward.session import read_table, shared_dir

SEED = 42
#: Fingerprints that one shard holds, about; shards grow in number with the input.
SHARD_SIZE = 20_000
#: Levels of the tree that deals fingerprints to shards, at most; larger shards are split in their tasks.
MAX_DEPTH = 16
#: Sampled fingerprints per shard that choose the tree's boundaries; they affect balance only.
SAMPLE_PER_SHARD = 64
#: Below this many fingerprints a branch is compared directly.
LEAF = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text, over lower-cased word shingles with repeats.

    Words are runs of bytes that are not ASCII white space. A text of fewer words than a
    shingle is one shingle; a text without words gets zero.
    """
    out = np.zeros(len(offsets) - 1, np.uint64)
    for first, last in row_slices(offsets):
        base = offsets[first]
        text = _LOWER[data[base:offsets[last]]]
        bounds = offsets[first:last + 1] - base
        if not len(text):
            continue
        gap = _SPACE[text]
        begins = np.zeros(len(text) + 1, bool)
        begins[bounds] = True
        after_word = np.concatenate(([False], ~gap[:-1])) & ~begins[:-1]
        keep = ~gap | after_word  # one space after each word
        text[gap] = 32
        bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
        text, gap, begins = text[keep], gap[keep], np.zeros(int(bounds[-1]) + 1, bool)
        begins[bounds] = True
        if not len(text):
            continue
        word = ~gap
        starts = np.flatnonzero(word & (np.concatenate(([True], gap[:-1])) | begins[:-1]))
        ends = np.flatnonzero(word & (np.concatenate((gap[1:], [True])) | begins[1:])) + 1
        of_doc = np.searchsorted(starts, bounds)
        n_words = np.diff(of_doc)
        n_shingles = np.where(n_words >= shingle_words, n_words - shingle_words + 1, np.minimum(n_words, 1))
        has = np.flatnonzero(n_shingles)
        if not len(has):
            continue
        opens = np.concatenate(([0], np.cumsum(n_shingles[has])[:-1]))
        i = np.arange(int(n_shingles.sum())) - np.repeat(opens - of_doc[:-1][has], n_shingles[has])
        j = np.minimum(i + shingle_words, np.repeat(of_doc[1:][has], n_shingles[has])) - 1
        raw, digest = text.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(raw[a:b], SEED) for a, b in zip(starts[i].tolist(), ends[j].tolist())), np.uint64, len(i))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, opens, axis=0, dtype=np.int32)
        major = np.packbits(2 * ones > n_shingles[has, None], axis=1, bitorder="little")
        out[first + has] = major.view("<u8")[:, 0]
    return out


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _boundary(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int]:
    """A vantage point, of a few tried, whose median distance cuts ``points`` most evenly."""
    best = (2.0, points[0], 0)
    for vantage in rng.choice(points, min(4, len(points)), replace=False):
        distance = _distance(points, vantage)
        radius = int(np.median(distance))
        for r in (radius - 1, radius):
            best = min(best, (abs(float((distance <= r).mean()) - 0.5), vantage, r), key=lambda x: x[0])
    return best[1], best[2]


class RoutingTree:
    """The upper levels of the tree, which deal fingerprints to shards."""

    def __init__(self, sample: np.ndarray, depth: int, max_bits: int):
        self.depth, self.max_bits, self.nodes = depth, max_bits, {}
        self._grow(1, sample, np.random.default_rng(SEED))

    def _grow(self, node: int, sample: np.ndarray, rng: np.random.Generator) -> None:
        if node >> self.depth or len(sample) < 2:
            return
        vantage, radius = self.nodes[node] = _boundary(sample, rng)
        inner = _distance(sample, vantage) <= radius
        self._grow(2 * node, sample[inner], rng)
        self._grow(2 * node + 1, sample[~inner], rng)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard that some of ``points`` visit, with those points."""
        stack = [(1, points)]
        while stack:
            node, own = stack.pop()
            if not len(own):
                continue
            if node not in self.nodes:
                yield node, own
                continue
            vantage, radius = self.nodes[node]
            distance = _distance(own, vantage)
            stack.append((2 * node, own[distance <= radius + self.max_bits]))
            stack.append((2 * node + 1, own[distance > radius]))


def _join_block(a: np.ndarray, b: np.ndarray, points: np.ndarray, label: np.ndarray, max_bits: int) -> None:
    """Give linked points of two index blocks the same label, by merging label classes."""
    i, j = np.nonzero(np.bitwise_count(points[a][:, None] ^ points[b][None, :]) <= max_bits)
    x, y = label[a[i]], label[b[j]]
    while len(differ := np.flatnonzero(x != y)):
        low, high = np.minimum(x[differ], y[differ]), np.maximum(x[differ], y[differ])
        parent = np.arange(len(label))
        np.minimum.at(parent, high, low)
        while not np.array_equal(up := parent[parent], parent):
            parent = up
        label[:] = parent[label]
        x, y = parent[x[differ]], parent[y[differ]]


def linked_within(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct ``points`` the index of one point of its linked group."""
    label, rng = np.arange(len(points)), np.random.default_rng(SEED)
    stack = [np.arange(len(points))]
    while stack:
        own = stack.pop()
        if len(own) > LEAF:
            vantage, radius = _boundary(points[own], rng)
            distance = _distance(points[own], vantage)
            inner, outer = own[distance <= radius + max_bits], own[distance > radius]
            if max(len(inner), len(outer)) < 0.9 * len(own):
                stack += [inner, outer]
                continue
        blocks = np.array_split(own, -(-len(own) // LEAF)) if len(own) else []
        for k, a in enumerate(blocks):
            for b in blocks[k:]:
                _join_block(a, b, points, label, max_bits)
    return label


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints. Each shard returns a link from every member to
    one member of its group, never all pairs.
    """
    n = prints.count()
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(n, 1) / SHARD_SIZE)))))
    wanted = SAMPLE_PER_SHARD << depth
    share = min(1.0, wanted / max(n, 1))
    sample = prints.where(F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    points = np.array([r[0] for r in sample.collect()] if depth else [], np.int64).view(np.uint64)
    tree = RoutingTree(points, depth, max_bits)

    def deal(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, part in tree.route(own):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), shard, np.int64)), pa.array(part.view(np.int64))], ["shard", "fingerprint"])

    def search(table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy().view(np.uint64)
        root = own[linked_within(own, max_bits)]
        linked = root != own
        return pa.table({"a": own[linked].view(np.int64), "b": root[linked].view(np.int64)})

    return (
        prints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
        .groupBy("shard").applyInArrow(search, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` bits.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns a row per input row:
    doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id of its group;
    null if the group has none) and ``__row_key``, a key of the row's id and text. A null or
    blank text has fingerprint zero and is linked like any other. Repeated rows share a
    group; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def prints_of(batches):
        for batch in batches:
            prints = fingerprints(*byte_view(batch.column(1)), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(prints.view(np.int64))], ["doc_id", ROW_KEY, "fingerprint"])

    rows = (
        docs.select("doc_id", "text", row_key("doc_id", "text").alias(ROW_KEY))
        .mapInArrow(prints_of, f"doc_id {kind}, {ROW_KEY} long, fingerprint long").checkpoint()
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_bits))
    groups = (
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = groups.join(smallest, "root").select("fingerprint", "component_id", "root")
    return rows.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        F.col("root").alias("group_key"), ROW_KEY)


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents left when one row of each near-duplicate group stays: its smallest id.

    All columns of ``docs`` are returned as they came. Rows without an id stay only if
    their group has no row with one.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY))
    keep = groups.groupBy("group_key").agg(best.alias("best")).select(f"best.{ROW_KEY}")
    return (
        docs.withColumn(ROW_KEY, row_key("doc_id", "text")).join(keep, ROW_KEY, "left_semi")
        .dropDuplicates([ROW_KEY]).drop(ROW_KEY)
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")

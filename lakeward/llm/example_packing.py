"""Packing training examples into sequences under several limits at once.

An example is a vector of three needs: tokens, one segment, and tokens that bear loss (those of
the answer, not of the prompt). A sequence has limited room for each. The next example of a
sequence is the one with the largest dot product of its needs and the room left, both as shares
of the limits, among those that fit whole. Where none fits, one is cut to close the gap and goes
on in the next sequence.

Every task packs its own examples. What it cannot fill a sequence with is packed again
together with the rest of a thousand tasks, so padding doesn't grow with the number of tasks. The
last sequence of all is cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import byte_view, row_slices
from lakeward.llm.tokens import piece_encoder, tokenizer_text
from lakeward.session import read_table, work_dir

TOKENIZER, END_ID = "word_bpe_49k.json", 2
#: Tasks whose rests are packed together, at most one sequence each.
TASKS_PER_REST = 1000

_FIELDS = ["doc_id", "start", "length", "doc_tokens", "silent", "ids", "sequence_id", "offset"]


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


def fill_sequences(length: np.ndarray, silent: np.ndarray, limits: Limits) -> tuple[np.ndarray, bool]:
    """Rows (sequence, example, start, length) that use up all examples of at least one token.

    The first ``silent`` tokens of an example bear no loss. Also tells whether the last
    sequence has room for more.
    """
    kinds, kind, left = np.unique(np.stack((length, silent), 1), axis=0, return_inverse=True, return_counts=True)
    waiting = np.split(np.argsort(kind.reshape(-1), kind="stable"), np.cumsum(left)[:-1])
    needs = np.stack((kinds[:, 0], np.ones(len(kinds), np.int64), np.maximum(kinds[:, 0] - kinds[:, 1], 0)), 1)
    full = np.array(astuple(limits), np.int64)
    shares = needs / full
    room, sequence, rows, rest = full.copy(), 0, [], None
    there = np.arange(len(kinds))

    def most(at: int, total, quiet):
        """Tokens from ``at`` on that still fit."""
        return np.minimum(np.minimum(total - at, room[0]), np.maximum(quiet - at, 0) + room[2])

    while rest or len(there):
        if rest:
            example, at, k = rest
        else:
            fits = there[(needs[there] <= room).all(axis=1)]
            if len(fits):
                k = fits[np.argmax(shares[fits] @ (room / full))]
                times = int(min(left[k], *(room // np.maximum(needs[k], 1))[needs[k] > 0]))
                for example in waiting[k][left[k] - times:left[k]].tolist():
                    rows.append((sequence, example, 0, int(kinds[k, 0])))
                room -= times * needs[k]
                left[k] -= times
                if not left[k]:
                    there = there[there != k]
                continue
            k = there[np.argmax(most(0, kinds[there, 0], kinds[there, 1]))]
            example, at = int(waiting[k][left[k] - 1]), 0
        take = int(most(at, *kinds[k])) if room[1] else 0
        if take:
            if not rest:
                left[k] -= 1
                there = there[there != k] if not left[k] else there
            rows.append((sequence, example, at, take))
            room -= (take, 1, max(at + take - max(at, int(kinds[k, 1])), 0))
            rest = (example, at + take, k) if at + take < kinds[k, 0] else None
        if rest or not take:
            sequence, room = sequence + 1, full.copy()
    return np.array(rows, np.int64).reshape(-1, 4), bool(room[0] and room[1])


def cut_at_powers(rows: np.ndarray) -> np.ndarray:
    """Deal the rows of one sequence to sequences whose lengths are different powers of two."""
    out, total, sequence = [], int(rows[:, 3].sum()), int(rows[0, 0])
    room = 1 << total.bit_length() - 1
    for _, example, at, length in rows.tolist():
        while length:
            take = min(length, room)
            out.append((sequence, example, at, take))
            at, length, room, total = at + take, length - take, room - take, total - take
            if not room and total:
                sequence, room = sequence + 1, 1 << total.bit_length() - 1
    return np.array(out, np.int64)


class _Examples:
    """Token ids of examples, or of what is left of them, with their place in the whole."""

    def __init__(self, doc_id: pa.Array, start, doc_tokens, silent, ids: list[memoryview]):
        self.doc_id, self.start, self.doc_tokens, self.silent, self.ids = doc_id, start, doc_tokens, silent, ids
        self.length = np.array([len(x) // 4 for x in ids], np.int64)

    def cut(self, rows: np.ndarray, first_sequence: int | None) -> pa.RecordBatch:
        """The given pieces as output rows; without a sequence they are a rest."""
        sequence, example, at, length = rows.T
        ends = np.cumsum(length)
        fresh = np.flatnonzero(np.diff(sequence, prepend=-1))
        offset = ends - length - np.repeat((ends - length)[fresh], np.diff(np.append(fresh, len(rows))))
        ids = [bytes(self.ids[e][4 * a:4 * (a + n)]) for e, a, n in rows[:, 1:].tolist()]
        place = pa.nulls(len(rows), pa.int64()) if first_sequence is None else pa.array(first_sequence + sequence)
        return pa.RecordBatch.from_arrays(
            [self.doc_id.take(pa.array(example)), pa.array(self.start[example] + at), pa.array(length), pa.array(self.doc_tokens[example]),
             pa.array(np.maximum(self.silent[example] - at, 0)), pa.array(ids, pa.binary()), place, pa.array(offset)], _FIELDS)


def _with_rest(rest: pa.RecordBatch | None, more: _Examples) -> _Examples:
    """``more`` behind the examples of ``rest``."""
    if rest is None:
        return more
    numbers = lambda name: rest.column(name).to_numpy()
    old = [memoryview(x) for x in rest.column("ids").to_pylist()]
    return _Examples(
        pa.concat_arrays([rest.column("doc_id").cast(more.doc_id.type), more.doc_id]), np.append(numbers("start"), more.start),
        np.append(numbers("doc_tokens"), more.doc_tokens), np.append(numbers("silent"), more.silent), old + more.ids)


def _pack(groups, limits: Limits, first_sequence: int, last: bool):
    """Pack examples as they come; what does not fill a sequence waits for the next group."""
    rest = None
    for group in groups:
        examples = _with_rest(rest, group)
        rows, has_room = fill_sequences(examples.length, examples.silent, limits)
        open_from = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) and has_room else len(rows)
        if open_from:
            yield examples.cut(rows[:open_from], first_sequence)
            first_sequence += int(rows[open_from - 1, 0]) + 1
        rest = examples.cut(rows[open_from:], None) if open_from < len(rows) else None
    if rest is not None and last:
        examples = _Examples(rest.column("doc_id"), *[rest.column(c).to_numpy() for c in ("start", "doc_tokens", "silent")],
                             [memoryview(x) for x in rest.column("ids").to_pylist()])
        whole = np.array([(0, k, 0, n) for k, n in enumerate(examples.length.tolist())], np.int64)
        yield examples.cut(cut_at_powers(whole), first_sequence)
    elif rest is not None:
        yield rest


def pack_examples(examples: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = END_ID,
                  prompt: str | None = None) -> DataFrame:
    """Place all examples, as token ids with an end id, in sequences with next to no padding.

    Reads ``doc_id``, ``text`` and, if named, the column ``prompt``, whose tokens come first and
    bear no loss. Returns a row per piece: doc_id, start (the example's ids before it), length,
    doc_tokens (of the whole example), ids (little-endian 32-bit integers), sequence_id, offset.
    Sequences are full unless segments or loss ran out first; the few last ones have a power of
    two as length. A null text is an empty one, which still has its end id; repeated rows are
    packed as often as they occur, and an empty table gives no rows.
    """
    spark = examples.sparkSession
    asked = F.col(prompt) if prompt else F.lit("")
    texts = examples.select("doc_id", F.coalesce(asked, F.lit("")).alias("asked"), F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, silent long, ids binary, sequence_id long, offset long"

    def encoded(batches):
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            both = pa.concat_arrays([batch.column(1), batch.column(2)])
            data, offsets = byte_view(both.take(pa.array(np.arange(len(both)).reshape(2, -1).T.reshape(-1))))
            for first, last in row_slices(offsets[::2]):
                own = offsets[2 * first:2 * last + 1]
                ids, at = encoder.encode(data[own[0]:own[-1]], own - own[0], end_id)
                keep = np.ones(len(ids), bool)
                keep[at[1::2] - 1] = False  # only the text is followed by the end id
                silent = np.diff(at)[::2] - 1
                total = np.diff(at[::2]) - 1
                ends = np.cumsum(total)
                view = memoryview(ids[keep].astype("<u4")).cast("B")
                yield _Examples(batch.column(0).slice(first, last - first), np.zeros(len(total), np.int64), total, silent,
                                [view[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), total.tolist())])

    def by_task(batches):
        yield from _pack(encoded(batches), limits, TaskContext.get().partitionId() << 32, last=False)

    folder = work_dir(spark, "examples")
    packed = texts.mapInArrow(by_task, schema).withColumn("task", F.spark_partition_id())
    packed.write.option("compression", "zstd").parquet(folder)
    packed = spark.read.parquet(folder)

    def rests(batches):
        groups = (_Examples(b.column(0), *[b.column(c).to_numpy() for c in ("start", "doc_tokens", "silent")],
                            [memoryview(x) for x in b.column("ids").to_pylist()]) for b in batches if b.num_rows)
        yield from _pack(groups, limits, (1 << 62) + (TaskContext.get().partitionId() << 32), last=True)

    # Sorted, so that a task run again packs the same way.
    waiting = packed.where("sequence_id is null").withColumn("part", F.expr(f"task div {TASKS_PER_REST}"))
    waiting = waiting.repartition("part").sortWithinPartitions("task", "offset").select(*_FIELDS)
    result = packed.where("sequence_id is not null").select(*_FIELDS).unionByName(waiting.mapInArrow(rests, schema))
    return result.drop("silent")


def documents_in_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in sequences of 4096 tokens, with a checksum of its ids."""
    packed = pack_examples(read_table(spark, tables_dir, "documents"), tokenizer_text(TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

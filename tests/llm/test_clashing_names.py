"""Tables with text ids, repeated rows, and columns named like those that operators add."""

import random

import pytest
from pyspark.sql import functions as F

from lakeward.llm import packing, repeats, sharding, simhash
from lakeward.llm.tokens import tokenizer_text

_rng = random.Random(5)
WORDS = ["".join(_rng.choices("abcdefgh", k=5)) for _ in range(500)]
SHARED = " ".join(_rng.choices(WORDS, k=60))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", SHARED, SHARED, *[f"{' '.join(_rng.choices(WORDS, k=40))} {SHARED}" for _ in range(20)]]
    rows = [(f"d{i:02d}", t, i, i, i, i, f"own {i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id string, text string, n_bytes int, spans int, shard int, slot int, kept_sha256 string")


def test_cut_texts_keep_their_own_columns(docs):
    assert repeats.without_repeats(docs).columns == docs.columns
    kept = repeats.without_repeats(docs).orderBy("doc_id").collect()
    assert [r[2:] for r in kept] == [r[2:] for r in docs.orderBy("doc_id").collect()]
    assert all(SHARED not in (r["text"] or "") for r in kept)
    counted = repeats.remove_repeats(docs)
    assert sorted(counted.columns) == sorted([*docs.columns, "n_removed", "n_spans"])
    assert counted.where("text is null").first()["n_bytes"] == 0


def test_shards_replace_columns_of_the_same_name(docs):
    found = sharding.shard_by_bytes(docs, 3)
    assert sorted(found.columns) == sorted(docs.columns)
    slots = found.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert all(0 <= r["shard"] < 3 and r["last"] == r["n"] - 1 for r in slots)


def test_text_ids_are_grouped(docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert (groups["d00"], groups["d01"], groups["d02"], groups["d03"]) == ("d00", "d00", "d02", "d02")
    assert simhash.one_of_each_group(docs).columns == docs.columns


def test_repeated_rows_are_ranked_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_PART", 7)
    docs = spark.createDataFrame([(1, "same words")] * 100 + [(2, SHARED)] * 50, "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_text(packing.TOKENIZER)).orderBy("sequence_id", "offset").collect()
    assert len(rows) == 150
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]

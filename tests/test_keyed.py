import json

import pytest
from pyspark.sql import functions as F

from lakeward.operators.keyed import (
    JsonLinesItemWriter, UpsertRejected, encode_items, generate_products, upsert_by_key,
    write_items,
)


def test_generated_products(spark):
    p = generate_products(spark, 100, 10_000)
    agg = p.agg(F.count("*"), F.sum("product_id"), F.sum("order_id"), F.min("version"),
                F.max("version")).first()
    assert tuple(agg) == (9_900, sum(range(100, 10_000)), sum(range(110, 10_010)), 23, 23)
    assert p.columns == ["product_id", "version", "pro_ver", "name", "order_id"]


def test_items_are_tagged_and_escaped(spark):
    # made-up rows for the test, including awkward text
    df = spark.createDataFrame(
        [(1, 5, 'He said "hi"\\ \n ok', "Ünï"), (2, None, None, None)],
        "id bigint, n bigint, s string, u string")
    items = {r["id"]: r["item"] for r in encode_items(df, "id", ["n", "s", "u"]).collect()}
    assert json.loads(items[1]) == {"n": {"N": "5"}, "s": {"S": 'He said "hi"\\ \n ok'},
                                    "u": {"S": "Ünï"}}
    assert "Ünï" in items[1] and items[2] == "{}"
    assert list(json.loads(items[1])) == ["n", "s", "u"]


def test_other_types_are_rejected(spark):
    df = spark.createDataFrame([(1, 2.5)], "id bigint, d double")
    with pytest.raises(TypeError, match="d"):
        encode_items(df, "id", ["d"])


def test_writer_is_idempotent(spark, tmp):
    items = encode_items(generate_products(spark, 100, 400), "product_id",
                         ["product_id", "name"])
    for tasks in (4, 2):
        write_items(items.repartition(tasks), JsonLinesItemWriter(f"{tmp}/all items"), batch_size=50)
    lines = spark.read.text(f"{tmp}/all items").collect()
    assert sorted(r["value"] for r in lines) == sorted(r["item"] for r in items.collect())


def test_keyed_load(spark):
    target = generate_products(spark, 100, 200)
    incoming = generate_products(spark, 150, 250).withColumn("version", F.lit(24).cast("bigint"))
    merged = upsert_by_key(target, incoming, "product_id")
    counts = {r["version"]: r["count"] for r in merged.groupBy("version").count().collect()}
    assert counts == {23: 50, 24: 100}
    again = upsert_by_key(merged, incoming, "product_id")
    assert sorted(again.collect()) == sorted(merged.collect())


def test_null_or_repeated_keys_are_refused(spark):
    target = generate_products(spark, 100, 110)
    dup = generate_products(spark, 100, 102).unionByName(generate_products(spark, 100, 101))
    with pytest.raises(UpsertRejected):
        upsert_by_key(target, dup, "product_id")
    nulls = generate_products(spark, 100, 101).withColumn("product_id", F.lit(None).cast("bigint"))
    with pytest.raises(UpsertRejected):
        upsert_by_key(target, nulls, "product_id")


def test_ordered_winner_ignores_arrival_order(spark):
    target = spark.createDataFrame([(1, "old", None)], "k bigint, v string, seq bigint")
    puts = spark.createDataFrame([(1, "newest", 3), (1, "late-but-older", 2), (2, "x", 1)],
                                 "k bigint, v string, seq bigint")
    got = {r["k"]: r["v"] for r in upsert_by_key(target, puts, "k", order=["seq"]).collect()}
    assert got == {1: "newest", 2: "x"}


def test_upsert_leaves_other_target_rows_alone(spark):
    target = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, "e")], "k int, v string")
    merged = upsert_by_key(target, spark.createDataFrame([(2, "new"), (3, "more")], "k int, v string"), "k")
    assert sorted(map(tuple, merged.collect()), key=str) == [(1, "c"), (1, "d"), (2, "new"), (3, "more"), (None, "a"), (None, "b")]


def test_rows_with_maps_can_be_upserted(spark):
    rows = lambda *r: spark.createDataFrame(r, "id int, at int, m map<string,int>")
    found = upsert_by_key(rows((1, 1, {"a": 1}), (2, 1, None)), rows((2, 5, {"b": 2}), (2, 4, {"c": 3}), (3, 1, {})), "id", ["at"])
    assert sorted((r["id"], r["m"]) for r in found.collect()) == [(1, {"a": 1}), (2, {"b": 2}), (3, {})]

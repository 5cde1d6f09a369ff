import pytest
from pyspark.sql import functions as F
from lakeward.sources.item_store import ItemsDiffer, check_stored, store_items, stored_items, sync_store


def items(spark, **values):
    return spark.createDataFrame(list(values.items()), "id string, item string")


def held(spark, path):
    return {r["id"]: r["item"] for r in stored_items(spark, path, "id").collect()}


def test_later_loads_replace_and_delete_items(spark, tmp):
    store = f"{tmp}/a store"
    store_items(items(spark, a="1", b="1", c="1"), store, batch_size=1)
    store_items(items(spark, b="2", c=None, d="2"), store)
    assert held(spark, store) == {"a": "1", "b": "2", "d": "2"}
    store_items(items(spark, e="3"), f"file:{store}", replace_all=True)
    assert held(spark, store) == {"e": "3"}
    store_items(items(spark, e="3").limit(0), store, replace_all=True)
    assert held(spark, store) == {}


def test_failed_load_leaves_the_old_items(spark, tmp):
    store_items(items(spark, a="old"), tmp)
    rows = spark.range(1000).repartition(4).select(
        F.col("id").cast("string"), F.when(F.col("id") == 999, F.raise_error(F.lit("lost"))).otherwise("new").alias("item"))
    for replace_all in (False, True):
        with pytest.raises(Exception, match="lost"):
            store_items(rows, tmp, replace_all=replace_all)
        assert held(spark, tmp) == {"a": "old"}


@pytest.mark.parametrize("stored,fault", [
    ({"a": "1"}, "1 missing, first id b"), ({"a": "1", "b": "2", "c": "3"}, "1 surplus, first id c"), ({"a": "1", "b": "x"}, "1 differing, first id b")])
def test_faults_are_named(spark, stored, fault):
    sent = items(spark, a="1", b="2")
    check_stored(sent, items(spark, b="2", a="1"), "id")
    with pytest.raises(ItemsDiffer, match=fault):
        check_stored(sent, items(spark, **stored), "id")


def test_sync_sends_differences_once(spark, tmp):
    store_items(items(spark, a="1", b="1", c="1"), tmp)
    lake = items(spark, a="1", b="2", d="1")
    assert sorted(map(tuple, sync_store(lake, tmp, "id").collect())) == [("b", "replace", "2"), ("c", "delete", None), ("d", "insert", "1")]
    assert held(spark, tmp) == {"a": "1", "b": "2", "d": "1"}
    assert sync_store(lake, tmp, "id").isEmpty()

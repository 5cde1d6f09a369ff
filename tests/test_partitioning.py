"""Effects of the partitioned writers that a row comparison cannot see."""

import os

import pytest
from pyspark.sql import functions as F

from lakeward.operators.compact import compact_to_parquet
from lakeward.operators.partitioning import (
    PUBLISHED_SUFFIX, PartitionSpecError, partition_folder_name, partition_key_last,
    publish_partitioned, write_partitioned, write_snapshot,
)
from lakeward.plans.hr_jobs import SourceTable, run_snapshot
from lakeward.plans.register import RegistrationError, register_dataset, register_tables
from lakeward.sources.catalog import qualified

KEYS = ["007", "7", "", None, "a/b=c d%", "Ünï #1", "x\ty"]


def _keyed(spark):
    return spark.createDataFrame([(i, k) for i, k in enumerate(KEYS)], "id int, k string")


def test_folder_names_match_what_spark_writes(spark, tmp):
    df = _keyed(spark)
    write_partitioned(df, f"{tmp}/t", "k")
    written = sorted(n for n in os.listdir(f"{tmp}/t") if n.startswith("k="))
    predicted = sorted({r[0] for r in df.select(partition_folder_name("k", F.col("k"))).collect()})
    assert written == predicted
    assert "k=a%2Fb%3Dc d%25" in written and "k=__HIVE_DEFAULT_PARTITION__" in written


def test_values_keep_their_text_when_read_with_the_schema(spark, tmp):
    df = _keyed(spark)
    write_partitioned(df, f"{tmp}/t", "k")
    back = {r["id"]: r["k"] for r in spark.read.schema(df.schema).parquet(f"{tmp}/t").collect()}
    assert back[0] == "007" and back[1] == "7" and back[2] is None and back[3] is None
    assert back[4] == "a/b=c d%"


def test_overwrite_is_static_whatever_the_session_default(spark, tmp):
    df = _keyed(spark)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(df, f"{tmp}/t", "k")
        write_partitioned(df.where(F.col("id") == 0), f"{tmp}/t", "k")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r["id"] for r in spark.read.parquet(f"{tmp}/t").collect()] == [0]


@pytest.mark.parametrize("make,key", [
    (lambda s: s.createDataFrame([(1, "a")], "id int, k string"), "missing"),
    (lambda s: s.createDataFrame([(1, ["a"])], "id int, k array<string>"), "k"),
    (lambda s: s.createDataFrame([("a",)], "k string"), "k"),
])
def test_unpartitionable_sources_are_refused_before_writing(spark, tmp, make, key):
    target = f"{tmp}/t"
    write_partitioned(_keyed(spark), target, "k")
    before = sorted(os.listdir(target))
    with pytest.raises(PartitionSpecError):
        write_partitioned(make(spark), target, key)
    assert sorted(os.listdir(target)) == before


def test_overlapping_target_and_dated_target_are_refused(spark, tmp):
    src = f"{tmp}/src"
    _keyed(spark).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(PartitionSpecError):
        write_partitioned(df, src, "k")
    write_snapshot(df, tmp, "snap", "k", "2024-01-01")
    with pytest.raises(PartitionSpecError):
        write_partitioned(df, f"{tmp}/snap", "k")
    assert os.path.isdir(f"{tmp}/snap/date=2024-01-01")


def test_snapshot_refuses_own_date_column(spark, tmp):
    df = spark.createDataFrame([(1, "a", "x")], "id int, k string, Date string")
    with pytest.raises(PartitionSpecError):
        write_snapshot(df, tmp, "t", "k", "2024-01-01")
    write_snapshot(df, tmp, "t", "k", "2024-01-01", date_column="snapshot_date")
    back = spark.read.parquet(f"{tmp}/t").first()
    assert back["Date"] == "x" and str(back["snapshot_date"]) == "2024-01-01"


def test_snapshot_rerun_replaces_that_day_only(spark, tmp):
    df = _keyed(spark)
    write_snapshot(df, tmp, "t", "k", "2024-01-01")
    write_snapshot(df, tmp, "t", "k", "2024-01-02")
    write_snapshot(df.where(F.col("id") < 2), tmp, "t", "k", "2024-01-02")
    back = spark.read.parquet(f"{tmp}/t").groupBy("date").count().collect()
    counts = {str(r["date"]): r["count"] for r in back}
    assert counts == {"2024-01-01": len(KEYS), "2024-01-02": 2}
    assert not [n for n in os.listdir(f"{tmp}/t") if n.startswith("_staging")]


def test_three_run_publish_sequence(spark, tmp):
    spark.sql("CREATE DATABASE IF NOT EXISTS pubtest")
    src = spark.createDataFrame([(i, "F" if i % 3 == 0 else "O", float(i)) for i in range(30)],
                                "id int, status string, price double")
    name = "pubtest.orders" + PUBLISHED_SUFFIX
    publish_partitioned(spark, "pubtest", "orders", tmp, "status", "2024-01-01", source=src)
    assert spark.table(name).count() == 30
    publish_partitioned(spark, "pubtest", "orders", tmp, "status", "2024-01-02",
                        source=src.where("status = 'F'"))
    assert spark.table(name).count() == 10
    publish_partitioned(spark, "pubtest", "orders", tmp, "status", "2024-01-02",
                        source=src.where("status = 'O'"))
    table = spark.table(name)
    assert table.columns[-1] == "status"
    assert table.count() == 20 and table.where("status = 'F'").count() == 0
    assert spark.read.parquet(f"{tmp}/orders/date=2024-01-01").count() == 30
    with pytest.raises(PartitionSpecError, match="status_name"):
        publish_partitioned(spark, "pubtest", "orders", tmp, "status_name", "2024-01-03",
                            source=src)
    assert not os.path.exists(f"{tmp}/orders/date=2024-01-03")
    assert spark.table(name).count() == 20


def test_empty_source_publishes_empty_table_with_schema(spark, tmp):
    spark.sql("CREATE DATABASE IF NOT EXISTS pubtest")
    src = spark.createDataFrame([], "id int, status string, price double")
    publish_partitioned(spark, "pubtest", "empty", tmp, "status", "2024-01-01", source=src)
    t = spark.table("pubtest.empty" + PUBLISHED_SUFFIX)
    assert t.count() == 0 and t.columns == ["id", "price", "status"]


def test_key_last_keeps_order_and_matches_case_insensitively(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id int, Cid string, v double")
    assert partition_key_last(df, "cid").columns == ["id", "v", "Cid"]
    with pytest.raises(PartitionSpecError, match="nope"):
        partition_key_last(df, "nope")


def test_registration_merges_days_and_names_table_on_conflicts(spark, tmp):
    day1 = spark.createDataFrame([(1, "x")], "a int, k string")
    day2 = spark.createDataFrame([(2, "y", 5)], "a int, k string, b int")
    write_snapshot(day1, tmp, "t", "k", "2024-01-01")
    write_snapshot(day2, tmp, "t", "k", "2024-01-02")
    first = register_tables(spark, tmp, "regtest").collect()
    again = register_tables(spark, tmp, "regtest").collect()
    assert first == again and list(first[0]["partition_columns"]) == ["date", "k"]
    rows = {r["a"]: r["b"] for r in spark.table(qualified("regtest", "t")).collect()}
    assert rows == {1: None, 2: 5}
    bad = spark.createDataFrame([("z", "y")], "a string, k string")
    with pytest.raises(PartitionSpecError, match="t"):
        write_snapshot(bad, tmp, "t", "k", "2024-01-03")
    bad.write.parquet(f"{tmp}/t/date=2024-01-04/k=z")
    with pytest.raises(RegistrationError, match="t"):
        register_dataset(spark, f"{tmp}/t", "regtest", "t")


def test_overlap_is_seen_in_odd_paths_and_inside_the_source(spark, tmp):
    source = f"{tmp}/my table"
    write_partitioned(spark.range(10).withColumn("k", F.col("id") % 2), source, "k")
    df = spark.read.parquet(source)
    for target in (source, f"{source}/inner", f"{source}/k=1/inner", tmp):
        with pytest.raises(PartitionSpecError):
            write_partitioned(df, target, "k")
    with pytest.raises(PartitionSpecError):
        compact_to_parquet(df, source, mode="overwrite")
    assert df.count() == 10


def test_second_day_may_differ_in_nullability_only(spark, tmp):
    df = spark.range(4).select("id", F.array(F.lit("x")).alias("tags"), (F.col("id") % 2).alias("k"))
    for day in ("2024-01-01", "2024-01-02"):
        write_snapshot(df, tmp, "t", "k", day)
    assert spark.read.parquet(f"{tmp}/t").count() == 8


def test_targets_beside_the_source_are_accepted(spark, tmp):
    _keyed(spark).write.parquet(f"{tmp}/lake/orders.parquet")
    write_partitioned(spark.read.parquet(f"{tmp}/lake/orders.parquet"), f"{tmp}/lake/out", "k")
    file = next(f for f in os.listdir(f"{tmp}/lake/orders.parquet") if f.endswith(".parquet"))
    write_partitioned(spark.read.parquet(f"{tmp}/lake/orders.parquet/{file}"), f"{tmp}/lake/one", "k")
    write_snapshot(_keyed(spark), tmp, "t", "k", "2024-01-01")
    carried = spark.read.schema("id int, k string").parquet(f"{tmp}/t/date=2024-01-01")
    write_snapshot(carried, tmp, "t", "k", "2024-01-02")
    assert spark.read.parquet(f"{tmp}/t").count() == 2 * len(KEYS)
    with pytest.raises(PartitionSpecError):
        write_snapshot(carried, tmp, "t", "k", "2024-01-01")


def test_the_only_day_can_be_corrected_to_another_type(spark, tmp):
    write_snapshot(_keyed(spark), tmp, "t", "k", "2024-01-01")
    retyped = _keyed(spark).withColumn("id", F.col("id").cast("string"))
    write_snapshot(retyped, tmp, "t", "k", "2024-01-01")
    with pytest.raises(PartitionSpecError):
        write_snapshot(_keyed(spark), tmp, "t", "k", "2024-01-02")


def test_no_table_is_written_when_one_is_refused(spark, tmp):
    spark.sql("CREATE DATABASE IF NOT EXISTS twotables")
    for name in ("a", "b"):
        _keyed(spark).write.mode("overwrite").saveAsTable(f"twotables.{name}")
    sources = [SourceTable("twotables", "a", "k"), SourceTable("twotables", "b", "k")]
    write_snapshot(_keyed(spark).withColumn("id", F.lit("x")), tmp, "b", "k", "2024-01-01")
    with pytest.raises(PartitionSpecError):
        run_snapshot(spark, sources, tmp, "twotables_out", "2024-01-02")
    assert not os.path.exists(f"{tmp}/a")

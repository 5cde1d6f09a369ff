"""Keeping registered tables in line with written days and folders."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lakeward.operators.partitioning import publish_partitioned, write_partitioned, write_snapshot
from lakeward.plans.register import RegistrationError, refresh_catalog, register_dataset, register_day
from lakeward.plans.retention import retire_snapshots

# Made-up keys with characters that folder names and SQL text escape.
KEYS = ["007", "a/b", "it's", "50%", "back\\slash", "", None, "é x"]


def _day(spark, root, day, rows, schema, key="code"):
    df = spark.createDataFrame(rows, schema)
    return register_day(spark, write_snapshot(df, root, "t", key, day), "daily", "t", df.schema)


def test_a_new_day_is_added_without_reading_earlier_ones(spark, tmp):
    schema = "id long, code string"
    _day(spark, tmp, "2024-01-01", [(1, "007"), (2, "x")], schema)
    for path in glob.glob(f"{tmp}/t/date=2024-01-01/*/*.parquet"):
        with open(path, "wb") as f:  # deliberately unreadable, so that any look at it fails
            f.write(b"not parquet")
    rows = [(i, k, "new") for i, k in enumerate(KEYS)]
    table, keys, partitions = _day(spark, tmp, "2024-01-02", rows, f"{schema}, extra string")
    assert (table, keys, partitions) == ("t", ["date", "code"], 2 + len(KEYS) - 1)
    found = spark.table("daily.t").where("date = '2024-01-02'").select("id", "code", "extra").collect()
    assert sorted(map(tuple, found)) == [(i, k or None, "new") for i, k in enumerate(KEYS)]

    # The same day again, with fewer keys: partitions that are gone leave the table.
    assert _day(spark, tmp, "2024-01-02", rows[:3], f"{schema}, extra string")[2] == 2 + 3
    assert spark.table("daily.t").where("date = '2024-01-02'").count() == 3


def test_changed_type_or_key_is_refused_by_name(spark, tmp):
    root = f"{tmp}/a b"
    df = spark.createDataFrame([(1, "k", 2)], "id long, code string, n int")
    register_day(spark, write_snapshot(df, root, "u", "code", "2024-01-01"), "daily", "u", df.schema)
    for other, key in ((df.withColumn("n", df.n.cast("string")), "code"), (df, "n")):
        day = f"{root}/u/date=2024-01-02"
        other.write.mode("overwrite").partitionBy(key).parquet(day)
        with pytest.raises(RegistrationError, match="cannot register u"):
            register_day(spark, day, "daily", "u", other.schema)
    assert spark.table("daily.u").count() == 1


def test_refresh_aligns_tables_with_files_once(spark, tmp):
    rows = lambda *r: spark.createDataFrame(r, "id int, k string")
    write_partitioned(rows((1, "a/b"), (2, "x"), (3, None)), f"{tmp}/flat", "k")
    write_snapshot(rows((1, "a"), (2, "b")), tmp, "dated", "k", "2024-01-01")
    write_partitioned(rows((1, "a")), f"{tmp}/stable", "k")
    first = {r[0]: tuple(r)[1:] for r in refresh_catalog(spark, tmp, "refreshtest").collect()}
    assert first == {"flat": (3, 3, 0), "dated": (2, 2, 0), "stable": (1, 1, 0)}

    write_partitioned(rows((5, "x"), (6, "new")), f"{tmp}/flat", "k")
    write_snapshot(rows((3, "a")).withColumn("extra", F.lit(7)), tmp, "dated", "k", "2024-01-02")
    for name in os.listdir(f"{tmp}/dated/date=2024-01-01/k=a"):  # an earlier day must not be read
        with open(f"{tmp}/dated/date=2024-01-01/k=a/{name}", "wb") as f:
            f.write(b"broken")
    second = {r[0]: tuple(r)[1:] for r in refresh_catalog(spark, tmp, "refreshtest").collect()}
    assert second == {"flat": (2, 1, 2), "dated": (3, 1, 0), "stable": (1, 0, 0)}
    assert sorted(map(tuple, spark.table("refreshtest.flat").collect())) == [(5, "x"), (6, "new")]
    assert spark.table("refreshtest.dated").where("date = '2024-01-02'").first()["extra"] == 7
    assert all(r["added"] == r["removed"] == 0 for r in refresh_catalog(spark, tmp, "refreshtest").collect())

    write_partitioned(rows((1, "a")).withColumn("id", F.lit("text")), f"{tmp}/stable", "k")
    with pytest.raises(RegistrationError, match="stable"):
        refresh_catalog(spark, tmp, "refreshtest")


def test_old_days_are_retired_once_and_served_days_stay(spark, tmp):
    spark.sql("CREATE DATABASE IF NOT EXISTS retiretest")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string")
    for day in ("01", "03", "04", "05"):
        write_snapshot(df, tmp, "t", "k", f"2024-01-{day}")
    publish_partitioned(spark, "retiretest", "t", tmp, "k", "2024-01-02", source=df)
    register_dataset(spark, f"{tmp}/t", "retiretest", "t")
    days = lambda: {str(r["date"])[-2:] for r in spark.table("retiretest.t").select("date").distinct().collect()}
    assert retire_snapshots(spark, "retiretest", "t", keep=9).isEmpty() and len(days()) == 5
    gone = retire_snapshots(spark, "retiretest", "t", keep=2).collect()
    assert [r["snapshot_date"] for r in gone] == ["2024-01-01", "2024-01-03"] and days() == {"02", "04", "05"}
    assert all(os.path.isdir(r["folder"].removeprefix("file:")) for r in gone)
    assert retire_snapshots(spark, "retiretest", "t", keep=2).isEmpty() and days() == {"02", "04", "05"}

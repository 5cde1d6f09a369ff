"""Histories of snapshots, versions in time, and comparisons of copies against brute force."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lakeward.audits.copies import reconcile_copy
from lakeward.functions.versions import valid_versions
from lakeward.operators.history import HistoryError, check_history, merge_snapshots, snapshot_days, write_history

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 5, 9)]
SCHEMA = "id int, v string, tags array<string>, date date"


def _snapshots(spark, by_day):
    return spark.createDataFrame([(*r, day) for day, rows in zip(DAYS, by_day) for r in rows], SCHEMA)


def test_every_snapshot_can_be_rebuilt(spark, tmp):
    rng = random.Random(1)
    by_day = [[(k, rng.choice(["a", "b", None, ""]), rng.choice([None, ["x"]])) for k in range(60) if rng.random() < 0.8] for _ in DAYS]
    df = _snapshots(spark, by_day)
    history = write_history(df, DAYS, f"{tmp}/h").collect()
    for day, rows in zip(DAYS, by_day):
        valid = [(r["id"], r["v"], r["tags"]) for r in history if r["valid_from"] <= day and (r["valid_to"] is None or day < r["valid_to"])]
        assert sorted(valid, key=str) == sorted(rows, key=str)
    for r in history:  # periods are as long as possible
        assert not any(r["valid_to"] == o["valid_from"] and (r["id"], r["v"], r["tags"]) == (o["id"], o["v"], o["tags"]) for o in history)


def test_empty_days_end_periods_and_wrong_histories_are_refused(spark, tmp):
    df = _snapshots(spark, [[(1, "a", None)], [], [(1, "a", None)], [(1, "a", None)]])
    df.write.partitionBy("date").parquet(f"{tmp}/t")
    os.mkdir(f"{tmp}/t/date=2024-01-02")
    assert snapshot_days(spark, f"{tmp}/t") == DAYS
    history = merge_snapshots(df, DAYS)
    assert sorted(((r["valid_from"], r["valid_to"]) for r in history.collect()), key=str) == [(DAYS[0], DAYS[1]), (DAYS[2], None)]
    check_history(history, df, DAYS)
    with pytest.raises(HistoryError, match="2024-01-05"):
        check_history(history.withColumn("v", F.when(F.col("valid_to").isNull(), "b").otherwise(F.col("v"))), df, DAYS)


@pytest.mark.parametrize("partitions", [1, 7])
def test_valid_versions_match_brute_force_with_a_hot_key(spark, partitions):
    rng = random.Random(2)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    spans = []
    for n in range(300):
        start = rng.randrange(60)
        spans.append((rng.choice(["hot", "a", "b"]), day(start), rng.choice([None, day(start + rng.randrange(-2, 20))]), n))
    points = [(rng.choice(["hot"] * 8 + ["a", "b", "none", None]), day(rng.randrange(-2, 80)), n) for n in range(2000)]
    found = valid_versions(spark.createDataFrame(points, "k string, at timestamp_ntz, point long"),
                           spark.createDataFrame(spans, "k string, since timestamp_ntz, until timestamp_ntz, version long"), partitions)
    want = {}
    for k, at, point in points:
        valid = [(since, v) for key, since, until, v in spans if key == k and since <= at and (until is None or until > at)]
        want[point] = max(valid)[1] if valid else None
    rows = found.collect()
    assert len(rows) == len(points) and {r["point"]: r["version"] for r in rows} == want


def test_copies_are_compared_row_by_row(spark):
    schema = "k string, s struct<a:string,b:string>, m map<string,int>, t array<string>"
    row = lambda k, a=None, b=None, m=None, t=None: (k, (a, b), m, t)
    source = [row("x", "1"), row("x", None, "1"), *[row("hot", "r")] * 500, row(None, "n"), row("", "n"), row("y", m={"a": 1, "b": 2}), row("z", t=[None, "q"])]
    copy = [row("x", "1"), row("x", "1"), *[row("hot", "r")] * 498, row(None, "n"), row(None, "n"), row("y", m={"b": 2, "a": 1}), row("z", t=["q"]), row("w")]
    make = lambda rows: spark.createDataFrame(rows, schema)
    found = {r["part_value"]: tuple(r)[2:] for r in reconcile_copy(make(source), make(copy), "k", "t").collect()}
    assert found == {"x": (2, 2, 1, 1), "hot": (500, 498, 2, 0), "z": (1, 1, 1, 1), "w": (0, 1, 0, 1)}
    assert reconcile_copy(make(source), make(source).repartition(3).select("t", "m", "s", "k"), "k", "t").isEmpty()

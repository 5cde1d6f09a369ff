"""Spec-driven runs: every spec validated before any write, statuses, and untouched output."""

import os

from lakeward.operators.partitioning import PUBLISHED_SUFFIX
from lakeward.plans.spec_run import Spec, run_specs


def _sources(spark):
    spark.sql("DROP DATABASE IF EXISTS specdb CASCADE")
    spark.sql("CREATE DATABASE specdb")
    spark.createDataFrame([(i, "abc"[i % 3], ["t"]) for i in range(9)],
                          "id int, k string, tags array<string>").write.saveAsTable("specdb.src")
    spark.createDataFrame([(i, str(i % 2)) for i in range(4)], "id int, g string") \
        .write.saveAsTable("specdb.other")
    spark.createDataFrame([("x",)], "k string").write.saveAsTable("specdb.keyonly")


def test_statuses_rows_and_partitions(spark, tmp):
    _sources(spark)
    base = f"{tmp}/lake"
    os.makedirs(f"{base}/kept/src")
    with open(f"{base}/kept/src/marker", "w") as f:
        f.write("existing output")
    specs = [
        Spec(1, "specdb", "src", "K", "out-a", "overwrite", True, 2),
        Spec(2, "specdb", "src", "k", "out-b", "snapshot", True, 1),
        Spec(3, "specdb", "other", "g", "out-c", "publish", True, 3),
        Spec(4, "specdb", "src", "k", "out-a", "overwrite", False, 1),
        Spec(5, "specdb", "missing", "k", "out-d", "overwrite", True, 1),
        Spec(6, "specdb", "src", "nope", "kept", "overwrite", True, 1),
        Spec(7, "specdb", "src", "tags", "out-e", "overwrite", True, 1),
        Spec(8, "specdb", "keyonly", "k", "out-f", "overwrite", True, 1),
        Spec(9, "specdb", "src", "k", None, "overwrite", True, 1),
        Spec(10, "specdb", "other", "g", "shared", "overwrite", True, 1),
        Spec(11, "specdb", "other", "id", "shared", "snapshot", True, 2),
        Spec(12, "specdb", " src", "k", "out-g", "overwrite", True, 1),
    ]
    report = {r["spec_id"]: (r["status"], r["rows"], r["partitions"])
              for r in run_specs(spark, specs, base, "2024-02-01").collect()}
    assert report[1] == ("written", 9, 3) and report[2] == ("written", 9, 3)
    assert report[3] == ("written", 4, 2) and report[4] == ("skipped", None, None)
    for rejected in (5, 6, 7, 8, 9, 10, 11, 12):
        assert report[rejected] == ("rejected", None, None), rejected
    assert open(f"{base}/kept/src/marker").read() == "existing output"
    assert not os.path.exists(f"{base}/shared")
    assert os.path.isdir(f"{base}/out-b/src/date=2024-02-01")
    assert spark.table("specdb.other" + PUBLISHED_SUFFIX).count() == 4
    assert spark.table("out_a.src").count() == 9

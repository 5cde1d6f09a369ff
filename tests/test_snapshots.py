from lakeward.audits.snapshots import diff_snapshots

SCHEMA = "sk bigint, name string, addr struct<city:string,zip:string>"


def test_diff_treats_nulls_as_equal_and_compares_nested_fields(spark):
    day1 = spark.createDataFrame([
        (1, None, ("a", None)), (2, "x", ("b", "1")), (3, "y", None), (4, "z", ("c", "2")),
    ], SCHEMA)
    day2 = spark.createDataFrame([
        (1, None, ("a", None)), (2, "x", ("b", "9")), (3, "Y", None), (5, "new", None),
    ], SCHEMA)
    got = {r["sk"]: r["change"] for r in diff_snapshots(day1, day2, "sk").collect()}
    assert got == {2: "changed", 3: "changed", 4: "removed", 5: "added"}

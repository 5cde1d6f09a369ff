from pyspark.sql import functions as F

from lakeward.functions.text import folder_of, name_of, normalize_year_month


def test_month_spellings(spark):
    cases = {"2024-03": "2024-03", " 2024-3 ": "2024-03", "202412": "2024-12",
             "\t2023-11\n": "2023-11", "2024-00": None, "202413": None, "2024-1x": None,
             "": None, None: None, "24-03": None, "2024/03": None}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r["raw"]: r["n"] for r in df.select("raw", normalize_year_month(F.col("raw")).alias("n")).collect()}
    assert got == cases


def test_folder_and_name_of_keys(spark):
    keys = {"a/b/c.json": ("a/b", "c.json"), "top.json": ("", "top.json"),
            "s p[1]/x=y/_m.json": ("s p[1]/x=y", "_m.json"), "dir/": ("dir", "")}
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: (r["f"], r["n"]) for r in
           df.select("k", folder_of(F.col("k")).alias("f"), name_of(F.col("k")).alias("n")).collect()}
    assert got == keys

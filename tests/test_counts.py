import os


from lakeward.operators.counts import (
    compare_count_reports, count_all_tables, count_table, read_count_report, write_count_report,
)
from lakeward.sources.catalog import catalog_entries


def _catalog(spark, tmp):
    for db in ("cdb1", "cdb2"):
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
        spark.sql(f"CREATE DATABASE {db}")
    spark.range(3).selectExpr("id", "cast(id as string) v").write.saveAsTable("cdb1.t")
    spark.range(5).selectExpr("id", "cast(id as string) v").write.saveAsTable("cdb2.t")
    spark.createDataFrame([], "id bigint, v string").write.saveAsTable("cdb1.empty")
    spark.createDataFrame([(None, None), (None, None)], "id bigint, v string") \
        .write.saveAsTable("cdb1.nulls")
    spark.range(1).selectExpr("id", "'x' v").write.saveAsTable("cdb1.`order`")
    spark.sql("CREATE VIEW cdb1.v AS SELECT * FROM cdb1.t")
    broken = os.path.join(tmp, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as f:
        f.write(b"this is not parquet")  # made-up corrupt file for the test
    spark.sql(f"CREATE TABLE cdb2.broken (id bigint, v string) USING parquet LOCATION '{broken}'")
    spark.range(2).createOrReplaceTempView("scratch")


def test_counts_every_table_and_view_and_carries_on(spark, tmp):
    _catalog(spark, tmp)
    rows = {(r["table_schema"], r["tableName"]): (r["count"], r["error"])
            for r in count_all_tables(spark, ["cdb1", "cdb2"]).collect()}
    assert rows[("cdb1", "t")] == (3, None) and rows[("cdb2", "t")] == (5, None)
    assert rows[("cdb1", "empty")] == (0, None) and rows[("cdb1", "nulls")] == (2, None)
    assert rows[("cdb1", "order")] == (1, None) and rows[("cdb1", "v")] == (3, None)
    count, error = rows[("cdb2", "broken")]
    assert count is None and error
    assert not any(name == "scratch" for _, name in rows)
    kinds = {(d, n): k for d, n, k in catalog_entries(spark, ["cdb1"])}
    assert kinds[("cdb1", "v")] == "VIEW" and kinds[("cdb1", "t")] == "TABLE"


def test_report_is_quoted_csv_with_header(spark, tmp):
    _catalog(spark, tmp)
    counts = count_table(spark, "cdb1", "t").unionByName(count_table(spark, "cdb2", "t"))
    path = write_count_report(counts, os.path.join(tmp, "report"))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0])).read().splitlines()
    assert text[0] == '"tableName","count"' and '"t","3"' in text
    back = read_count_report(spark, path)
    assert dict(back.dtypes)["count"] == "bigint"


def test_report_comparison(spark):
    prev = spark.createDataFrame([("a", 5), ("b", 5), ("c", 5)], "tableName string, count bigint")
    cur = spark.createDataFrame([("a", 4), ("b", 6), ("d", 1)], "tableName string, count bigint")
    got = {r["table_name"]: (r["delta"], r["status"])
           for r in compare_count_reports(prev, cur).collect()}
    assert got == {"a": (-1, "shrank"), "b": (1, "grew"), "c": (None, "gone"),
                   "d": (None, "new")}


def test_resumed_count_equals_uninterrupted_run(spark, tmp):
    from lakeward.operators.counts import REPORT_SCHEMA, count_all_tables_resumable, count_tables

    _catalog(spark, tmp)
    tables = [("cdb1", "t"), ("cdb1", "empty"), ("cdb1", "nulls"), ("cdb2", "t")]
    progress = f"{tmp}/progress"
    first = count_tables(spark, tables[:2])
    first[1] = (first[1][0], first[1][1], None, "stopped before finishing")
    spark.createDataFrame(first, REPORT_SCHEMA).write.parquet(f"{progress}/batch-000000")
    resumed = count_all_tables_resumable(spark, progress, batch_size=1, tables=tables)
    got = sorted((r["table_schema"], r["tableName"], r["count"], r["error"]) for r in resumed.collect())
    assert got == [("cdb1", "empty", 0, None), ("cdb1", "nulls", 2, None),
                   ("cdb1", "t", 3, None), ("cdb2", "t", 5, None)]
    parts = sorted(p for p in os.listdir(progress) if p.startswith("batch-"))
    assert len(parts) == 4

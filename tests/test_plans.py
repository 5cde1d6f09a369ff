"""Plan shape: pruning and pushdown reach the scan, and table queries stay JVM-side."""

from pyspark.sql import functions as F

from lakeward.audits import hr, partitions, products
from lakeward.operators.partitioning import write_snapshot
from lakeward.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_queries_have_no_python_in_the_plan(spark, tables_dir):
    for q in (products.product_hot_keys_top10, products.product_tag_counts,
              products.approx_hot_products, hr.late_division_changes,
              hr.year_month_normalization, partitions.partition_key_cardinality):
        plan = _plan(q(spark, tables_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, q.__name__


def test_count_reads_no_columns(spark, tables_dir):
    df = read_table(spark, tables_dir, "product_puts").agg(F.count(F.lit(1)))
    assert "ReadSchema: struct<>" in _plan(df)


def test_late_puts_filter_reaches_scan(spark, tables_dir):
    plan = _plan(products.late_puts(read_table(spark, tables_dir, "product_puts")))
    assert "ReadSchema: struct<put_id:bigint,product_id:bigint,put_ts:timestamp_ntz,received_at:timestamp_ntz>" in plan
    assert "IsNotNull(received_at)" in plan


def test_snapshot_days_and_keys_are_pruned(spark, tables_dir, tmp):
    changes = read_table(spark, tables_dir, "division_changes")
    write_snapshot(changes, tmp, "dc", "year_month", "2024-01-01")
    write_snapshot(changes, tmp, "dc", "year_month", "2024-01-02")
    q = spark.read.parquet(f"{tmp}/dc").where("date = DATE'2024-01-02' AND year_month = '2024-03'")
    plan = _plan(q)
    assert "PartitionFilters" in plan and "2024-01-02" in plan
    assert q.count() == changes.where("year_month = '2024-03'").count()

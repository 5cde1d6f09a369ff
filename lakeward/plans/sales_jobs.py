"""The upkeep operations applied to the sales star schema (customer, orders, lineitem, part,
events): catalog scans and counts, key-last projection, registration of a partitioned
rewrite, and exporting items to a key-value writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.counts import count_all_tables, count_table
from lakeward.operators.keyed import JsonLinesItemWriter, encode_items, write_items
from lakeward.operators.partitioning import partition_key_last, write_partitioned
from lakeward.plans.register import register_dataset
from lakeward.session import read_table, unique_name, work_dir
from lakeward.sources.catalog import attach_parquet_tables, qualified, scan_table

SALES_DATABASE = "sales"


def scan_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue customer and read it back through the catalog."""
    attach_parquet_tables(spark, tables_dir, SALES_DATABASE, ["customer"])
    return scan_table(spark, SALES_DATABASE, "customer")


def count_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count of lineitem through the catalog."""
    attach_parquet_tables(spark, tables_dir, SALES_DATABASE, ["lineitem"])
    return count_table(spark, SALES_DATABASE, "lineitem")


def count_sales_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of orders and lineitem (one database) and events (another)."""
    attach_parquet_tables(spark, tables_dir, SALES_DATABASE, ["orders", "lineitem"])
    attach_parquet_tables(spark, tables_dir, "clicks", ["events"])
    report = count_all_tables(spark, [SALES_DATABASE, "clicks"])
    wanted = [("sales", "orders"), ("sales", "lineitem"), ("clicks", "events")]
    keep = F.lit(False)
    for db, t in wanted:
        keep = keep | ((F.col("table_schema") == db) & (F.col("tableName") == t))
    return report.where(keep).select("tableName", "count")


def customer_nation_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer with its partition key c_nationkey moved to the last column."""
    return partition_key_last(read_table(spark, tables_dir, "customer"), "c_nationkey")


def customers_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite customer by market segment, register it from the files, count per segment."""
    customer = read_table(spark, tables_dir, "customer")
    root = work_dir(spark, "customer_by_segment")
    write_partitioned(customer, f"{root}/customer", "c_mktsegment")
    database = unique_name("sales_curated")
    register_dataset(spark, f"{root}/customer", database, "customer", hint=customer.schema)
    return (spark.table(qualified(database, "customer"))
            .groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("n")))


def export_part_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send part items (key and brand) through the batched JSON-lines item writer and read
    the stored items back."""
    part = read_table(spark, tables_dir, "part")
    items = encode_items(part, "p_partkey", ["p_partkey", "p_brand"])
    folder = work_dir(spark, "part_items")
    write_items(items, JsonLinesItemWriter(folder))
    return spark.read.text(folder).select(F.col("value").alias("item"))


SCAN_CUSTOMER_SQL = "SELECT * FROM customer"
COUNT_LINEITEM_SQL = "SELECT 'lineitem' AS tableName, count(*) AS count FROM lineitem"
COUNT_SALES_SQL = """
SELECT 'orders' AS tableName, count(*) AS count FROM orders
UNION ALL SELECT 'lineitem', count(*) FROM lineitem
UNION ALL SELECT 'events', count(*) FROM events
"""
NATION_LAST_SQL = "SELECT c_custkey, c_name, c_acctbal, c_mktsegment, c_nationkey FROM customer"
SEGMENT_COUNTS_SQL = "SELECT c_mktsegment, count(*) AS n FROM customer GROUP BY 1"
PART_ITEMS_SQL = """
SELECT '{' || concat_ws(',',
         CASE WHEN p_partkey IS NOT NULL THEN '"p_partkey":{"N":"' || p_partkey || '"}' END,
         CASE WHEN p_brand IS NOT NULL THEN '"p_brand":{"S":' || to_json(p_brand) || '}' END)
       || '}' AS item
FROM part
"""

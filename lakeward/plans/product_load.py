"""Loading the keyed product table: the bulk load of generated items and the application
of incoming puts, where a put inserts an item or replaces the whole item with its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.audits.products import dedup_puts
from lakeward.operators.keyed import PRODUCT_COLUMNS, encode_items, generate_products, upsert_by_key
from lakeward.session import read_table, work_dir
from lakeward.sources.item_store import check_stored, store_items, stored_items

PRODUCT_RANGE = (100, 1_000_000)


def product_bulk_load(spark: SparkSession, start: int = PRODUCT_RANGE[0],
                      end: int = PRODUCT_RANGE[1]) -> DataFrame:
    """The product table as first loaded: generated items, no put applied yet."""
    return generate_products(spark, start, end).withColumn("put_id", F.lit(None).cast("bigint"))


def apply_puts(target: DataFrame, puts: DataFrame, out_path: str, quarantine_path: str) -> str:
    """Apply ``puts`` to ``target`` and write the new table to ``out_path``.

    Puts without a product id are written to ``quarantine_path``. Per product the put with
    the latest ``put_ts`` wins (ties to the larger ``put_id``), whatever the arrival order,
    and replaces the whole item. The output must be a new location, never the input;
    applying the same puts again gives the same table.
    """
    (puts.where(F.col("product_id").isNull())
     .write.mode("errorifexists").parquet(quarantine_path))
    incoming = puts.where(F.col("product_id").isNotNull()).select(*PRODUCT_COLUMNS, "put_id", "put_ts")
    merged = upsert_by_key(target, incoming, "product_id", order=["put_ts", "put_id"])
    merged.write.mode("errorifexists").parquet(out_path)
    return out_path


def product_put_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table after applying every incoming put to the bulk-loaded items."""
    puts = read_table(spark, tables_dir, "product_puts")
    out = work_dir(spark, "product_table")
    apply_puts(product_bulk_load(spark), puts, f"{out}/product", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/product")


def encode_tagged_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct put rendered as a type-tagged key-value item."""
    puts = dedup_puts(read_table(spark, tables_dir, "product_puts"))
    return encode_items(puts, "put_id", PRODUCT_COLUMNS)


def latest_puts(puts: DataFrame) -> DataFrame:
    """The put with the latest ``put_ts`` of each product, ties to the larger ``put_id``."""
    row = F.struct(*[F.col(c) for c in puts.columns])
    known = puts.where(F.col("product_id").isNotNull()).groupBy(F.col("product_id").alias("_k"))
    return known.agg(F.max_by(row, F.struct("put_ts", "put_id", row)).alias("row")).select("row.*")


def product_items(products: DataFrame) -> DataFrame:
    """(product_id, item) in the store's form, where the name's attribute is ``Name``."""
    attributes = ["Name" if c == "name" else c for c in PRODUCT_COLUMNS]
    return encode_items(products.withColumnRenamed("name", "Name"), "product_id", attributes)


def export_products(generated: DataFrame, puts: DataFrame, store: str, quarantine_path: str,
                    batch_size: int = 10_000) -> DataFrame:
    """Load ``generated`` products into the item store, then the latest put of each product.

    Puts without a product id are written to ``quarantine_path``. Returns the store read back,
    after checking that it holds exactly what was sent; a missing, surplus or changed item
    raises :class:`~lakeward.sources.item_store.ItemsDiffer`.
    """
    puts.where(F.col("product_id").isNull()).write.mode("errorifexists").parquet(quarantine_path)
    first, later = product_items(generated), product_items(latest_puts(puts))
    for items in (first, later):
        store_items(items, store, batch_size)
    stored = stored_items(generated.sparkSession, store, "product_id")
    check_stored(first.join(later, "product_id", "left_anti").unionByName(later), stored, "product_id")
    return stored


def product_item_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed item store after the bulk load and every incoming put."""
    out = work_dir(spark, "product_items")
    puts = read_table(spark, tables_dir, "product_puts")
    return export_products(generate_products(spark, *PRODUCT_RANGE), puts, f"{out}/store", f"{out}/quarantine")


PUT_APPLY_SQL = """
WITH w AS (
  SELECT product_id, version, pro_ver, name, order_id, put_id,
         row_number() OVER (PARTITION BY product_id ORDER BY put_ts DESC, put_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM product_puts) WHERE product_id IS NOT NULL),
t AS (
  SELECT i AS product_id, CAST(23 AS BIGINT) AS version, i AS pro_ver,
         'Testname this is for test' AS name, i + 10 AS order_id, CAST(NULL AS BIGINT) AS put_id
  FROM range(100, 1000000) r(i))
SELECT product_id, version, pro_ver, name, order_id, put_id FROM w WHERE rn = 1
UNION ALL
SELECT * FROM t WHERE product_id NOT IN (SELECT product_id FROM w)
"""

TAGGED_ITEMS_SQL = """
SELECT put_id, '{' || concat_ws(',',
    CASE WHEN product_id IS NOT NULL THEN '"product_id":{"N":"' || product_id || '"}' END,
    CASE WHEN version IS NOT NULL THEN '"version":{"N":"' || version || '"}' END,
    CASE WHEN pro_ver IS NOT NULL THEN '"pro_ver":{"N":"' || pro_ver || '"}' END,
    CASE WHEN name IS NOT NULL THEN '"name":{"S":' || to_json(name) || '}' END,
    CASE WHEN order_id IS NOT NULL THEN '"order_id":{"N":"' || order_id || '"}' END) || '}' AS item
FROM (SELECT DISTINCT put_id, product_id, version, pro_ver, name, order_id FROM product_puts)
"""

PRODUCT_STORE_SQL = f"""
SELECT product_id, '{{' || concat_ws(',',
    '"product_id":{{"N":"' || product_id || '"}}',
    CASE WHEN version IS NOT NULL THEN '"version":{{"N":"' || version || '"}}' END,
    CASE WHEN pro_ver IS NOT NULL THEN '"pro_ver":{{"N":"' || pro_ver || '"}}' END,
    CASE WHEN name IS NOT NULL THEN '"Name":{{"S":' || to_json(name) || '}}' END,
    CASE WHEN order_id IS NOT NULL THEN '"order_id":{{"N":"' || order_id || '"}}' END) || '}}' AS item
FROM ({PUT_APPLY_SQL})
"""

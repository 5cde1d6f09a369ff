"""Row-by-row comparison of written copies with their source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.digests import row_digest
from lakeward.sources.catalog import quote_ident


def reconcile_copy(source: DataFrame, copy: DataFrame, key: str, table: str) -> DataFrame:
    """Partitions of ``copy`` whose rows differ from those of ``source``.

    Rows are matched one to one: a row that stands three times in the source and twice in the
    copy is missing once. Two rows match if all columns of the source are equal; in the partition
    column ``key`` null and empty text are the same, since folders cannot tell them apart. Returns
    table_name, part_value, source_rows, copy_rows, missing and extra for partitions with a
    difference, so a faultless copy gives no rows.

    Only digests are shuffled, and equal rows are counted before that, so neither wide rows
    nor a hot partition or row weigh on one task.
    """
    def counted(df: DataFrame, side: str) -> DataFrame:
        other = "copy" if side == "source" else "source"
        df = df.select(*[F.col(quote_ident(f.name)).cast(f.dataType).alias(f.name) for f in source.schema.fields])
        value = F.nullif(F.col(quote_ident(key)).cast("string"), F.lit(""))
        return df.withColumn(key, value).transform(lambda d: d.select(
            F.col(quote_ident(key)).alias("part_value"), row_digest(d).alias("row"),
            F.lit(1).alias(side), F.lit(0).alias(other)))

    rows = counted(source, "source").unionByName(counted(copy, "copy"))
    matched = rows.groupBy("part_value", "row").agg(F.sum("source").alias("s"), F.sum("copy").alias("c"))
    return matched.groupBy("part_value").agg(
        F.sum("s").alias("source_rows"), F.sum("c").alias("copy_rows"),
        F.sum(F.greatest(F.col("s") - F.col("c"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("c") - F.col("s"), F.lit(0))).alias("extra"),
    ).where("missing > 0 or extra > 0").select(F.lit(table).alias("table_name"), "*")

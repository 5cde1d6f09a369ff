"""Digests of whole rows, for comparing copies of tables without moving their contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.sources.catalog import quote_ident


def _parts(value: Column, dtype: T.DataType) -> list[Column]:
    """``value`` as hashable columns that tell nulls from other values at every depth."""
    if isinstance(dtype, T.StructType):
        return [value.isNull(), *[p for f in dtype.fields for p in _parts(value.getField(f.name), f.dataType)]]
    if isinstance(dtype, T.ArrayType):
        return [value.isNull(), F.size(value), F.transform(value, lambda x: F.struct(*_parts(x, dtype.elementType)))]
    if isinstance(dtype, T.MapType):
        entry = T.StructType([T.StructField("key", dtype.keyType), T.StructField("value", dtype.valueType)])
        return _parts(F.array_sort(F.map_entries(value), lambda a, b: F.when(a["key"] < b["key"], -1).when(
            a["key"] > b["key"], 1).otherwise(0)), T.ArrayType(entry))
    return [value.isNull(), value]


def row_digest(df: DataFrame) -> Column:
    """128 bits that are equal for rows equal in every column of ``df``, null equal to null.

    Columns count in the order of their names, so copies may store them in another order.
    """
    fields = sorted(df.schema.fields, key=lambda f: f.name.lower())
    parts = [p for f in fields for p in _parts(F.col(quote_ident(f.name)), f.dataType)]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))

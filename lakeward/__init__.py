"""lakeward: data-lake table upkeep on Spark.

Rewrites catalog tables as partitioned Parquet (replacing the previous output or as dated
snapshots), publishes a table over the newest snapshot, registers written datasets in the
catalog, counts the rows of every catalog table, converts trees of JSON files to Parquet,
and loads keyed items. Everything runs through the public DataFrame, SQL and Catalog APIs.
"""

__version__ = "0.1.0"

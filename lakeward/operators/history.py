"""Dated full copies of a table collapsed into one history with validity periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward import fs
from lakeward.functions.digests import row_digest
from lakeward.operators.partitioning import SNAPSHOT_COLUMN, PartitionSpecError
from lakeward.sources.catalog import quote_ident


class HistoryError(RuntimeError):
    """The history does not reproduce every snapshot; the message names the days."""


def snapshot_days(spark: SparkSession, table_root: str, date_column: str = SNAPSHOT_COLUMN) -> list[dt.date]:
    """The days that ``table_root`` holds a snapshot of, oldest first; empty ones too."""
    names = [e.name.split("=", 1) for e in fs.list_dir(spark, table_root) if e.is_dir and e.name.startswith(date_column + "=")]
    return sorted(dt.date.fromisoformat(day) for _, day in names)


def merge_snapshots(snapshots: DataFrame, days: list[dt.date], date_column: str = SNAPSHOT_COLUMN) -> DataFrame:
    """One row per row of ``snapshots`` and longest run of successive ``days`` that hold it.

    Adds valid_from, the first day of the run, and valid_to, the first day after it, null if the
    run lasts to the newest day. A row that changes, or is absent for a day, starts a new period
    when it comes back. Rows are spread by their whole contents, so a key with many versions is
    not one task, and there are at most as many equal rows as days.
    """
    columns = [c for c in snapshots.columns if c != date_column]
    if {"valid_from", "valid_to"} & {c.lower() for c in columns}:
        raise PartitionSpecError("the table has its own column valid_from or valid_to")
    spark = snapshots.sparkSession
    calendar = spark.createDataFrame(list(enumerate(days)), "__nth int, __day date")
    own = [F.col(quote_ident(c)) for c in columns]
    numbered = snapshots.join(F.broadcast(calendar), F.col(quote_ident(date_column)) == F.col("__day")).select(*own, "__nth")
    same = Window.partitionBy(*own).orderBy("__nth")
    # Successive days and their rank grow together, so their difference names the run.
    runs = numbered.withColumn("__run", F.col("__nth") - F.dense_rank().over(same))
    periods = runs.groupBy(*own, "__run").agg(F.min("__nth").alias("__first"), (F.max("__nth") + 1).alias("__next"))
    day = F.array(*[F.lit(d) for d in days])
    return periods.select(*own, F.get(day, F.col("__first")).alias("valid_from"), F.get(day, F.col("__next")).alias("valid_to"))


def check_history(history: DataFrame, snapshots: DataFrame, days: list[dt.date], date_column: str = SNAPSHOT_COLUMN) -> None:
    """Raise unless the rows valid on each day are exactly that day's snapshot.

    Both sides are reduced to a row count and the sums of two row digests per day, which
    needs no shuffle of rows. A snapshot that holds a row twice fails, too.
    """
    def totals(df: DataFrame) -> DataFrame:
        digest = row_digest(df.drop("__day"))
        whole = lambda half: F.sum(F.col(f"__digest.{half}").cast("decimal(20,0)"))
        return df.select("__day", digest.alias("__digest")).groupBy("__day").agg(F.count(F.lit(1)), whole("a"), whole("b"))

    on = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    back = totals(history.withColumn("__day", F.explode(on)).drop("valid_from", "valid_to"))
    stored = totals(snapshots.withColumnRenamed(date_column, "__day"))
    wrong = back.exceptAll(stored).union(stored.exceptAll(back))
    found = sorted({str(r[0]) for r in wrong.select("__day").collect()})
    if found:
        raise HistoryError(f"the history does not reproduce the snapshots of {', '.join(found)}")


def write_history(snapshots: DataFrame, days: list[dt.date], target: str, date_column: str = SNAPSHOT_COLUMN) -> DataFrame:
    """Write the history of ``snapshots`` to the new folder ``target`` and read it back.

    ``snapshots`` is a table with all ``days``, such as a registered one. The written history is
    checked against every snapshot before it is returned.
    """
    merge_snapshots(snapshots, days, date_column).write.parquet(target)
    history = snapshots.sparkSession.read.parquet(target)
    check_history(history, snapshots, days, date_column)
    return history

"""Bounded samples of different texts to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def draw_texts(texts: DataFrame, labelled: DataFrame, label: str, count: int) -> DataFrame:
    """(text, label) of ``count`` different texts of each label, or of all if there are fewer.

    ``labelled`` has the label and text_key of every labelled row, ``texts`` the text and
    text_key. Copies of a text count once. Those with the lowest hashes are drawn, so the
    same rows always give the same sample.
    """
    different = labelled.select(label, "text_key").distinct()
    place = F.pmod(F.xxhash64("text_key"), F.lit(1 << 40))
    # About twice the number goes on to be ranked, however many texts a label has.
    share = different.groupBy(label).agg((F.lit(2.0 * count + 100) / F.count(F.lit(1)) * (1 << 40)).alias("share"))
    own = Window.partitionBy(label).orderBy(place, "text_key")
    drawn = (
        different.join(F.broadcast(share), label).where(place < F.col("share"))
        .withColumn("nth", F.row_number().over(own)).where(F.col("nth") <= count).select(label, "text_key")
    )
    found = texts.select("text", "text_key").join(F.broadcast(drawn), "text_key")
    return found.groupBy(label, "text_key").agg(F.first("text").alias("text")).orderBy("text_key", label).select("text", label)

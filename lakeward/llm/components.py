"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a long, b long) to one node of its component.

    Each round merges every node into its lowest neighbour, under an order that is hashed
    anew each round, so a constant share of the nodes goes away whatever the graph's shape
    (a fixed order would take one round per node on a chain). Minima are aggregated before
    the shuffle, so a node with very many links is no burden to one task. Returns (node,
    root); an empty link table gives an empty result.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select("a", "b").checkpoint()
    labels, step = None, 0
    while not links.isEmpty():
        step += 1
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("r"), F.col(c).alias("n"))
        both = links.select("a", "b").union(links.select("b", "a"))
        moves = (
            both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("low"))
            .select("node", F.least(rank("node"), "low")["n"].alias("into"))
            .checkpoint()
        )
        if labels is None:
            labels = moves.select("node", F.col("into").alias("root"))
        else:
            labels = (
                labels.join(moves.withColumnRenamed("node", "root"), "root", "left")
                .select(labels["node"], F.coalesce("into", "root").alias("root"))
                .checkpoint()
            )
        links = (
            links.join(moves.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct().checkpoint()
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels

"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.session import new_table_path, write_table


def flatter(parent: DataFrame) -> DataFrame:
    """One round: a forest (``node``, ``root``) with the same components and shorter paths.

    Both sides of its joins grow with the graph, so neither is broadcast.
    """
    both = parent.union(parent.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    large = (both.join(least.hint("merge"), "node").filter("root > node")
             .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
    least = large.groupBy("node").agg(F.min("root").alias("least"))
    return (large.join(least.hint("merge"), "node").filter("root <> least").select(F.col("root").alias("node"), "least")
            .union(least).distinct().withColumnRenamed("least", "root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it can reach) for every node of ``edges`` (``a``, ``b``).

    Works by alternating stars: each node's larger neighbours move to the least node around it,
    then its smaller neighbours do. The forest gets flat in few rounds even for
    long chains. Each round is written to the shared folder. Loops and repeated edges do no harm.
    """
    spark = edges.sparkSession
    parent = (edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
              .distinct())
    parent = write_table(parent, new_table_path(spark, "stars"))
    state = None
    while True:
        parent = write_table(flatter(parent), new_table_path(spark, "stars"))
        previous, state = state, parent.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == previous:
            return parent.union(parent.select("root", "root").distinct())

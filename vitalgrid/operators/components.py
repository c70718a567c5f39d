"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, save: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()) -> DataFrame:
    """Each linked ``node`` with the smallest one that it is connected to, ``root``; roots have no row.

    ``links`` has two columns of ids, different in each row.  Each round links
    all neighbours of a node to the smallest one, first those above the node,
    then those below it; long chains shrink by a factor each time.  ``save``
    stores a table and returns it as read back, by default in the checkpoint folder.
    """
    x, y = links.columns
    edges = links.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = save(both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = save(edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
        # Done when every node has one link at most to a smaller one, which has none itself.
        ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end"))
        open_end = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count(F.lit(1)).alias("n")).agg(
            F.max((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("n") > 1)))).first()[0]
        if not open_end:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a`` and ``b``): root is the smallest
    node that it is connected to, itself included.

    Links turn into stars step by step: every node hangs its larger neighbours on its
    smallest one, then every node hangs its smaller neighbours there. Only minima are
    gathered per node, so a node with very many links is no burden, and the number of
    rounds grows with the logarithm of the longest chain. Each round is written once.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        hung = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("root").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("root"))
        links = materialize(hung.join(lowest, "a").select(
            F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("root").alias("b")).union(lowest).distinct())
        # Stars stay as they are: the number of links and their digest then repeat.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now

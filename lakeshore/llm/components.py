"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.skew import join_counted
from lakeshore.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node that
    occurs in ``links`` (columns ``a`` and ``b``, in either order).

    Every round hangs a node's larger neighbours on its smallest one, then does the
    same for the smaller ones. Trees flatten at least by half each time, so the
    rounds grow with the logarithm of the longest chain. Each round is kept in the
    shared checkpoint folder. A node may have a large share of all links: what such
    nodes hang on is sent to their links.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    before = None
    while True:
        # ``b`` is the smaller end. The smallest neighbour of a node is that of its links
        # to smaller ones or, without any, the node itself.
        least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        least = links.groupBy("b").agg(F.count("*").alias("n")).join(least, "b", "left")
        least = least.select("b", "n", F.coalesce("least", "b").alias("least"))
        large = join_counted(links, least, ["b"], links.count()).select("a", F.col("least").alias("b")).distinct().checkpoint()
        least = large.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("least"))
        small = join_counted(large, least, ["a"], large.count()).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = small.where("a > b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select("b", "b").toDF("node", "component").distinct()
            )
        before = state

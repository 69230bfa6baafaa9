"""Connected components of links between numbered nodes, by Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    The large star moves the neighbours above a node, the small star those below it
    and the node itself.  The smallest neighbour comes from partial minima, and a node
    with very many links joins as one row."""
    if large:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: root is the smallest node that links reach.

    links has two columns of one type that sorts.  Large and small stars alternate until nothing moves,
    after about as many rounds as the logarithm of the longest chain.  Each round is
    written to the shared checkpoint folder, so lost executors cost no earlier round.
    Nodes without a link to another node are left out."""
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b")
    links = materialize(_star(links, large=False), "links")
    before = None
    while True:
        links = materialize(_star(_star(links, large=True), large=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state

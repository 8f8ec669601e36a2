"""Connected components of link tables too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import reliable_checkpoint


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links that join separate groups when added one by one; they connect the same nodes."""
    if len(left) < 2:
        return left, right
    parent: dict[int, int] = {}

    def find(x):
        root = x
        while (up := parent.setdefault(root, root)) != root:
            root = up
        while (up := parent[x]) != root:
            parent[x], x = root, up
        return root

    keep = []
    for n, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            keep.append(n)
    return left[keep], right[keep]


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    ``links`` has the long columns a and b, in either order; repeated links and links of a
    node to itself are harmless, links with a null are ignored.  The result has one row
    (node, root) for each node of a proper link; an empty table gives an empty one.

    Distributed union-find in alternating rounds: each larger end of a link is hooked to the
    smallest neighbour of the other end, then the neighbours of each node to the smallest of
    them.  Groups shrink to stars in a number of rounds that grows with the logarithm of
    their size.  A round's table is written to the shared checkpoint folder.
    """
    ends = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = reliable_checkpoint(ends.distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        nearest = (edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "next")
                   .groupBy("node").agg(F.min("next").alias("next"))
                   .select("node", F.least("node", "next").alias("least")))
        large = (edges.join(nearest, edges.low == nearest.node)
                 .select("high", F.col("least").alias("low")).distinct())
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(least, large.high == least.node).select(
            F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
                              F.struct("high", F.col("least").alias("low")))).alias("e")).select("e.*")
        edges = reliable_checkpoint(small.where("high != low").distinct())
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
            .union(edges.select("low", "low").distinct()))

"""Connected components of an edge table by randomised contraction.

Every round lets each node point to the neighbour (or itself) of least random
priority and replaces the edges by edges between those targets.  A constant
share of the nodes goes in each round, so the rounds grow with the logarithm
of the longest chain, and no component is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (columns a, b; bigint).

    All nodes of a component get the same root, which is one of them.  Loops,
    repeated edges and edges in both directions are allowed; edges with a null
    end are ignored.  No edges give an empty table.
    """
    edges = written(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(rounds))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", seed), "b")).alias("best"))
        own = F.struct(F.xxhash64("a", seed), F.col("a").alias("b"))
        target = written(best.select(F.col("a").alias("node"), F.least("best", own)["b"].alias("root")), "targets")
        left = target.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        right = target.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        edges = written(edges.join(left, "a").join(right, "b").where("new_a <> new_b")
                        .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                        .distinct(), "edges")
        rounds.append(target)
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    result = rounds.pop()
    while rounds:
        later = result.select(F.col("node").alias("root"), F.col("root").alias("final"))
        result = rounds.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return result


def spanning_links(n: int, pairs: np.ndarray) -> list[tuple[int, int]]:
    """At most n - 1 links (node, root) that connect what ``pairs`` connect."""
    root = np.arange(n)
    while len(pairs):
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        apart = a != b
        pairs = pairs[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]
    return [(i, int(r)) for i, r in enumerate(root) if i != r]

"""Connected components of links, on one array and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.groups import group_values
from tidemark.llm.lineage import checkpointed


def local_roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node that links (a, b) connect each with, besides those that ``root`` holds."""
    root = np.arange(n) if root is None else root.copy()
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _lowest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node a with its smallest neighbour ``low``, and every link with the ``low`` of its a."""
    return group_values(links, "a", "b", "low", F.min("b"), F.min)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links (a, b).

    Alternates two steps until the links stand still.  Each node first ties
    its larger neighbours, then its smaller ones and itself, to the smallest
    node it knows.  Both keep what is connected, and trees end up one step
    deep after a number of rounds that grows with the logarithm of their
    size.  The neighbours of a very common node are spread over many tasks.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        _, tied = _lowest(links.union(links.select("b", "a")))
        larger = tied.where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        lowest, tied = _lowest(larger)
        links = checkpointed(tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))

"""Connected components of a link table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.common import saved


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of the nodes ``a[i]`` and ``b[i]`` for every i.

    ``labels[x]`` is the smallest known node of the component of x.
    """
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            nearer = labels[labels]
            if (nearer == labels).all():
                break
            labels = nearer


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``, smallest node first.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller neighbours likewise.
    The graph becomes stars around the smallest node of each component in a
    number of rounds that grows with the logarithm of its diameter.  No step
    gathers the neighbours of a node: each is a minimum per node, which is
    aggregated before the shuffle, and a join that Spark splits where a node is
    in very many links.  The links of each round are checkpointed.
    """
    links = saved(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where(F.col("b") != F.col("least"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = saved(small.union(least.select("a", F.col("least").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))

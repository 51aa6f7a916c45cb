"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.storage import written


def _union_find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by one from every node to the least of its group."""
    for frame in frames:
        parent: dict = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in zip(frame["a"], frame["b"]):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        pairs = [(x, root(x)) for x in parent if root(x) != x]
        yield pd.DataFrame(pairs, columns=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: (node, component).

    ``links`` has columns a and b of one sortable type. Union-find shrinks each
    batch of links to a forest. Then every node hands its neighbours to the
    least of them, first the larger ones, then all, until each hangs on its
    component's least node. Rounds grow with the logarithm of the longest path.
    Each round is written, so a lost executor repeats one round at most.
    """
    kind = dict(links.dtypes)["a"]
    edges = written(links.where("a != b").select("a", "b").mapInPandas(_union_find, f"a {kind}, b {kind}"), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        larger = written(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = written(
            larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

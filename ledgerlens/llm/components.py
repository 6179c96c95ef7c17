"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Tie the neighbours of every vertex to the smallest vertex around it.

    With ``keep_larger`` each vertex looks at both ends of its edges and moves
    its larger neighbours; otherwise at its smaller neighbours, and moves those and itself.
    """
    around = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if keep_larger:
        around = around.unionByName(around.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = around.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("u", "m").alias("m"))
    tied = around.join(centre, F.col("u") == F.col("c"))
    moved = tied.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")) if keep_larger else (
        tied.select(F.col("v").alias("a"), F.col("m").alias("b")).union(centre.select("c", "m"))
    )
    return moved.filter("a != b").distinct()


def components(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """(vertex, component) for every vertex of the links (a, b); a component is named by its smallest vertex.

    Edges are turned into stars around ever smaller vertices until nothing
    changes, after a number of rounds that grows with the logarithm of the longest
    chain. Every round keeps at most as many edges as there are links.
    """
    edges, before = links.select("a", "b").filter("a != b").distinct().checkpoint(), None
    for _ in range(most_rounds):
        state = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        edges, before = _stars(_stars(edges, True), False).checkpoint(), state
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")

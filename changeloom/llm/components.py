"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.tables import stage


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node of their star: only larger ones (large), or all up to the centre (small)."""
    if large:
        arms = edges.union(edges.select(F.col("low"), F.col("high")).toDF("high", "low")).toDF("node", "other")
    else:
        arms = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = arms.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    linked = arms.join(least, "node")
    if large:
        pairs = linked.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        pairs = linked.select(F.explode(F.array("node", "other")).alias("high"), F.col("least").alias("low"))
    return pairs.where("high <> low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: columns (node, root).

    `edges` has two bigint columns; direction, repeats and self-links don't
    matter. Each pass is staged in the shared folder, and the number of passes
    grows with the logarithm of the longest chain. No part of the graph is
    held by the driver, and a hub's links are joined, not gathered. An empty
    table gives an empty result.
    """
    a, b = edges.columns
    current = stage(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    mark = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                current.select("low", "low").distinct()
            )
        mark = now
        current = stage(_stars(_stars(current, large=True), large=False), "links")

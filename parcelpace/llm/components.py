"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.frames import stored
from parcelpace.storage.scratch import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``input_edges`` has two columns of node ids. The algorithm takes a logarithmic number of steps,
    each an aggregation and a join, so no task holds a whole component or adjacency list.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = stored(edges.filter(F.col("node") != F.col("root")).distinct(), scratch)
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), scratch)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        edges.join(_min_neighbours(edges), "node")
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("least").alias("root"),
        )
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", F.lit(1).alias("up")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("up") > 0) & (F.col("n") > 1)).count() == 0

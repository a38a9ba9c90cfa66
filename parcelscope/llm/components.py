"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``): the smallest node
    that it is connected with. Self-links are allowed and keep a node in the result.

    Each round points the neighbours of a node at the smallest among them, first the larger
    neighbours, then the smaller ones with the node itself, until every component is a star
    around its smallest node. Paths shrink by half or more per round.
    """
    given = written(_ordered(links), "links")
    edges = given.where("a != b")
    while not _only_stars(edges):
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = written(_ordered(larger.where("a != b")), "links")
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = smaller.union(smallest.select("a", F.col("m").alias("b"))).where("a != b")
        edges = written(_ordered(smaller), "links")
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    return nodes.join(edges, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("root"))


def unconnected(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """``a, b, root_a, root_b`` for those ``pairs`` whose nodes have different roots in ``found``."""
    start = found.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    end = found.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    return pairs.join(start, "a").join(end, "b").where("root_a != root_b")


def merged_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (``node, root``) after further ``links`` between its nodes.

    Only links between different components count, so the graph to solve is one of
    components, which shrinks as more of them are joined.
    """
    between = unconnected(links, found).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    joined = connected_components(between).select(F.col("node").alias("_old"), F.col("root").alias("_new"))
    return found.join(joined, F.col("root") == F.col("_old"), "left").select(
        "node", F.coalesce("_new", "root").alias("root")
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether each larger node has one link and none of them is the smaller node of another."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("larger"), F.lit(0).alias("smaller")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("node").agg(F.sum("larger").alias("larger"), F.max("smaller").alias("smaller"))
    return counts.where("larger > 1 or larger = 1 and smaller = 1").isEmpty()

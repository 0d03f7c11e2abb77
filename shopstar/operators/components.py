"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import shared_dir

PARTITION_LINKS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node it can reach.

    Alternates two steps until every node links to its component's smallest one.
    The first links each node's larger neighbours to the smallest one around it,
    the second its smaller neighbours; both keep the graph connected and halve its
    depth, so long chains end after few rounds. Only minima are grouped, never a
    node's neighbours.
    """
    shared_dir(links.sparkSession)  # names the checkpoint folder
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while not _are_stars(down):
        down = down.coalesce(1 + down.count() // PARTITION_LINKS)
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _are_stars(down: DataFrame) -> bool:
    """Whether every node has at most one smaller neighbour, and none of those has one itself."""
    ends = down.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
    ends = ends.unionByName(down.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.where("below + above > 1 and below > 0").isEmpty()

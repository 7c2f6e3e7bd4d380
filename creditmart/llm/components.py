"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the lowest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    return (
        both.join(lowest, both["high"] == lowest["node"])
        .where("low > high")
        .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    )


def _lower_neighbours(links: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    lowest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, links["high"] == lowest["node"]).where("low != lowest")
    return moved.select(F.col("low").alias("high"), F.col("lowest").alias("low")).unionByName(
        lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low"))
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: columns ``node``, ``root``.

    Alternates two star contractions until the links no longer change, which
    takes a number of passes logarithmic in the longest path.  Nodes are
    integers.  Links of a node to itself and links with a NULL end are
    ignored; a table without links gives no rows.
    """
    links = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
    )
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = state
        links = stored(_lower_neighbours(_lowest_neighbours(links)).distinct(), "links")

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm.tables import saved


def _signature(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for the linked nodes.

    ``links`` holds pairs ``a``, ``b`` of BIGINT nodes, in any order, repeats
    and self-links included; nodes without a link to another are left out.

    Each round hangs every node's larger neighbours under its smallest
    neighbour, then its smaller ones too (the large-star and small-star steps
    of Kiveris et al., 2014), until nothing changes: a few rounds even for long
    chains. Minima are combined before each shuffle, so a node with very many
    links costs no more than its rows.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = saved(links.distinct(), "component_links")
    seen = _signature(links)
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.union(lowest).distinct(), "component_links")
        before, seen = seen, _signature(links)
        if seen == before:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())

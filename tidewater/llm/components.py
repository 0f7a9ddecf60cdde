"""Connected components of links between numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """For every id in the links (columns a and b) the smallest id it can reach: id, component_id.

    Each step ties all larger neighbours of an id to its smallest neighbour, then all smaller ones, and
    ends when nothing changes; the number of steps grows with the logarithm of the longest chain.
    Minima are combined before the shuffle and joined back, so an id with very many links is no
    single task's work.
    """
    edges = stored(_tidy(links.select("a", "b")), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _to_smallest(_tidy(larger))
        edges = stored(_tidy(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smaller.select("a", F.col("low").alias("b")))), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return found.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links with the smallest id among a and its neighbours."""
    lows = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(lows, "a")

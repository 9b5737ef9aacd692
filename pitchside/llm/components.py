"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import saved


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours, either the larger or the smaller ones, to the smallest of them."""
    if larger:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = both.join(smallest, "u")
    out = linked.filter("v > u").select("v", "m") if larger else linked.select("v", "m").unionByName(
        smallest.select(F.col("u").alias("v"), "m")
    )
    return out.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (u, v); a component is named by its smallest id.

    Alternates the two star steps until each component is a star around its smallest node, which
    takes a number of rounds that grows with the logarithm of the size.  Each round groups and joins
    edges; no task or driver holds a component.
    """
    edges = saved(edges.filter("u != v").select("u", "v").distinct(), "edges")
    before = None
    while True:
        edges = saved(_toward_smallest(_toward_smallest(edges, larger=True), larger=False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )

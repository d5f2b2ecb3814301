"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.plans.workspace import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself.

    ``links`` holds each link once, as (a, b) with a > b.
    """
    around = links.union(links.select("b", "a")) if larger else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("hub"))
    joined = around.join(least, "a")
    moved = joined.where("b > a") if larger else joined.where("b != hub")
    moved = moved.select(F.col("b").alias("a"), F.col("hub").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", "hub"))
    return moved.where("a != b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); a component is named
    by its smallest node. Rounds grow with the logarithm of the longest path."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(spark, links, "components"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = materialize(spark, _star(_star(links, larger=True), larger=False), "components")
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

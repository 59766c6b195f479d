"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in links (a, b); the smallest id names it.

    Large-star and small-star steps in turn tie each id to the smallest one that
    its neighbours know of, until nothing changes.  Each step works on the links
    alone, which never become more; they are checkpointed, so a lost executor
    costs one step.
    """
    checkpoint_root(links.sparkSession)

    def star(edges: DataFrame, large: bool) -> DataFrame:
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = edges.select(F.explode(ends).alias("e")).select("e.a", "e.b") if large else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        tied = both.join(least, "a")
        moved = tied.where("b > a") if large else tied
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not large:
            out = out.unionByName(least.select("a", F.col("least").alias("b")))
        return out.where("a <> b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = star(star(edges, large=True), large=False).checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )

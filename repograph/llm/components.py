"""Connected components of a graph given as links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each vertex of ``links`` (a, b: bigint).

    Alternates two star steps: every larger neighbour, then every smaller one, is
    linked to the vertex's least neighbour.  The links end as stars around each
    component's smallest member.  Returns (id, component_id), one row per vertex
    that has a link to another; links with a null end or to itself say nothing."""

    def state(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def step(stars: DataFrame, larger: bool) -> DataFrame:
        ends = stars.select(F.col("a").alias("v"), F.col("b").alias("n"))
        around = ends.unionByName(stars.select(F.col("b").alias("v"), F.col("a").alias("n"))) if larger else ends
        least = around.groupBy("v").agg(F.min("n").alias("m")).select(F.col("v").alias("u"), F.least("u", "m").alias("m"))
        # Stored, so that Spark may split the join at a vertex with very many links.
        least = saved(least, "least")
        joined = around.join(least, F.col("v") == F.col("u"))
        if larger:
            moved = joined.filter(F.col("n") > F.col("v")).select(F.col("n").alias("a"), F.col("m").alias("b"))
        else:
            itself = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
            moved = joined.select(F.col("n").alias("a"), F.col("m").alias("b")).unionByName(itself)
        return saved(moved.filter("a <> b").distinct(), "links")

    # From here on a link runs from its larger end a to its smaller end b.
    stars = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(stars)
    while before[0]:
        stars = step(step(stars, larger=True), larger=False)
        after = state(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)

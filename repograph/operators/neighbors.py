"""Incoming neighbours of repositories and their ranking.

A repository's neighbours are the vertices with an edge *into* it: repos for
the repo network, developers for the developer network.  Centres are repository
*names*, so every vertex bearing a name contributes its incoming edges to that
name's ranking.  Rows are ranked per centre by falling weight with a total
tie-break order (neighbour name, neighbour id, centre id), so any two engines
agree on which rows make a top-k cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repograph.operators.prefilter import likely_joined
from repograph.session import shared_folder
from repograph.sources.graph import Graph

# The order that numbers a centre's neighbour rows: heaviest first, then a
# total tie-break so results never depend on partitioning.


def neighbor_order() -> list[Column]:
    return [
        F.col("w").desc_nulls_last(),
        F.col("name").asc(),
        F.col("neighbor_id").asc(),
        F.col("center_id").asc(),
    ]


def center_vertices(graph: Graph, seeds: DataFrame | None = None) -> DataFrame:
    """Repository vertices that serve as centres: ``center_id, center, self_inf``.

    With ``seeds`` (a DataFrame with a ``center`` name column) only vertices
    bearing one of those names exactly are kept; without, every repository is
    a centre.
    """
    repos = graph.repos
    if seeds is not None:
        wanted = seeds.select(F.col("center").alias("repo_name")).where(F.col("repo_name").isNotNull())
        repos = repos.join(wanted, "repo_name", "left_semi")
    return repos.select(
        F.col("id").alias("center_id"),
        F.col("repo_name").alias("center"),
        F.col("influence").alias("self_inf"),
    )


def _edges_between(graph: Graph, centers: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Edges ``src, dst, w`` that hold all those from ``neighbors`` into ``centers``, and few others."""
    edges = graph.relationships.select("src", "dst", F.col("weight").alias("w"))
    edges = likely_joined(edges, ["dst"], centers.select("center_id"), graph.repos.count())
    return likely_joined(edges, ["src"], neighbors.select("neighbor_id"), neighbors.count())


def repo_in_neighbors(graph: Graph, seeds: DataFrame | None = None) -> DataFrame:
    """Every repo->repo edge into every centre name, with the influence of both ends.

    Columns: ``center, center_id, name, neighbor_id, self_inf, inf, w``.  One row
    per matching edge row: parallel edges, repeated rows and self-loops each
    give a row; edges leaving the centre give none.
    """
    centers = center_vertices(graph, seeds)
    neighbors = graph.repos.select(
        F.col("id").alias("neighbor_id"),
        F.col("repo_name").alias("name"),
        F.col("influence").alias("inf"),
    )
    edges = _edges_between(graph, centers, neighbors)
    return (
        edges.join(centers, edges.dst == centers.center_id)
        .join(neighbors, edges.src == neighbors.neighbor_id)
        .select("center", "center_id", "name", "neighbor_id", "self_inf", "inf", "w")
    )


def actor_in_neighbors(graph: Graph, seeds: DataFrame | None = None) -> DataFrame:
    """Every developer->repo edge into every centre name, with the developer's login.

    Columns: ``center, center_id, name, neighbor_id, w``.
    """
    centers = center_vertices(graph, seeds).drop("self_inf")
    neighbors = graph.actors.select(F.col("id").alias("neighbor_id"), F.col("actor_login").alias("name"))
    edges = _edges_between(graph, centers, neighbors)
    return (
        edges.join(centers, edges.dst == centers.center_id)
        .join(neighbors, edges.src == neighbors.neighbor_id)
        .select("center", "center_id", "name", "neighbor_id", "w")
    )


def top_k_neighbors(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` first rows of each centre in neighbour order, numbered ``rk = 1..``.

    The rank filter sits directly on the window so that Spark plans a partial
    per-partition group limit before the shuffle: a centre that receives a
    large share of all edges sends at most ``k`` rows per map task.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    window = Window.partitionBy("center").orderBy(*neighbor_order())
    return rows.withColumn("rk", F.row_number().over(window)).where(F.col("rk") <= F.lit(k))


def number_all_neighbors(rows: DataFrame) -> DataFrame:
    """Number *every* row of each centre in neighbour order, with no limit.

    A window partitioned by centre would put all rows of a heavily targeted
    repository into a single task.  Instead the rows are range-partitioned on
    (centre, order keys), which splits a hot centre over several partitions;
    each partition counts its rows per centre, a small window over those
    per-partition counts gives each centre segment its offset, and a row's
    rank is its offset plus its position inside the segment.

    Positions are read twice (for the counts and for the ranks), so the
    ordered rows are checkpointed: every reader, and any task re-run after a
    lost executor, then sees the same rows in the same partition and order.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("center").asc()] + neighbor_order()
    # The row position spreads even identical copies of one edge over partitions.
    placed = rows.withColumn("_row", F.monotonically_increasing_id())
    ordered = placed.repartitionByRange(partitions, *order, "_row").sortWithinPartitions(*order).drop("_row").checkpoint()
    indexed = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    segments = indexed.groupBy("_part", "center").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("center").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (
        indexed.join(offsets.drop("_rows"), ["_part", "center"])
        .withColumn("rk", (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int"))
        .drop("_part", "_pos", "_first", "_before")
    )


def top_k_cut_ties(rows: DataFrame, k: int, kind: str) -> DataFrame:
    """Centres whose top-``k`` cut falls inside a group of equal weights.

    A centre qualifies when its rows at ranks ``k`` and ``k + 1`` both exist and
    weigh the same.  ``tied_rows`` counts all its rows of that weight and
    ``inside`` those ranked ``<= k``.  The number of rows of each weight decides all this,
    so the rows are read once, counted before any shuffle by centre, and never ordered by name.
    Only the ``k`` heaviest weights of a centre can hold its cut.
    """
    weights = rows.groupBy("center", "w").agg(F.count(F.lit(1)).alias("tied_rows"))
    heaviest = Window.partitionBy("center").orderBy(F.col("w").desc_nulls_last())
    first = weights.withColumn("_place", F.row_number().over(heaviest)).where(F.col("_place") <= F.lit(k))
    up_to = F.sum("tied_rows").over(heaviest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.col("_up_to") - F.col("tied_rows")
    return (
        first.withColumn("_up_to", up_to)
        .where(F.col("w").isNotNull() & F.col("center").isNotNull() & (before < k) & (F.col("_up_to") > k))
        .select(F.lit(kind).alias("kind"), "center", "w", "tied_rows", (F.lit(k).cast("bigint") - before).alias("inside"))
    )

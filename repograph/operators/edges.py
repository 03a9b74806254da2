"""Edges seen through the vertex tables: labels, names and per-vertex degrees.

The edge table carries no type; an end is a ``repo`` if its id is in
``repos``, an ``actor`` if it is in ``actors`` and ``none`` otherwise (a
deleted vertex).  Ids never appear in both vertex tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.sources.graph import Graph

REPO = "repo"
ACTOR = "actor"
NONE = "none"


def vertex_names(graph: Graph) -> DataFrame:
    """Every vertex with its label and name: ``id, label, name``."""
    return graph.repos.select("id", F.lit(REPO).alias("label"), F.col("repo_name").alias("name")).unionByName(
        graph.actors.select("id", F.lit(ACTOR).alias("label"), F.col("actor_login").alias("name"))
    )


def labelled_edges(graph: Graph) -> DataFrame:
    """Every edge row with the label of each end: ``src, dst, weight, src_label, dst_label``."""
    labels = vertex_names(graph).select("id", "label")
    src = labels.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    dst = labels.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    return (
        graph.relationships.join(src, "src", "left")
        .join(dst, "dst", "left")
        .select(
            "src",
            "dst",
            "weight",
            F.coalesce("src_label", F.lit(NONE)).alias("src_label"),
            F.coalesce("dst_label", F.lit(NONE)).alias("dst_label"),
        )
    )


def typed_edges(graph: Graph) -> DataFrame:
    """Every edge whose ends are both known vertices, projected to names.

    ``kind`` is ``<source label>_<target label>`` ('repo_repo', 'actor_repo',
    'actor_actor' or 'repo_actor'); ``source`` and ``target`` are the repo
    name or login of each end.
    """
    names = vertex_names(graph)
    src = names.select(F.col("id").alias("src"), F.col("label").alias("src_label"), F.col("name").alias("source"))
    dst = names.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"), F.col("name").alias("target"))
    return (
        graph.relationships.join(src, "src")
        .join(dst, "dst")
        .select(F.concat_ws("_", "src_label", "dst_label").alias("kind"), "source", "target", "weight")
    )


def edge_label_counts(labelled: DataFrame) -> DataFrame:
    """Rows and weight per pair of end labels: ``src_label, dst_label, edges, weight_sum``."""
    return labelled.groupBy("src_label", "dst_label").agg(
        F.count(F.lit(1)).alias("edges"), F.sum("weight").alias("weight_sum")
    )


def unknown_end_edges(labelled: DataFrame) -> DataFrame:
    """Edge rows with an end in no vertex table: ``src, dst, weight, src_label, dst_label``."""
    return labelled.where((F.col("src_label") == NONE) | (F.col("dst_label") == NONE))


def repo_in_degree(graph: Graph) -> DataFrame:
    """Incoming edge counts and weight sums of every repository vertex, by source label.

    Edges are reduced to one row per target before meeting ``repos``, so a
    heavily targeted repository costs one row, not its whole in-edge list.
    """
    labels = vertex_names(graph).select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    incoming = graph.relationships.join(labels, "src", "left")
    is_repo = F.col("src_label") == REPO
    is_actor = F.col("src_label") == ACTOR
    per_target = incoming.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.when(is_repo, F.lit(1))).alias("repo_in_edges"),
        F.sum(F.when(is_repo, F.col("weight")).otherwise(F.lit(0.0))).alias("repo_in_weight"),
        F.count(F.when(is_actor, F.lit(1))).alias("actor_in_edges"),
        F.sum(F.when(is_actor, F.col("weight")).otherwise(F.lit(0.0))).alias("actor_in_weight"),
        F.count(F.when(F.col("src_label").isNull(), F.lit(1))).alias("other_in_edges"),
    )
    return graph.repos.join(per_target, "id", "left").select(
        "id",
        "repo_name",
        F.coalesce("repo_in_edges", F.lit(0)).cast("bigint").alias("repo_in_edges"),
        F.coalesce("repo_in_weight", F.lit(0.0)).alias("repo_in_weight"),
        F.coalesce("actor_in_edges", F.lit(0)).cast("bigint").alias("actor_in_edges"),
        F.coalesce("actor_in_weight", F.lit(0.0)).alias("actor_in_weight"),
        F.coalesce("other_in_edges", F.lit(0)).cast("bigint").alias("other_in_edges"),
    )


def shared_vertex_names(graph: Graph) -> DataFrame:
    """Names (repos) and logins (actors) held by two or more vertices of that label.

    Names compare exactly, so names that differ only in case are not merged.
    """
    return (
        vertex_names(graph)
        .groupBy("label", "name")
        .agg(F.count(F.lit(1)).alias("vertices"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("vertices") > 1)
    )

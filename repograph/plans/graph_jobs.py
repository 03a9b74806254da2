"""Jobs that describe and check the graph tables themselves."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from repograph.operators import communities, paths, related, structure
from repograph.operators import edges as E
from repograph.operators import stats as S
from repograph.session import fresh_folder, shared_folder
from repograph.sources.edge_exports import EDGES, edge_table, load_edge_exports
from repograph.sources.graph import Graph, read_graph, table_path
from repograph.sources.layout import write_layout


def typed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge between known vertices, labelled by kind and projected to names."""
    return E.typed_edges(read_graph(spark, folder))


def check_edge_labels(graph: Graph, quarantine_path: str) -> DataFrame:
    """Count edges per pair of end labels, writing edges with an unknown end to ``quarantine_path``.

    The quarantine keeps the edge and its labels so the deleted vertices can
    be traced; the counts still include those rows.  The labelled edges are
    kept for the two passes, and the handful of count rows is checkpointed,
    so the edge table is read and joined once.
    """
    labelled = E.labelled_edges(graph).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        E.unknown_end_edges(labelled).write.mode("errorifexists").parquet(quarantine_path)
        shared_folder(graph.repos.sparkSession)
        return E.edge_label_counts(labelled).checkpoint()
    finally:
        labelled.unpersist()


def edge_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Edges and weight per pair of end labels; edges with an unknown end are set aside."""
    return check_edge_labels(read_graph(spark, folder), fresh_folder(spark, "edge-quarantine"))


def repo_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming edge counts and weights of every repository vertex, by source label."""
    return E.repo_in_degree(read_graph(spark, folder))


def shared_vertex_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names and logins held by more than one vertex."""
    return E.shared_vertex_names(read_graph(spark, folder))


def graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the repo, actor and relationship tables."""
    return S.graph_stats(read_graph(spark, folder))


def graph_stats_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The three graph counts as one record."""
    return S.graph_stats_pivot(S.graph_stats(read_graph(spark, folder)))


def graph_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the graph tables laid out for lookup by name and by edge target."""
    return write_layout(read_graph(spark, folder), fresh_folder(spark, "graph-layout"))


def repos_by_shared_developers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of repositories with developers in common, and how many."""
    return related.repos_by_shared_developers(read_graph(spark, folder))


def edge_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """The graph's edges after loading the dated exports, each replacing the pairs that it holds."""
    table = edge_table(spark, fresh_folder(spark, "edges"))
    table.write(read_graph(spark, folder).relationships, EDGES)
    return load_edge_exports(table, spark.read.parquet(table_path(folder, "edge_dump")))


def repo_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The community of closely related repositories that each belongs to."""
    return communities.repo_communities(read_graph(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deeply each repository and developer is embedded in the graph's dense core."""
    return structure.core_numbers(read_graph(spark, folder))


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each vertex's neighbours are neighbours of each other."""
    return structure.clustering_coefficients(read_graph(spark, folder))


def repo_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest links that still hold the repositories together."""
    return structure.repo_backbone(read_graph(spark, folder))


def influence_reach(spark: SparkSession, folder: str) -> DataFrame:
    """About how many vertices lead to each repository within one, two and three steps."""
    return structure.influence_reach(read_graph(spark, folder))


def mutual_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vertices that all lead to each other, and whether anything leads out of them."""
    return paths.mutual_groups(read_graph(spark, folder).relationships)


def landmark_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How closely every repository is tied to the 30 most influential ones."""
    return paths.landmark_distances(read_graph(spark, folder))

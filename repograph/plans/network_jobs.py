"""Network jobs over a graph folder: each takes ``(spark, folder)``, reads the graph
tables there and returns the answer as a DataFrame.

Seeds are every distinct ``repo_name`` and ``k`` is 30, the size of the
networks the service shows.  The SQL files beside this module state the same
answers in DuckDB SQL and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repograph.operators import networks as N
from repograph.operators import neighbors as NB
from repograph.plans import networks as P
from repograph.sources.edge_dump import coerce_edges
from repograph.sources.graph import read_graph, table_path

K = P.DEFAULT_K
# The repository the single-request lookups ask for.
LOOKUP_CENTER = "quorvane/stackweld"


# --- repo networks -----------------------------------------------------------


def repo_in_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Every incoming repo->repo edge of every repository name, with both influences."""
    return NB.repo_in_neighbors(read_graph(spark, folder))


def neighbor_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every repository's incoming repo rows numbered by falling weight, with no limit."""
    ranked = NB.number_all_neighbors(NB.repo_in_neighbors(read_graph(spark, folder)))
    return ranked.select("center", "rk", "name", "neighbor_id", "center_id", "self_inf", "inf", "w")


def top_related_repos(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 heaviest incoming repo->repo rows of each repository name."""
    parts = P.repo_network_parts(read_graph(spark, folder), None, K)
    return parts.top.select("center", "rk", "name", "self_inf", "inf", "w")


def center_node(spark: SparkSession, folder: str) -> DataFrame:
    """The centre node of each repo network, valued by its own influence."""
    return N.center_node(P.repo_network_parts(read_graph(spark, folder), None, K).groups)


def dedup_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct neighbour names among each repository's top rows, each with its first row."""
    return P.repo_network_parts(read_graph(spark, folder), None, K).dedup


def star_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Centre->neighbour edges of each repo network."""
    return P.repo_network_parts(read_graph(spark, folder), None, K).star


def repo_network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of each repo network: the centre first, then each distinct neighbour."""
    return P.repo_network_parts(read_graph(spark, folder), None, K).nodes


def repo_induced_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Stored edges among each repository's top neighbours that run down the ranking."""
    return P.repo_network_parts(read_graph(spark, folder), None, K).induced


def legacy_name_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Induced repo edges under the legacy guard (rank <= name length + 1)."""
    return P.repo_network_parts(read_graph(spark, folder), None, K, legacy_name_guard=True).induced


def repo_network_edges(spark: SparkSession, folder: str) -> DataFrame:
    """All edges of each repo network in output order: star edges, then induced edges."""
    return P.repo_network_parts(read_graph(spark, folder), None, K).edge_rows()


def repo_network(spark: SparkSession, folder: str) -> DataFrame:
    """Top-30 repo network of every repository name as ordered node and edge arrays."""
    return P.repo_network(read_graph(spark, folder), None, K)


def repo_network_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Top-30 repo network of every repository name under the legacy name-length guard."""
    return P.repo_network(read_graph(spark, folder), None, K, legacy_name_guard=True)


def repo_network_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The repo network of the most requested repository, as a single request."""
    return P.repo_network_lookup(read_graph(spark, folder), LOOKUP_CENTER, K)


def all_repo_network_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Node and edge counts of the repo network of every repository name."""
    return P.all_repo_network_sizes(read_graph(spark, folder), K)


# --- developer networks ------------------------------------------------------


def actor_in_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Every developer->repo edge into every repository name, with the login."""
    return NB.actor_in_neighbors(read_graph(spark, folder))


def top_developers(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 heaviest developer edges into each repository name."""
    return P.developer_network_parts(read_graph(spark, folder), None, K).top.select("center", "rk", "name", "w")


def developer_network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of each developer network: distinct logins by first rank, valued by weight."""
    return P.developer_network_parts(read_graph(spark, folder), None, K).nodes


def actor_induced_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Developer->developer edges among each repository's top developers, down the ranking."""
    return P.developer_network_parts(read_graph(spark, folder), None, K).induced


def developer_network(spark: SparkSession, folder: str) -> DataFrame:
    """Top-30 developer network of every repository name as ordered node and edge arrays."""
    return P.developer_network(read_graph(spark, folder), None, K)


def developer_network_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The developer network of the most requested repository, as a single request."""
    return P.developer_network_lookup(read_graph(spark, folder), LOOKUP_CENTER, K)


def all_developer_network_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Node, ranked-row and edge counts of the developer network of every repository name."""
    return P.all_developer_network_sizes(read_graph(spark, folder), K)


def top_k_cut_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds whose top-30 cut falls inside a group of equal weights, for both kinds."""
    graph = read_graph(spark, folder)
    repo = NB.top_k_cut_ties(NB.repo_in_neighbors(graph), K, "repo")
    developer = NB.top_k_cut_ties(NB.actor_in_neighbors(graph), K, "developer")
    return repo.unionByName(developer)


def network_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes that enter or leave each network when the exported edges are added to the graph."""
    added = coerce_edges(spark.read.parquet(table_path(folder, "edge_dump")))
    return P.network_changes(read_graph(spark, folder), added, K)


def developer_network_edges(spark: SparkSession, folder: str) -> DataFrame:
    """All edges of each developer network in output order, numbered from 1."""
    return P.developer_network_parts(read_graph(spark, folder), None, K).edge_rows()

"""Repository and developer networks for many seeds in one Spark job.

A *repo network* answers "which repositories are most related to this one, and
how are they linked?": the ``k`` heaviest repo->repo edges into the seed, a
node per distinct neighbour valued by its influence, a star edge from the seed
to each neighbour and the stored edges among the neighbours that run down the
ranking.  A *developer network* does the same with the developers pointing at
the seed, valued by edge weight, without a centre node or star edges.

Seeds are repository names.  They default to every ``repo_name``; pass a
DataFrame with a ``center`` column to compute a subset.  The answer for a seed
never depends on which other seeds run with it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.functions.columns import NO_DATA_ERROR
from repograph.functions.columns import legacy_name_guard as legacy_name_guard_column
from repograph.operators import networks as N
from repograph.operators.neighbors import actor_in_neighbors, repo_in_neighbors, top_k_neighbors
from repograph.session import fresh_folder, stored
from repograph.sources.graph import Graph

DEFAULT_K = 30


REPO_ROW_FIELDS = ["rk", "name", "neighbor_id", "center_id", "w", "self_inf", "inf"]
DEVELOPER_ROW_FIELDS = ["rk", "name", "neighbor_id", "center_id", "w"]


def _ranked_groups(rows: DataFrame, k: int, fields: list[str], value_field: str) -> DataFrame:
    """Each centre's top-``k`` rows as one sorted array, written once to the shared folder.

    Every piece of a network (centre, nodes, star edges, ranked pairs) is
    computed from these arrays, which would otherwise repeat the edge scan,
    the joins and the window for each piece.  They are small, at most k rows
    per seed, and stored rows also bound what a lost executor has
    to recompute.
    """
    return N.group_ranked(top_k_neighbors(rows, k), fields, value_field).transform(stored)


def _seed_frame(seeds: DataFrame | None) -> DataFrame | None:
    if seeds is None:
        return None
    return seeds.select("center").distinct()


@dataclass(frozen=True)
class RepoNetworkParts:
    """Pieces of the repo networks of a set of seeds, flat and keyed by ``center``."""

    groups: DataFrame  # center, rows: the ranked rows of each centre
    vertices: DataFrame  # id, name: what the ranked names stand for
    edges: DataFrame  # src, dst, weight: holds every edge among the ranked names
    legacy_name_guard: bool = False

    @cached_property
    def induced(self) -> DataFrame:
        """``center, source, target, weight, source_rk``, searched for only when asked for."""
        return N.induced_edges(self.groups, N.ranked_pairs(self.groups, self.legacy_name_guard), self.vertices, self.edges)

    @property
    def top(self) -> DataFrame:
        """``center, rk, name, neighbor_id, center_id, w, self_inf, inf``."""
        return N.ranked_rows(self.groups)

    @property
    def dedup(self) -> DataFrame:
        """``center, name, first_rk, last_rk, value, w``."""
        return N.dedup_neighbors(self.groups)

    @property
    def nodes(self) -> DataFrame:
        """``center, position, name, value``."""
        return N.repo_network_nodes(self.groups)

    @property
    def star(self) -> DataFrame:
        """``center, source, target, weight, rk``."""
        return N.star_edges(self.groups)

    def nested(self) -> DataFrame:
        """One row per seed: ``center, nodes, edges`` with ordered arrays."""
        return N.assemble_networks(self.groups, self.induced, with_center=True)

    def edge_rows(self) -> DataFrame:
        """All edges in output order: ``center, position, edge_kind, source, target, weight``."""
        return N.network_edge_rows(self.star, self.induced)


def repo_network_parts(
    graph: Graph, seeds: DataFrame | None = None, k: int = DEFAULT_K, legacy_name_guard: bool = False
) -> RepoNetworkParts:
    groups = _ranked_groups(repo_in_neighbors(graph, _seed_frame(seeds)), k, REPO_ROW_FIELDS, "inf")
    return RepoNetworkParts(groups, N.repo_vertices(graph), graph.relationships, legacy_name_guard)


@dataclass(frozen=True)
class DeveloperNetworkParts:
    """Pieces of the developer networks of a set of seeds, flat and keyed by ``center``."""

    groups: DataFrame  # center, rows: the ranked rows of each centre
    vertices: DataFrame  # id, name: what the ranked names stand for
    edges: DataFrame  # src, dst, weight: holds every edge among the ranked names

    @cached_property
    def induced(self) -> DataFrame:
        """``center, source, target, weight, source_rk``, searched for only when asked for."""
        return N.induced_edges(self.groups, N.ranked_pairs(self.groups), self.vertices, self.edges)

    @property
    def top(self) -> DataFrame:
        """``center, rk, name, neighbor_id, center_id, w``."""
        return N.ranked_rows(self.groups)

    @property
    def dedup(self) -> DataFrame:
        """``center, name, first_rk, last_rk, value, w`` (value is the first row's weight)."""
        return N.dedup_neighbors(self.groups)

    @property
    def nodes(self) -> DataFrame:
        """``center, position, name, value``."""
        return N.developer_network_nodes(self.groups)

    def nested(self) -> DataFrame:
        return N.assemble_networks(self.groups, self.induced, with_center=False)

    def edge_rows(self) -> DataFrame:
        return N.network_edge_rows(None, self.induced)


def developer_network_parts(
    graph: Graph, seeds: DataFrame | None = None, k: int = DEFAULT_K
) -> DeveloperNetworkParts:
    groups = _ranked_groups(actor_in_neighbors(graph, _seed_frame(seeds)), k, DEVELOPER_ROW_FIELDS, "w")
    return DeveloperNetworkParts(groups, N.actor_vertices(graph), graph.relationships)


def repo_network(
    graph: Graph, seeds: DataFrame | None = None, k: int = DEFAULT_K, legacy_name_guard: bool = False
) -> DataFrame:
    """Top-``k`` repo network of each seed: ``center, nodes, edges``.

    Seeds without an incoming repo->repo edge have no row; see
    :func:`repograph.operators.requests.missing_seeds` for reporting them.
    """
    return repo_network_parts(graph, seeds, k, legacy_name_guard).nested()


def developer_network(graph: Graph, seeds: DataFrame | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Top-``k`` developer network of each seed: ``center, nodes, edges``."""
    return developer_network_parts(graph, seeds, k).nested()


def network_changes(graph: Graph, added: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Nodes that enter or leave the networks when the edges ``added`` (src, dst, weight) join the
    graph: ``kind, center, name, change, value``.

    Which nodes a network has depends only on the edges into its centre, so only
    centres that an added edge points at are computed.  The top rows afterwards are among the top rows before and
    those of the added edges, so the graph is ranked once and both networks of a centre are compared in place."""
    targets = added.select(F.col("dst").alias("id"))
    touched = graph.repos.join(targets, "id", "left_semi").select(F.col("repo_name").alias("center")).distinct().transform(stored)
    more = Graph(graph.repos, graph.actors, added)
    changes = None
    for kind, neighbors, fields, value, with_center in (
        ("repo", repo_in_neighbors, REPO_ROW_FIELDS, "inf", True),
        ("developer", actor_in_neighbors, DEVELOPER_ROW_FIELDS, "w", False),
    ):
        before, new = (
            top_k_neighbors(neighbors(state, touched), k).withColumn("added", F.lit(is_added)) for state, is_added in ((graph, False), (more, True))
        )
        found = N.changed_nodes(before.unionByName(new), k, fields, value, with_center).select(F.lit(kind).alias("kind"), "center", "name", "change", "value")
        changes = found if changes is None else changes.unionByName(found)
    return changes


def network_lookup(networks: DataFrame, center: str) -> DataFrame:
    """The single-request answer for one seed: its network row with ``error`` null, or one row
    with null arrays and the no-data error.

    ``networks`` should already be computed for just that seed; the answer
    equals the batch answer for it.
    """
    spark = networks.sparkSession
    wanted = spark.createDataFrame([(center,)], "center string")
    return wanted.join(networks, "center", "left").select(
        "center",
        "nodes",
        "edges",
        F.when(F.col("nodes").isNull(), F.lit(NO_DATA_ERROR)).cast("string").alias("error"),
    )


def _stored_ids(ids: DataFrame) -> DataFrame:
    """The distinct ids of ``ids`` as a written table, whose true size Spark knows when it
    chooses how to join them with the edges."""
    spark = ids.sparkSession
    folder = fresh_folder(spark, "lookup-ids")
    ids.select("id").distinct().write.parquet(folder)
    return spark.read.schema("id bigint").parquet(folder)


def edges_touching(edges: DataFrame, ids: DataFrame, *ends: str) -> DataFrame:
    """The ``edges`` whose given ``ends`` (``src``, ``dst`` or both) are all in ``ids`` (id).

    The least and the greatest id bound the Parquet scan, so that edges sorted by
    target are skipped in whole row groups; semi-joins drop the rest.  Each bound is
    a subquery of its own: Spark merges two aggregates over one table into a
    struct, which does not reach the scan.
    """
    least, greatest = (ids.orderBy(order).limit(1).scalar() for order in (F.asc("id"), F.desc("id")))
    for end in ends:
        wanted = ids.select(F.col("id").alias("_end"))
        edges = edges.where(F.col(end).between(least, greatest)).join(wanted, F.col(end) == F.col("_end"), "left_semi")
    return edges


def _edges_into(graph: Graph, center: str) -> Graph:
    """The graph with only the edges into the vertices named ``center``, which decide its ranking."""
    centers = _stored_ids(graph.repos.where(F.col("repo_name") == F.lit(center)))
    return Graph(graph.repos, graph.actors, edges_touching(graph.relationships, centers, "dst"))


def _edges_among_ranked(graph: Graph, groups: DataFrame, vertices: DataFrame) -> DataFrame:
    """The edges among the vertices that bear a ranked name, which hold all induced edges."""
    names = N.ranked_rows(groups).select("name")
    return edges_touching(graph.relationships, _stored_ids(vertices.join(names, "name", "left_semi")), "src", "dst")


def repo_network_lookup(graph: Graph, center: str, k: int = DEFAULT_K, legacy_name_guard: bool = False) -> DataFrame:
    """The repo network of one repository name, or the no-data error.

    Equals the batch answer for that name, but reads only the edges it needs."""
    seeds = graph.repos.sparkSession.createDataFrame([(center,)], "center string")
    groups = _ranked_groups(repo_in_neighbors(_edges_into(graph, center), seeds), k, REPO_ROW_FIELDS, "inf")
    vertices = N.repo_vertices(graph)
    edges = _edges_among_ranked(graph, groups, vertices)
    return network_lookup(RepoNetworkParts(groups, vertices, edges, legacy_name_guard).nested(), center)


def developer_network_lookup(graph: Graph, center: str, k: int = DEFAULT_K) -> DataFrame:
    """The developer network of one repository name, or the no-data error.

    Equals the batch answer for that name, but reads only the edges it needs."""
    seeds = graph.repos.sparkSession.createDataFrame([(center,)], "center string")
    groups = _ranked_groups(actor_in_neighbors(_edges_into(graph, center), seeds), k, DEVELOPER_ROW_FIELDS, "w")
    vertices = N.actor_vertices(graph)
    edges = _edges_among_ranked(graph, groups, vertices)
    return network_lookup(DeveloperNetworkParts(groups, vertices, edges).nested(), center)


def all_repo_network_sizes(graph: Graph, k: int = DEFAULT_K) -> DataFrame:
    """Node, star-edge and induced-edge counts of every repo network, with the legacy
    guard's induced count alongside.

    Node and star counts are array sizes of each centre's ranked rows; only
    the induced edges are counted, with a map-side partial count.  The legacy
    guard only drops pairs by their source row, so its induced edges are the
    induced edges that pass the guard: one induced-edge join serves both counts.
    """
    parts = repo_network_parts(graph, None, k)
    passes = F.when(legacy_name_guard_column("source", "source_rk"), F.lit(1)).otherwise(F.lit(0))
    induced = parts.induced.groupBy("center").agg(
        F.count(F.lit(1)).alias("induced_edges"), F.sum(passes).cast("bigint").alias("legacy_induced_edges")
    )
    return N.repo_network_counts(parts.groups).join(induced, "center", "left").select(
        "center",
        "nodes",
        "star_edges",
        F.coalesce("induced_edges", F.lit(0)).cast("bigint").alias("induced_edges"),
        F.coalesce("legacy_induced_edges", F.lit(0)).cast("bigint").alias("legacy_induced_edges"),
    )


def all_developer_network_sizes(graph: Graph, k: int = DEFAULT_K) -> DataFrame:
    """Node, ranked-row and induced-edge counts of every developer network."""
    parts = developer_network_parts(graph, None, k)
    induced = parts.induced.groupBy("center").agg(F.count(F.lit(1)).alias("induced_edges"))
    return N.developer_network_counts(parts.groups).join(induced, "center", "left").select(
        "center",
        "nodes",
        "ranked_rows",
        F.coalesce("induced_edges", F.lit(0)).cast("bigint").alias("induced_edges"),
    )

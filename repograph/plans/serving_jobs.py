"""Serving networks from the request log, in batches, through the network store.

The request log says which repositories people asked about.  These jobs
answer every logged request in one batch: each distinct seed is computed at
most once, networks are kept in the store so a later run only computes seeds
it has not stored yet, and seeds without data are reported instead of stored.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repograph.functions.columns import DEVELOPER, NO_DATA_ERROR, REPO, network_key
from repograph.operators import related
from repograph.operators import requests as R
from repograph.operators import stats as S
from repograph.plans import networks as P
from repograph.session import fresh_folder, shared_folder
from repograph.sources.graph import Graph, read_graph, table_path
from repograph.sources.network_json import export_networks
from repograph.sources.requests import network_requests, read_requests
from repograph.sources.store import NetworkStore


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_requests(spark, table_path(folder, "network_requests"))


NETWORKS = {REPO: P.repo_network, DEVELOPER: P.developer_network}


def networks_for_seeds(
    graph: Graph, seeds: DataFrame, k: int = P.DEFAULT_K, kinds: Iterable[str] = tuple(NETWORKS)
) -> DataFrame:
    """Networks of ``kind, center`` seeds as store rows: ``key, kind, center, nodes, edges``.

    Only networks of ``kinds`` are computed.  Seeds without a network give no row.
    """
    parts = []
    for kind in kinds:
        build = NETWORKS[kind]
        wanted = seeds.where(F.col("kind") == kind).select("center")
        parts.append(build(graph, wanted, k).withColumn("kind", F.lit(kind)))
    return reduce(DataFrame.unionByName, parts).select(
        network_key("kind", "center").alias("key"), "kind", "center", "nodes", "edges"
    )


def update_store(graph: Graph, store: NetworkStore, seeds: DataFrame, k: int = P.DEFAULT_K) -> None:
    """Compute and append the networks of seeds not stored yet; stored entries are never recomputed.

    The open seeds are found once.  Without any, the graph is not read and nothing
    is committed, and only kinds that have some are computed."""
    shared_folder(store.spark)
    wanted = seeds.where(F.col("kind").isin(*NETWORKS)).select("kind", "center").distinct()
    todo = wanted.join(store.read().select("kind", "center"), ["kind", "center"], "left_anti").checkpoint()
    kinds = sorted(row.kind for row in todo.select("kind").distinct().collect())
    if kinds:
        store.append(networks_for_seeds(graph, todo, k, kinds))


def rebuild_store(graph: Graph, store: NetworkStore, seeds: DataFrame, k: int = P.DEFAULT_K) -> None:
    """Recompute every seed's network on the current graph and replace the whole store at once."""
    store.replace(networks_for_seeds(graph, seeds.select("kind", "center").distinct(), k))


def serve_requests(
    graph: Graph,
    requests: DataFrame,
    kind: str,
    store: NetworkStore,
    export_folder: str | None = None,
    k: int = P.DEFAULT_K,
) -> DataFrame:
    """Answer every logged request of ``kind`` in one batch.

    Returns one row per distinct seed: ``center, requests, error, nodes,
    edges``, with the no-data error where the seed has no network.  New
    networks are appended to ``store``; with ``export_folder`` the served
    networks are also written there as JSON documents.
    """
    seeds = R.request_seeds(requests).where(F.col("kind") == kind)
    update_store(graph, store, seeds, k)
    served = store.read().where(F.col("kind") == kind).join(seeds.select("center"), "center", "left_semi")
    if export_folder is not None:
        export_networks(served, export_folder)
    return seeds.join(served.select("center", "nodes", "edges"), "center", "left").select(
        "center",
        "requests",
        F.when(F.col("nodes").isNull(), F.lit(NO_DATA_ERROR)).cast("string").alias("error"),
        "nodes",
        "edges",
    )


# --- jobs over a folder --------------------------------------------------------


def request_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requested seeds per kind, with request counts and first request time."""
    return R.request_seeds(_requests(spark, folder))


def seed_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested seed name resolved to the repository vertices bearing it exactly."""
    seeds = network_requests(_requests(spark, folder))
    return R.seed_vertices(read_graph(spark, folder), seeds)


def missing_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Requested seeds without a network, with the no-data error."""
    seeds = network_requests(_requests(spark, folder))
    return R.missing_seeds(read_graph(spark, folder), seeds)


def request_cache_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged request marked as served from the store, computed, status or no data."""
    return R.replay_cache(read_graph(spark, folder), _requests(spark, folder))


def _filled_store(spark: SparkSession, folder: str) -> tuple[Graph, NetworkStore]:
    graph = read_graph(spark, folder)
    store = NetworkStore(spark, fresh_folder(spark, "network-store"))
    update_store(graph, store, network_requests(_requests(spark, folder)))
    return graph, store


def network_store_update(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store the networks of all requested seeds, starting from an empty store."""
    return _filled_store(spark, folder)[1].read()


def network_store_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every requested network on the current graph and replace the whole store.

    The store first holds networks computed while every repository was still named with a
    prefix, as after a rename of all; none of those entries may remain."""
    graph = read_graph(spark, folder)
    seeds = network_requests(_requests(spark, folder))
    store = NetworkStore(spark, fresh_folder(spark, "network-store"))
    former = graph.repos.withColumn("repo_name", F.concat(F.lit("former-"), "repo_name"))
    update_store(Graph(former, graph.actors, graph.relationships), store, seeds.withColumn("center", F.concat(F.lit("former-"), "center")))
    rebuild_store(graph, store, seeds)
    return store.read()


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the store in several appends, as a request stream does, and rewrite them as one batch."""
    graph = read_graph(spark, folder)
    seeds = network_requests(_requests(spark, folder))
    store = NetworkStore(spark, fresh_folder(spark, "network-store"))
    for part in range(3):
        update_store(graph, store, seeds.where(F.pmod(F.hash("center"), F.lit(3)) == part))
    store.compact()
    return store.read()


def network_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Node and edge count of every stored network."""
    return S.network_sizes(_filled_store(spark, folder)[1].read())


def graph_status(spark: SparkSession, folder: str) -> DataFrame:
    """Graph counts plus the size of every stored network, as one record."""
    graph, store = _filled_store(spark, folder)
    return S.graph_status(S.graph_stats(graph), S.network_sizes(store.read()))


def network_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored network written as a chart-ready JSON document."""
    _, store = _filled_store(spark, folder)
    return export_networks(store.read(), fresh_folder(spark, "network-json"))


def requested_repo_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged repo-network request served in one batch, or the no-data error."""
    store = NetworkStore(spark, fresh_folder(spark, "network-store"))
    return serve_requests(
        read_graph(spark, folder), _requests(spark, folder), REPO, store, fresh_folder(spark, "network-json")
    )


def requested_developer_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged developer-network request served in one batch, or the no-data error."""
    store = NetworkStore(spark, fresh_folder(spark, "network-store"))
    return serve_requests(
        read_graph(spark, folder), _requests(spark, folder), DEVELOPER, store, fresh_folder(spark, "network-json")
    )


def request_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The repositories that requests for unknown names probably meant."""
    return related.name_suggestions(_requests(spark, folder), read_graph(spark, folder).repos)

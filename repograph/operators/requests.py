"""Work driven by the request log: which seeds were asked for, which have data,
and how a never-expiring network cache would have served them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.functions.columns import DEVELOPER, NO_DATA_ERROR, REPO, STATUS, seed_name
from repograph.operators.neighbors import center_vertices
from repograph.sources.graph import Graph
from repograph.sources.requests import distinct_requests, network_requests


def request_seeds(requests: DataFrame) -> DataFrame:
    """Distinct network seeds per kind: ``kind, center, requests, first_requested_at``.

    Requests are deduplicated by id first, so the counts are plain row
    counts; the per-seed aggregation is combined map-side, so a seed that
    draws a large share of all requests never ships its raw rows.
    """
    seeds = network_requests(distinct_requests(requests))
    return seeds.groupBy("kind", "center").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")
    )


def seed_vertices(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Each seed name with the id of every repository vertex bearing it exactly; null id if none."""
    names = seeds.select("center").distinct()
    repos = graph.repos.select(F.col("repo_name").alias("center"), "id")
    return names.join(repos, "center", "left").select("center", "id")


def centers_with_network(graph: Graph, kind: str, seeds: DataFrame | None = None) -> DataFrame:
    """Centre names that have at least one incoming edge of the network's kind: ``center``.

    Edge targets are reduced to distinct ids before meeting the centres, so a
    hot target costs one row.
    """
    neighbors = graph.repos if kind == REPO else graph.actors
    sources = neighbors.select(F.col("id").alias("src"))
    targets = graph.relationships.join(sources, "src", "left_semi").select(F.col("dst").alias("center_id")).distinct()
    centers = center_vertices(graph, seeds).select("center_id", "center")
    return centers.join(targets, "center_id", "left_semi").select("center").distinct()


def seeds_with_network(graph: Graph, seeds: DataFrame) -> DataFrame:
    """The ``kind, center`` seeds that have a network."""
    found = []
    for kind in (REPO, DEVELOPER):
        wanted = seeds.where(F.col("kind") == kind)
        found.append(centers_with_network(graph, kind, wanted).select(F.lit(kind).alias("kind"), "center"))
    return found[0].unionByName(found[1])


def missing_seeds(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Seeds (``kind, center``) without a network, with the no-data error text.

    Unknown names and names whose repository has no incoming edge of the
    kind are both reported; a null centre never has data.
    """
    distinct = seeds.select("kind", "center").distinct()
    have = seeds_with_network(graph, distinct)
    return distinct.join(have, ["kind", "center"], "left_anti").select(
        "kind", "center", F.lit(NO_DATA_ERROR).alias("error")
    )


def replay_cache(graph: Graph, requests: DataFrame) -> DataFrame:
    """How a never-expiring network cache serves the log: ``request_id, kind, center, outcome``.

    Requests are taken once each, in order of arrival then id.  Status
    requests are 'status'; a seed without a network is 'no_data' every time
    (empty answers are not cached); otherwise the first request of a seed is
    a 'miss' and every later one a 'hit'.  The first request per seed comes
    from an aggregation and is marked by its own id, so only one join is keyed by
    seed, and a seed with a large share of the log can be split there.
    """
    reqs = distinct_requests(requests).withColumn(
        "center", F.when(F.col("kind") != STATUS, seed_name("owner", "repo"))
    )
    seeds = reqs.where(F.col("kind").isin(REPO, DEVELOPER)).select("kind", "center").distinct()
    have = seeds_with_network(graph, seeds).withColumn("_has", F.lit(True))
    first = (
        reqs.where(F.col("kind").isin(REPO, DEVELOPER))
        .groupBy("kind", "center")
        .agg(F.min(F.struct("received_at", "request_id")).alias("_first"))
        .select(F.col("_first.request_id").alias("_first_id"))
    )
    outcome = (
        F.when(F.col("kind") == STATUS, F.lit("status"))
        .when(F.col("_has").isNull(), F.lit("no_data"))
        .when(F.col("_first_id").isNotNull(), F.lit("miss"))
        .otherwise(F.lit("hit"))
    )
    return (
        reqs.join(first, F.col("request_id") == F.col("_first_id"), "left")
        .join(have, ["kind", "center"], "left")
        .select("request_id", "kind", "center", outcome.alias("outcome"))
    )

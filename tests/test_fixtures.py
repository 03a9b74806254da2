"""Small hand-built graphs whose answers are worked out by hand.

All names, ids and weights here are made up for the tests.
"""

import math

import pytest

from repograph.functions.columns import NO_DATA_ERROR
from repograph.plans import networks as P
from repograph.sources.graph import Graph

REPOS = [
    (1, "org/hub", 10.0),
    (2, "org/alpha", 5.0),
    (3, "org/beta", 4.0),
    (4, "org/gamma", 3.0),
    (5, "org/delta", None),
    (6, "a/b", 1.0),
    (7, "org/lonely", 2.0),
]
REPO_EDGES = [
    (2, 1, 9.0), (1, 1, 8.0), (3, 1, 7.0), (2, 1, 6.0), (6, 1, 5.0), (5, 1, 4.0),
    (1, 4, 20.0), (2, 3, 2.0), (3, 2, 1.5), (2, 5, 1.0), (5, 3, 0.5), (6, 5, 0.25),
]
ACTORS = [(101, "ann"), (102, "bob"), (103, "cy"), (104, "dee")]
ACTOR_EDGES = [
    (101, 1, 5.0), (102, 1, 3.0), (103, 1, 3.0), (104, 2, 1.0),
    (101, 102, 2.0), (102, 101, 2.5), (102, 103, 1.0), (101, 104, 9.0),
]


def make_graph(spark, repos=REPOS, actors=ACTORS, edges=REPO_EDGES + ACTOR_EDGES):
    return Graph.from_frames(
        spark.createDataFrame(repos, "id long, repo_name string, influence double"),
        spark.createDataFrame(actors, "id long, actor_login string"),
        spark.createDataFrame(edges, "src long, dst long, weight double"),
    )


def seeds(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "center string")


def network(spark, graph, name, **kw):
    rows = P.repo_network(graph, seeds(spark, name), **kw).collect()
    return rows[0] if rows else None


def as_edges(row):
    return [(e.source, e.target, e.weight) for e in row.edges]


def test_repo_network_of_hub(spark):
    row = network(spark, make_graph(spark), "org/hub")
    assert [(n.name, n.value) for n in row.nodes] == [
        ("org/hub", 10.0), ("org/alpha", 5.0), ("org/beta", 4.0), ("a/b", 1.0), ("org/delta", None)
    ]
    assert as_edges(row) == [
        ("org/hub", "org/alpha", 9.0), ("org/hub", "org/beta", 7.0),
        ("org/hub", "a/b", 5.0), ("org/hub", "org/delta", 4.0),
        # induced, by source rank then target then weight
        ("org/alpha", "org/beta", 2.0), ("org/alpha", "org/delta", 1.0), ("org/alpha", "org/hub", 6.0),
        ("org/alpha", "org/hub", 9.0), ("org/beta", "org/alpha", 1.5), ("org/alpha", "org/delta", 1.0),
        ("a/b", "org/delta", 0.25),
    ]


def test_legacy_guard_drops_short_names_far_down(spark):
    row = network(spark, make_graph(spark), "org/hub", legacy_name_guard=True)
    assert ("a/b", "org/delta", 0.25) not in as_edges(row)
    assert len(row.edges) == 10


def test_smaller_k_cuts_before_dedup(spark):
    row = network(spark, make_graph(spark), "org/hub", k=4)
    assert [n.name for n in row.nodes] == ["org/hub", "org/alpha", "org/beta"]
    induced = as_edges(row)[2:]
    assert sorted(induced) == sorted([
        ("org/alpha", "org/beta", 2.0), ("org/alpha", "org/hub", 6.0),
        ("org/alpha", "org/hub", 9.0), ("org/beta", "org/alpha", 1.5),
    ])


def test_matching_is_by_name(spark):
    graph = make_graph(spark, repos=REPOS + [(8, "org/beta", 0.5)], edges=REPO_EDGES + ACTOR_EDGES + [(8, 5, 3.0)])
    assert ("org/beta", "org/delta", 3.0) in as_edges(network(spark, graph, "org/hub"))


def test_seeds_without_data(spark):
    graph = make_graph(spark)
    for name in ("org/lonely", "a/b", "no/such"):
        row = P.repo_network_lookup(graph, name).collect()[0]
        assert row.error == NO_DATA_ERROR and row.nodes is None


def test_batch_equals_single_seed(spark):
    graph = make_graph(spark)
    batch = {r.center: r for r in P.repo_network(graph).collect()}
    for name, row in batch.items():
        single = network(spark, graph, name)
        assert single == row


def test_developer_network(spark):
    graph = make_graph(spark)
    row = P.developer_network(graph, seeds(spark, "org/hub")).collect()[0]
    assert [(n.name, n.value) for n in row.nodes] == [("ann", 5.0), ("bob", 3.0), ("cy", 3.0)]
    assert as_edges(row) == [("ann", "bob", 2.0), ("bob", "cy", 1.0)]
    small = P.developer_network(graph, seeds(spark, "org/hub"), k=2).collect()[0]
    assert [n.name for n in small.nodes] == ["ann", "bob"] and as_edges(small) == [("ann", "bob", 2.0)]
    alpha = P.developer_network(graph, seeds(spark, "org/alpha")).collect()[0]
    assert [(n.name, n.value) for n in alpha.nodes] == [("dee", 1.0)] and alpha.edges == []
    assert P.developer_network(graph, seeds(spark, "org/beta")).count() == 0


PR_EDGES = [(1, 2, 1.0), (1, 3, 3.0), (2, 3, 1.0), (3, 2, 1.0), (3, 2, 1.0), (3, 4, 2.0), (5, 5, 2.0)]


def test_lookup_reads_only_the_edges_it_needs_and_matches_batch(spark, data_dir):
    from repograph.sources.graph import read_graph

    graph = read_graph(spark, f"{data_dir}/odd")
    names = [r.center for r in P.repo_network(graph).select("center").orderBy("center").limit(40).collect()]
    names.append("quorvane/stackweld")
    batch_repo = spark_rows(P.repo_network(graph, seeds(spark, *names)))
    batch_dev = spark_rows(P.developer_network(graph, seeds(spark, *names)))
    for name in names[:6] + ["quorvane/stackweld", "no/such"]:
        assert P._edges_into(graph, name).relationships.count() < graph.relationships.count()
        row = P.repo_network_lookup(graph, name).collect()[0]
        assert (row.nodes, row.edges) == batch_repo.get(name, (None, None))
        dev = P.developer_network_lookup(graph, name).collect()[0]
        assert (dev.nodes, dev.edges) == batch_dev.get(name, (None, None))


def spark_rows(frame):
    return {r.center: (r.nodes, r.edges) for r in frame.collect()}

"""Random small multigraphs checked against row-by-row Python models of the rules.

The graphs are made up by Hypothesis: few names (so names repeat), few weights
(so ties are common), ids outside both vertex tables, self-loops and parallel
edges.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from repograph.plans import networks as P
from repograph.sources.graph import Graph

NAMES = ["a/x", "a/y", "b/z", "longer/name", "q"]
LOGINS = ["ann", "bob", "cy"]


@st.composite
def graphs(draw):
    repo_ids = list(range(1, draw(st.integers(2, 7)) + 1))
    actor_ids = list(range(20, 20 + draw(st.integers(0, 4))))
    repos = [
        (i, draw(st.sampled_from(NAMES)), draw(st.one_of(st.none(), st.floats(0, 10, allow_nan=False))))
        for i in repo_ids
    ]
    actors = [(i, draw(st.sampled_from(LOGINS))) for i in actor_ids]
    ends = st.sampled_from(repo_ids + actor_ids + [99])
    edges = draw(
        st.lists(st.tuples(ends, ends, st.sampled_from([1.0, 2.0, 2.0, 3.0, 0.5])), min_size=1, max_size=40)
    )
    return repos, actors, edges


def model_network(repos, actors, edges, seed, k, developers=False, guard=False):
    """The network of one seed, computed row by row from the rules."""
    repo_by_id = {i: (name, inf) for i, name, inf in repos}
    actor_by_id = {i: login for i, login in actors}
    rows = []
    for cid, cname, cinf in repos:
        if cname != seed:
            continue
        for s, d, w in edges:
            if d != cid:
                continue
            if developers and s in actor_by_id:
                rows.append((w, actor_by_id[s], s, cid, cinf, w))
            elif not developers and s in repo_by_id:
                rows.append((w, repo_by_id[s][0], s, cid, cinf, repo_by_id[s][1]))
    rows.sort(key=lambda r: (-r[0], r[1], r[2], r[3]))
    top = rows[:k]
    if not top:
        return None
    nodes, star = ([], []) if developers else ([(seed, top[0][4])], [])
    for w, name, _, _, _, value in top:
        if name in [n for n, _ in nodes]:
            continue
        nodes.append((name, value))
        if not developers:
            star.append((seed, name, w))
    names = [r[1] for r in top]
    label = actor_by_id if developers else {i: n for i, (n, _) in repo_by_id.items()}
    induced = []
    for index, row in enumerate(top):
        if guard and index + 1 > len(row[1]) + 1:
            continue
        later = set(names[index + 1:])
        for s, d, w in edges:
            if s in label and d in label and label[s] == row[1] and label[d] in later:
                induced.append((index + 1, label[d], w, row[1]))
    induced.sort(key=lambda e: e[:3])
    return nodes, star + [(src, dst, w) for _, dst, w, src in induced]


def make_graph(spark, repos, actors, edges):
    return Graph.from_frames(
        spark.createDataFrame(repos, "id long, repo_name string, influence double"),
        spark.createDataFrame(actors, "id long, actor_login string"),
        spark.createDataFrame(edges, "src long, dst long, weight double"),
    )


def spark_networks(frame):
    return {
        r.center: ([(n.name, n.value) for n in r.nodes], [(e.source, e.target, e.weight) for e in r.edges])
        for r in frame.collect()
    }


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(graph=graphs(), k=st.sampled_from([1, 2, 3, 30]), guard=st.booleans(), partitions=st.sampled_from([1, 3, 8]))
def test_repo_networks_follow_the_rules(spark, graph, k, guard, partitions):
    repos, actors, edges = graph
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = spark_networks(P.repo_network(make_graph(spark, repos, actors, edges), k=k, legacy_name_guard=guard))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    for name in {n for _, n, _ in repos}:
        net = model_network(repos, actors, edges, name, k, guard=guard)
        if net is not None:
            want[name] = net
    assert got == want
    for nodes, net_edges in got.values():
        names = [n for n, _ in nodes]
        assert len(set(names)) == len(names) <= k + 1
        assert all(s in names and t in names for s, t, _ in net_edges)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(graph=graphs(), k=st.sampled_from([1, 2, 30]))
def test_developer_networks_follow_the_rules(spark, graph, k):
    repos, actors, edges = graph
    got = spark_networks(P.developer_network(make_graph(spark, repos, actors, edges), k=k))
    want = {}
    for name in {n for _, n, _ in repos}:
        net = model_network(repos, actors, edges, name, k, developers=True)
        if net is not None:
            want[name] = net
    assert got == want


def model_pagerank(edges, p, rounds):
    vertices = {s for s, _, _ in edges} | {d for _, d, _ in edges}
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0.0) + w
    ranks = {v: 1.0 for v in vertices}
    receivers = {d for _, d, _ in edges}
    for _ in range(rounds):
        msg = {}
        for s, d, w in edges:
            share = w / out[s] if out[s] != 0 else w * math.inf
            msg[d] = msg.get(d, 0.0) + ranks[s] * share
        ranks = {v: (p + (1 - p) * msg[v]) if v in receivers else 1.0 for v in vertices}
    return ranks

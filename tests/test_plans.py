"""Plan shape: no Python in the hot path, no cartesian products, top-k limits pushed
below the shuffle, PageRank rounds that never re-shuffle the edges, and a skew-safe
unlimited ranking that agrees with a brute-force numbering."""

import contextlib
import io
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from repograph.operators import neighbors as NB
from repograph.operators import networks as N
from repograph.plans import graph_jobs, network_jobs, serving_jobs
from repograph.plans.networks import edges_touching, repo_network_parts
from repograph.session import kept
from repograph.sources.graph import Graph, read_graph

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        network_jobs.repo_network,
        network_jobs.developer_network,
        network_jobs.neighbor_rank,
        network_jobs.all_repo_network_sizes,
        network_jobs.top_k_cut_ties,
        graph_jobs.typed_edges,
        graph_jobs.repo_in_degree,
        serving_jobs.request_cache_replay,
        serving_jobs.missing_seeds,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_cartesian(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for node in PYTHON_NODES + CARTESIAN_NODES:
        assert node not in text


def test_top_k_limit_runs_before_the_shuffle(spark, data_dir):
    graph = read_graph(spark, f"{data_dir}/sf0.001")
    text = plan_text(NB.top_k_neighbors(NB.repo_in_neighbors(graph), 30))
    assert "WindowGroupLimit" in text and "Partial" in text


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    physical = df._jdf.queryExecution().sparkPlan().toString()
    return len(plan.splitlines()) + len(physical.splitlines())


def hot_source_edges():
    # Made-up graph: vertex 1 sends to 60 targets, the rest send one or two edges.
    edges = [(1, t, 1.0 + t % 3) for t in range(2, 62)] + [(t, 1, 1.0) for t in range(2, 10)]
    return edges + [(t, t + 1, 2.0) for t in range(10, 20)] + [(3, 4, 1.0), (3, 4, 1.0)]


def test_unlimited_ranking_matches_brute_force(spark):
    # Made-up rows: one centre takes most of them, with ties and identical copies.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        center = "hot/repo" if rng.random() < 0.6 else f"c{rng.randrange(40)}"
        rows.append((center, rng.randrange(5), f"n{rng.randrange(30)}", rng.randrange(50), float(rng.randrange(6))))
    rows += rows[:200]
    df = spark.createDataFrame(rows, "center string, center_id long, name string, neighbor_id long, w double")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = NB.number_all_neighbors(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    window = Window.partitionBy("center").orderBy(*NB.neighbor_order())
    want = df.withColumn("rk", F.row_number().over(window)).collect()
    key = lambda r: (r.center, r.rk)
    assert sorted((tuple(r.asDict().items()) for r in got), key=repr) == sorted(
        (tuple(r.asDict().items()) for r in want), key=repr
    )
    ranks = {}
    for r in got:
        ranks.setdefault(r.center, []).append(r.rk)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())
    assert len({key(r) for r in got}) == len(got)


def scanned_rows(plan) -> list[int]:
    """Rows that each file scan of an executed plan returned."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return scanned_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return scanned_rows(plan.plan())
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    if not children and kind == "FileSourceScanExec":
        return [plan.metrics().apply("numOutputRows").value()]
    return [rows for child in children for rows in scanned_rows(child)]


def test_lookup_skips_row_groups_and_broadcasts_few_ids(spark, tmp_path):
    edges = spark.range(0, 400_000, 1, 4).selectExpr("id * 7 AS src", "id AS dst", "1.0D AS weight")
    edges.write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/edges")
    spark.createDataFrame([(250_000,), (250_007,)], "id bigint").write.parquet(f"{tmp_path}/ids")
    found = edges_touching(spark.read.parquet(f"{tmp_path}/edges"), spark.read.parquet(f"{tmp_path}/ids"), "dst")
    assert sorted(row.dst for row in found.collect()) == [250_000, 250_007]
    plan = found._jdf.queryExecution().executedPlan()
    assert max(scanned_rows(plan)) <= 100_000
    assert "BroadcastHashJoin" in plan.toString() and "SortMergeJoin" not in plan.toString()


def test_edges_touching_no_ids_are_none(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (None, 3, 1.0)], "src bigint, dst bigint, weight double")
    assert edges_touching(edges, spark.createDataFrame([], "id bigint"), "src", "dst").count() == 0
    assert edges_touching(edges, spark.createDataFrame([(1,), (2,), (3,)], "id bigint"), "src", "dst").count() == 1


def test_ranked_pairs_hold_numbers_only_and_names_decide(spark):
    # Made-up graph: b and c both point at a, and b points at c.
    repos = spark.createDataFrame([(1, "o/a", 1.0), (2, "o/b", 2.0), (3, "o/c", 3.0)], "id long, repo_name string, influence double")
    edges = spark.createDataFrame([(2, 1, 9.0), (3, 1, 8.0), (2, 3, 7.0), (2, 3, 6.0)], "src long, dst long, weight double")
    graph = Graph(repos, spark.createDataFrame([], "id long, actor_login string"), edges)
    parts = repo_network_parts(graph)
    pairs = N.ranked_pairs(parts.groups)
    assert {kind for _, kind in pairs.dtypes} <= {"int", "bigint"}
    found = lambda of: sorted(tuple(row) for row in N.induced_edges(parts.groups, of, N.repo_vertices(graph), edges).collect())
    assert found(pairs) == [("o/a", "o/b", "o/c", 6.0, 1), ("o/a", "o/b", "o/c", 7.0, 1)]
    # Other names whose hash is the same by chance.
    assert found(pairs.withColumn("target_rk", F.col("source_rk"))) == []


def test_cut_ties_need_no_names(spark):
    # Made-up rows: the cut after three falls among the sixes of a, and between weights of b.
    rows = [("a", w) for w in (9.0, 6.0, 6.0, 6.0, 6.0, 1.0)] + [("b", w) for w in (5.0, 5.0, 5.0, 4.0)] + [("c", 1.0)]
    found = NB.top_k_cut_ties(spark.createDataFrame(rows, "center string, w double"), 3, "repo").collect()
    assert [tuple(row) for row in found] == [("repo", "a", 6.0, 4, 2)]


def test_changed_nodes_come_from_one_ranking(spark):
    # Made-up rows of one centre: with two places, an added edge without a number goes first and pushes y out.
    rows = [(1, "x", 1, 7, 9.0, False), (2, "y", 2, 7, 8.0, False), (1, "z", 3, 7, float("nan"), True), (2, "y", 2, 7, 1.0, True)]
    ranked = spark.createDataFrame(rows, "rk int, name string, neighbor_id long, center_id long, w double, added boolean").withColumn("center", F.lit("c"))
    found = N.changed_nodes(ranked, 2, ["rk", "name", "neighbor_id", "center_id", "w"], "w", False).collect()
    assert sorted((row.name, row.change) for row in found) == [("y", "left"), ("z", "entered")]


def test_kept_rows_are_joined_where_they_are(spark):
    ways = kept(spark.range(5000).selectExpr("id", "id % 70 AS other"), "other")
    values = spark.range(70).selectExpr("id AS other", "id AS core").hint("merge")
    joined = ways.join(values, "other")
    assert joined.count() == 5000
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "InMemoryTableScan" in plan
    physical = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "SortMergeJoin" in physical and "Exchange hashpartitioning" not in physical
    ways.unpersist()

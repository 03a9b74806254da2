"""Pieces of a repository's neighbourhood network, computed for many centres at once.

The ranked rows of a centre (at most k) are kept together as one sorted array
per centre: :func:`group_ranked` collects them right after the top-k window,
which already partitions rows by centre, so collecting costs no shuffle and no
group is ever larger than k.  Dedup, nodes, star edges and ranked pairs are
then computed inside each row with higher-order functions, so they are narrow
steps; the only steps that shuffle again are the induced-edge join and
attaching its edges to the networks.

Rules the networks follow:

* The top-k cut is taken before names are deduplicated: parallel edges,
  names shared by several vertices and a self-loop each use up a slot.
* A name's first (heaviest) row wins; weights of repeated names are not added.
* Star edges point from the centre to each neighbour, the reverse of the
  stored edge.
* Induced edges only run down the ranking: for each ranked row ``a`` every
  stored edge from a vertex named ``a.name`` to a vertex named ``t`` counts,
  where ``t`` is a ranked name whose last rank is greater than ``a.rk``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repograph.functions.columns import legacy_name_guard
from repograph.operators.prefilter import likely_joined
from repograph.session import stored
from repograph.sources.graph import Graph

NODE_TYPE = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
EDGE_TYPE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)
NODES_TYPE = T.ArrayType(NODE_TYPE)
EDGES_TYPE = T.ArrayType(EDGE_TYPE)

STAR = "star"
INDUCED = "induced"


def group_ranked(ranked: DataFrame, fields: list[str], value_field: str) -> DataFrame:
    """One row per centre: ``center, rows, members, number``.

    ``rows`` holds the ranked rows as structs of ``fields`` (led by ``rk``)
    sorted by rank, at most k per centre.  ``members`` holds the distinct names
    in order of first rank, each with ``first_rk``, ``last_rk`` and the
    ``value`` (from ``value_field``) and ``w`` of its first row.  ``number`` tells the
    centres apart; it holds once the groups are stored.
    """
    grouped = ranked.groupBy("center").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("rows"))
    return grouped.withColumn("members", _members(value_field)).withColumn("number", F.monotonically_increasing_id())


def ranked_rows(groups: DataFrame) -> DataFrame:
    """The ranked rows back as flat rows: ``center`` and the grouped fields."""
    return groups.select("center", F.inline("rows"))


def _members(value_field: str) -> Column:
    """Distinct names of a centre's rows in order of first rank, each with
    ``first_rk``, ``last_rk`` and the ``value`` and ``w`` of its first row."""
    names = F.array_distinct(F.transform("rows", lambda r: r["name"]))

    def member(name: Column) -> Column:
        same = F.filter("rows", lambda r: r["name"] == name)
        first = F.element_at(same, 1)
        return F.struct(
            name.alias("name"),
            first["rk"].alias("first_rk"),
            F.array_max(F.transform(same, lambda r: r["rk"])).alias("last_rk"),
            first[value_field].alias("value"),
            first["w"].alias("w"),
        )

    return F.transform(names, member)


def _others() -> Column:
    """Members other than the centre itself (a self-loop or a namesake of the centre)."""
    return F.filter("members", lambda m: m["name"] != F.col("center"))


def dedup_neighbors(groups: DataFrame) -> DataFrame:
    """One row per (centre, neighbour name): ``center, name, first_rk, last_rk, value, w``.

    The first (heaviest) row of a name supplies ``value`` and ``w``; weights of
    repeated names are not added.
    """
    return groups.select("center", F.inline("members"))


def center_node(groups: DataFrame) -> DataFrame:
    """The centre of each repo network, valued by the centre influence on its rank-1 row."""
    return groups.select("center", F.col("rows")[0]["self_inf"].alias("value"))


def _star_array() -> Column:
    return F.transform(
        _others(),
        lambda m: F.struct(F.col("center").alias("source"), m["name"].alias("target"), m["w"].alias("weight")),
    )


def star_edges(groups: DataFrame) -> DataFrame:
    """Centre->neighbour edges, one per distinct neighbour other than the centre:
    ``center, source, target, weight, rk``."""
    edges = F.transform(
        _others(),
        lambda m: F.struct(
            F.col("center").alias("source"),
            m["name"].alias("target"),
            m["w"].alias("weight"),
            m["first_rk"].alias("rk"),
        ),
    )
    return groups.select("center", F.inline(edges))


def _repo_nodes_array() -> Column:
    centre = F.array(F.struct(F.col("center").alias("name"), F.col("rows")[0]["self_inf"].alias("value")))
    others = F.transform(_others(), lambda m: F.struct(m["name"].alias("name"), m["value"].alias("value")))
    return F.concat(centre, others)


def _developer_nodes_array() -> Column:
    return F.transform("members", lambda m: F.struct(m["name"].alias("name"), m["value"].alias("value")))


def _numbered(nodes: Column, first: int) -> Column:
    return F.transform(
        nodes,
        lambda n, i: F.struct(
            (i + F.lit(first)).alias("position"), n["name"].alias("name"), n["value"].alias("value")
        ),
    )


def repo_network_nodes(groups: DataFrame) -> DataFrame:
    """Nodes of each repo network: the centre at position 0, then each other name by first rank."""
    return groups.select("center", F.inline(_numbered(_repo_nodes_array(), 0)))


def developer_network_nodes(groups: DataFrame) -> DataFrame:
    """Nodes of each developer network: every distinct login by first rank, from position 1."""
    return groups.select("center", F.inline(_numbered(_developer_nodes_array(), 1)))


def changed_nodes(ranked: DataFrame, k: int, fields: list[str], value_field: str, with_center: bool) -> DataFrame:
    """Nodes that only one of two networks of a centre has: ``center, name, change, value``.

    ``ranked`` holds the top-``k`` rows of each centre twice, ranked by themselves: those of the network before, and those of the edges
    ``added`` to it.  Both together, at most 2k rows, hold the top-k rows afterwards."""
    # As neighbours are ranked: heaviest first, NaN before all numbers and null last.
    falling = F.struct(F.col("w").isNull().alias("none"), (~F.isnan("w")).alias("number"), (-F.col("w")).alias("w"))
    order = F.struct(falling.alias("falling"), "name", "neighbor_id", "center_id")
    row = F.struct(order.alias("order"), "added", F.struct(*fields).alias("row"))
    groups = ranked.groupBy("center").agg(F.array_sort(F.collect_list(row)).alias("all"))
    nodes = _repo_nodes_array() if with_center else _developer_nodes_array()
    for state, chosen in (("left", F.filter("all", lambda r: ~r["added"])), ("entered", F.slice("all", 1, k))):
        numbered = F.transform(chosen, lambda r, i: r["row"].withField("rk", i + F.lit(1)))
        groups = groups.withColumn("rows", numbered).withColumn("members", _members(value_field))
        none = F.array().cast(NODES_TYPE)
        groups = groups.withColumn(state, F.when(F.size("rows") > 0, nodes.cast(NODES_TYPE)).otherwise(none))
    only = lambda state, other: F.transform(
        F.filter(state, lambda n: ~F.exists(other, lambda o: o["name"].eqNullSafe(n["name"]))),
        lambda n: F.struct(n["name"].alias("name"), F.lit(state).alias("change"), n["value"].alias("value")),
    )
    return groups.select("center", F.inline(F.concat(only("left", "entered"), only("entered", "left"))))


def repo_network_counts(groups: DataFrame) -> DataFrame:
    """``center, nodes, star_edges`` of each repo network, read off the per-centre arrays."""
    return groups.select(
        "center",
        F.size(_repo_nodes_array()).cast("bigint").alias("nodes"),
        F.size(_others()).cast("bigint").alias("star_edges"),
    )


def developer_network_counts(groups: DataFrame) -> DataFrame:
    """``center, nodes, ranked_rows`` of each developer network, read off the per-centre arrays."""
    return groups.select(
        "center",
        F.size("members").cast("bigint").alias("nodes"),
        F.size("rows").cast("bigint").alias("ranked_rows"),
    )


def ranked_pairs(groups: DataFrame, legacy_guard: bool = False) -> DataFrame:
    """A row for every ranked row and every ranked name whose last rank is greater:
    ``number, source_rk, target_rk, pair``.

    At most k(k-1)/2 pairs per centre, where k is the top-k limit, so the count
    is bounded by the number of centres, not by vertex degrees.  They are by far the most
    rows of a network, so they hold numbers only: the centre's ``number``, the ranks under which
    its ``rows`` have both names, and a hash of the names.  With
    ``legacy_guard`` a row emits pairs only while ``rk <= length(name) + 1``.
    """
    sources = F.col("rows")
    if legacy_guard:
        sources = F.filter(sources, lambda r: legacy_name_guard(r["name"], r["rk"]))
    pairs = F.flatten(
        F.transform(
            sources,
            lambda a: F.transform(
                F.filter("members", lambda m: m["last_rk"] > a["rk"]),
                lambda m: F.struct(
                    a["rk"].alias("source_rk"), m["first_rk"].alias("target_rk"), F.xxhash64(a["name"], m["name"]).alias("pair")
                ),
            ),
        )
    )
    return groups.select("number", F.inline(pairs))


def induced_edges(groups: DataFrame, pairs: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Stored edges behind each ranked pair: ``center, source, target, weight, source_rk``.

    ``vertices`` maps ``name`` to ``id`` (every vertex bearing a name takes
    part).  The edges get the names of their ends first and are then joined once with the
    pairs, by the hash of both names: the pairs are shuffled a single time, and a hub's out-degree
    is never expanded once per network it appears in.  Few pairs have an edge, and only these
    are compared by name with the rows of their centre.  Edges of other vertices and most pairs without an edge go
    before they are shuffled.  Every parallel or repeated edge row gives its own output row.
    """
    ids, most = vertices.select("id"), vertices.count()
    for end in ("src", "dst"):
        edges = likely_joined(edges, [end], ids, most)
    sources = vertices.select(F.col("name").alias("source"), F.col("id").alias("src"))
    targets = vertices.select(F.col("name").alias("target"), F.col("id").alias("dst"))
    named = edges.select("src", "dst", "weight").join(sources, "src").join(targets, "dst")
    named = named.select("source", "target", "weight", F.xxhash64("source", "target").alias("pair")).transform(stored)
    # Few pairs have an edge, and then few edges have a pair.
    pairs = likely_joined(pairs, ["pair"], named.select("pair"), named.count()).transform(stored)
    found = likely_joined(named, ["pair"], pairs.select("pair"), pairs.count()).join(pairs, "pair")
    # Written, so that Spark knows how few they are and need not shuffle the groups.
    found = found.drop("pair").transform(stored)
    name_at = lambda rank: F.element_at("names", F.col(rank))
    named_groups = groups.select("number", "center", F.col("rows.name").alias("names"))
    return (
        found.join(likely_joined(named_groups, ["number"], found.select("number"), found.count()), "number")
        .where((name_at("source_rk") == F.col("source")) & (name_at("target_rk") == F.col("target")))
        .select("center", "source", "target", "weight", "source_rk")
    )


def repo_vertices(graph: Graph) -> DataFrame:
    """Repository vertices as ``id, name``."""
    return graph.repos.select("id", F.col("repo_name").alias("name"))


def actor_vertices(graph: Graph) -> DataFrame:
    """Developer vertices as ``id, name``."""
    return graph.actors.select("id", F.col("actor_login").alias("name"))


def network_edge_rows(star: DataFrame | None, induced: DataFrame) -> DataFrame:
    """All edges of each network in output order, numbered from 1.

    Star edges come first by rank, then induced edges by source rank, target
    name and weight.  Nothing is deduplicated.
    """
    rows = induced.select(
        "center",
        F.lit(INDUCED).alias("edge_kind"),
        F.lit(1).alias("_group"),
        F.col("source_rk").alias("_rank"),
        "source",
        "target",
        "weight",
    )
    if star is not None:
        rows = star.select(
            "center",
            F.lit(STAR).alias("edge_kind"),
            F.lit(0).alias("_group"),
            F.col("rk").alias("_rank"),
            "source",
            "target",
            "weight",
        ).unionByName(rows)
    window = Window.partitionBy("center").orderBy("_group", "_rank", "target", "weight")
    return rows.withColumn("position", F.row_number().over(window)).select(
        "center", "position", "edge_kind", "source", "target", "weight"
    )


def assemble_networks(groups: DataFrame, induced: DataFrame, with_center: bool) -> DataFrame:
    """One row per centre with its ordered ``nodes`` and ``edges`` arrays.

    Nodes and star edges come straight from each centre's ranked rows; the
    induced edges are grouped by centre once, sorted by source rank, target
    and weight, and appended after the star edges.  A centre without induced
    edges gets only its star edges, or an empty array.
    """
    if with_center:
        nodes, star = _repo_nodes_array(), _star_array()
    else:
        nodes, star = _developer_nodes_array(), F.array().cast(EDGES_TYPE)
    per_center = induced.groupBy("center").agg(
        F.array_sort(F.collect_list(F.struct("source_rk", "target", "weight", "source"))).alias("_induced")
    )
    # Few centres have any, and Spark need not shuffle the groups once it knows.
    per_center = per_center.transform(stored)
    tail = F.transform(
        "_induced",
        lambda e: F.struct(e["source"].alias("source"), e["target"].alias("target"), e["weight"].alias("weight")),
    )
    tail = F.coalesce(tail.cast(EDGES_TYPE), F.array().cast(EDGES_TYPE))
    return groups.join(per_center, "center", "left").select(
        "center",
        nodes.cast(NODES_TYPE).alias("nodes"),
        F.concat(star.cast(EDGES_TYPE), tail).alias("edges"),
    )

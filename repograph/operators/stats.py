"""Graph and network-store statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.sources.graph import Graph

STAT_NAMES = ("repo", "actor", "relationship")


def graph_stats(graph: Graph) -> DataFrame:
    """Row counts of the three graph tables: ``name, count``.

    Every row counts, including repeated rows and edges whose ends are in no
    vertex table.  Counting reads no data columns.
    """
    parts = [
        graph.repos.agg(F.count(F.lit(1)).alias("count")).select(F.lit("repo").alias("name"), "count"),
        graph.actors.agg(F.count(F.lit(1)).alias("count")).select(F.lit("actor").alias("name"), "count"),
        graph.relationships.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit("relationship").alias("name"), "count"
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def graph_stats_pivot(stats: DataFrame) -> DataFrame:
    """The three counts as one record: ``repo, actor, relationship``."""
    return stats.groupBy().pivot("name", list(STAT_NAMES)).agg(F.max("count")).select(
        *[F.col(name).cast("bigint").alias(name) for name in STAT_NAMES]
    )


def network_sizes(store: DataFrame) -> DataFrame:
    """Node and edge count of every stored network: ``key, kind, center, nodes, edges``."""
    return store.select(
        "key",
        "kind",
        "center",
        F.size("nodes").cast("bigint").alias("nodes"),
        F.size("edges").cast("bigint").alias("edges"),
    )


def graph_status(stats: DataFrame, sizes: DataFrame) -> DataFrame:
    """One status record: the graph counts and a map from store key to ``(nodes, edges)``.

    ``stats`` are the ``name, count`` rows of :func:`graph_stats`.  Counts and
    sizes are unioned and folded by one global aggregation.  The map holds one
    entry per stored network, which is what a status report shows; for large
    stores read :func:`network_sizes` instead, which stays distributed.
    """
    entry_type = "struct<key:string,size:struct<nodes:bigint,edges:bigint>>"
    rows = stats.select("name", "count", F.lit(None).cast(entry_type).alias("entry")).unionByName(
        sizes.select(
            F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("bigint").alias("count"),
            F.struct("key", F.struct("nodes", "edges").alias("size")).alias("entry"),
        )
    )
    counts = [F.max(F.when(F.col("name") == name, F.col("count"))).cast("bigint").alias(name) for name in STAT_NAMES]
    return rows.agg(*counts, F.collect_list("entry").alias("_entries")).select(
        *STAT_NAMES, F.map_from_entries("_entries").alias("cache")
    )

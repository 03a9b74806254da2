"""Rewrite the graph tables laid out for lookups.

Vertices are range-partitioned and sorted by name, so Parquet min/max
statistics let a lookup by name skip almost every file and row group.  Edges
are range-partitioned and sorted by (target, weight): every file holds a
contiguous band of targets with each target's edges ordered by weight, which
serves "incoming edges of this repository, heaviest first".  Range
partitioning, unlike hash bucketing, splits a target that receives a large
share of all edges over several files instead of one; the source and a row
position are trailing range keys so that even identical copies of one edge
can be split.  Contents are never changed: no row is dropped, deduplicated
or altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.sources.graph import Graph, table_path


def write_layout(graph: Graph, folder: str, partitions: int | None = None) -> DataFrame:
    """Write the three tables under ``folder`` and return ``table_name, rows`` read back.

    Tables are written as ``<table>.parquet`` folders, so
    :func:`repograph.sources.graph.read_graph` opens the laid-out copy directly.
    """
    spark = graph.repos.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layouts = {
        "repos": graph.repos.repartitionByRange(n, "repo_name").sortWithinPartitions("repo_name", "id"),
        "actors": graph.actors.repartitionByRange(n, "actor_login").sortWithinPartitions("actor_login", "id"),
        "relationships": graph.relationships.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(n, "dst", "weight", "src", "_row")
        .sortWithinPartitions("dst", "weight", "src")
        .drop("_row"),
    }
    counts = []
    for name, table in layouts.items():
        path = table_path(folder, name)
        table.write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        ))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])

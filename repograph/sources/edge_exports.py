"""Dated edge exports loaded into the graph's edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.sources.edge_dump import checked_edges
from repograph.sources.graph import RELATIONSHIPS_SCHEMA
from repograph.sources.store import BatchTable

EDGES = "edges"


def edge_table(spark, root: str) -> BatchTable:
    """The graph's edges under ``root``: readers see one complete version."""
    return BatchTable(spark, root, RELATIONSHIPS_SCHEMA)


def with_exports(edges: DataFrame, exports: DataFrame) -> DataFrame:
    """``edges`` (src, dst, weight) after loading ``exports``, whose first three columns are an edge and whose ``batch`` dates it.

    Exports apply in the order of ``batch``, null first, and each replaces all edges of every (src, dst) pair that it holds.  So a
    pair has the rows of the last export that holds it, or its old ones if none does.  All values are checked
    before anything else; a bad one raises :class:`~repograph.sources.edge_dump.EdgeValueError`."""
    loaded = checked_edges(exports, "batch").withColumn("batch", F.coalesce("batch", F.lit("")))
    latest = loaded.groupBy("src", "dst").agg(F.max("batch").alias("batch"))
    new = loaded.join(latest, ["src", "dst", "batch"], "left_semi").select("src", "dst", "weight")
    return edges.join(latest, ["src", "dst"], "left_anti").select("src", "dst", "weight").union(new)


def load_edge_exports(table: BatchTable, exports: DataFrame) -> DataFrame:
    """Load ``exports`` into the edge ``table`` and return its new contents.

    The new edges are written as a whole and take the old ones' place in one step, so a stop leaves either complete."""
    table.write(with_exports(table.read().drop("group"), exports), EDGES, [batch.batch for batch in table.committed()])
    return table.read().drop("group")

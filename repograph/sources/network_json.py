"""Networks as chart-ready JSON documents.

Each network becomes one document with exactly two members, ``nodes`` (an
array of ``{"name", "value"}``) then ``edges`` (an array of ``{"source",
"target", "weight"}``), the shape force-directed graph charts take.  JSON has
no NaN, so NaN values are written as null, and null values are written, not
omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repograph.functions.columns import nan_to_null
from repograph.operators.networks import EDGES_TYPE, NODES_TYPE

DOCUMENT_TYPE = T.StructType([T.StructField("nodes", NODES_TYPE), T.StructField("edges", EDGES_TYPE)])
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("center", T.StringType()),
        T.StructField("network", DOCUMENT_TYPE),
        T.StructField("kind", T.StringType()),
    ]
)
JSON_OPTIONS = {"ignoreNullFields": "false"}


def network_document(nodes: Column | str, edges: Column | str) -> Column:
    """The ``{nodes, edges}`` struct of a network with NaN values turned into nulls."""
    nodes = F.col(nodes) if isinstance(nodes, str) else nodes
    edges = F.col(edges) if isinstance(edges, str) else edges
    return F.struct(
        F.transform(nodes, lambda n: F.struct(n["name"].alias("name"), nan_to_null(n["value"]).alias("value"))).alias(
            "nodes"
        ),
        F.transform(
            edges,
            lambda e: F.struct(
                e["source"].alias("source"), e["target"].alias("target"), nan_to_null(e["weight"]).alias("weight")
            ),
        ).alias("edges"),
    )


def network_json(nodes: Column | str, edges: Column | str) -> Column:
    """The network as one JSON document string."""
    return F.to_json(network_document(nodes, edges), JSON_OPTIONS)


def export_networks(networks: DataFrame, folder: str) -> DataFrame:
    """Write one JSON document per network to ``folder`` and return what was written.

    ``networks`` has ``key, kind, center, nodes, edges``.  Files are JSON Lines
    partitioned by kind; each line holds the key, the centre and the chart
    document under ``network``.  The result is ``key, kind, center, json``
    read back from the files.
    """
    (
        networks.select("key", "center", network_document("nodes", "edges").alias("network"), "kind")
        .write.mode("errorifexists")
        .options(**JSON_OPTIONS)
        .partitionBy("kind")
        .json(folder)
    )
    written = networks.sparkSession.read.schema(EXPORT_SCHEMA).json(folder)
    return written.select("key", "kind", "center", F.to_json("network", JSON_OPTIONS).alias("json"))

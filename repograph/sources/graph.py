"""The collaboration graph: two vertex tables and one edge table.

A graph is three ordinary DataFrames that share one id space:

* ``repos(id, repo_name, influence)``: repository vertices,
* ``actors(id, actor_login)``: developer vertices,
* ``relationships(src, dst, weight)``: directed, weighted edges.

One edge table serves repo->repo, actor->repo and actor->actor edges; the kind
of an edge is told only by which vertex table holds each end.  Parallel edges,
repeated rows, self-loops, names held by several vertices and edges whose end
is in no vertex table are all legal and are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPOS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("influence", T.DoubleType()),
    ]
)
ACTORS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("actor_login", T.StringType()),
    ]
)
RELATIONSHIPS_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

GRAPH_TABLES = {
    "repos": REPOS_SCHEMA,
    "actors": ACTORS_SCHEMA,
    "relationships": RELATIONSHIPS_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """A table does not carry the columns and types a job declares."""


def check_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Return ``df`` projected to ``schema``'s columns, or raise if one is missing or mistyped.

    Extra columns are allowed and dropped; nullability is not checked because
    Parquet files rarely record it.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read one Parquet table and check it against its declared schema."""
    return check_schema(spark.read.parquet(path), schema, table)


def table_path(folder: str, table: str) -> str:
    """Location of ``table`` inside a folder holding one ``<table>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{table}.parquet"


@dataclass(frozen=True)
class Graph:
    """The three graph tables, each already projected to its declared schema."""

    repos: DataFrame
    actors: DataFrame
    relationships: DataFrame

    @classmethod
    def from_frames(cls, repos: DataFrame, actors: DataFrame, relationships: DataFrame) -> "Graph":
        """Build a graph from DataFrames, checking each against its schema."""
        return cls(
            check_schema(repos, REPOS_SCHEMA, "repos"),
            check_schema(actors, ACTORS_SCHEMA, "actors"),
            check_schema(relationships, RELATIONSHIPS_SCHEMA, "relationships"),
        )

    def with_influence(self, ranks: DataFrame) -> "Graph":
        """The same graph with ``repos.influence`` replaced by ``ranks(id, pagerank)``.

        A repo with no rank gets a null influence.
        """
        from pyspark.sql import functions as F

        repos = (
            self.repos.drop("influence")
            .join(ranks.select("id", F.col("pagerank").alias("influence")), "id", "left")
            .select("id", "repo_name", "influence")
        )
        return Graph(repos, self.actors, self.relationships)


def read_graph(spark: SparkSession, folder: str) -> Graph:
    """Open the graph stored as ``repos``, ``actors`` and ``relationships`` Parquet tables in ``folder``."""
    return Graph(
        *[read_table(spark, table_path(folder, name), schema, name) for name, schema in GRAPH_TABLES.items()]
    )

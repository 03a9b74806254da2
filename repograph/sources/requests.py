"""The log of network and status requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repograph.functions.columns import DEVELOPER, REPO, seed_name
from repograph.sources.graph import check_schema

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

NETWORK_KINDS = (REPO, DEVELOPER)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The request log at ``path`` (Parquet), checked against its declared schema."""
    return check_schema(spark.read.parquet(path), REQUESTS_SCHEMA, "network_requests")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; the log may hold a request twice as identical rows."""
    return requests.dropDuplicates(["request_id"])


def network_requests(requests: DataFrame) -> DataFrame:
    """Network requests with their seed: the log's columns plus ``center = owner/repo``.

    The name is kept exactly as typed (case, spaces and look-alike letters
    included); a request without an owner or repo has a null centre.
    """
    return requests.where(F.col("kind").isin(*NETWORK_KINDS)).withColumn("center", seed_name("owner", "repo"))

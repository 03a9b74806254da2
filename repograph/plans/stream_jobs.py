"""Streaming jobs over the request log of a graph folder.

The log is one Parquet table (``network_requests.parquet``), a single file or a
folder of part files.  Each job
runs its stream until everything available is processed and returns the
final result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repograph.session import fresh_folder
from repograph.sources.graph import read_graph
from repograph.streaming import requests as ST

# A stream source must be a folder or a glob; this glob names the table in either form.
REQUEST_TABLE = "network_requests.parque[t]"


def hourly_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per kind per hour of request time, from the request stream, late arrivals included."""
    stream = ST.read_request_stream(spark, f"{folder}/{REQUEST_TABLE}")
    return ST.run_hourly_request_counts(stream, fresh_folder(spark, "hourly-request-counts"))


def network_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Serve network requests as they arrive, storing each new network once."""
    stream = ST.read_request_stream(spark, f"{folder}/{REQUEST_TABLE}")
    return ST.run_network_request_stream(read_graph(spark, folder), stream, fresh_folder(spark, "request-stream"))


def request_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of requests for each repository, from the request stream, late arrivals included."""
    stream = ST.read_request_stream(spark, f"{folder}/{REQUEST_TABLE}")
    return ST.run_request_bursts(stream, fresh_folder(spark, "request-bursts"))

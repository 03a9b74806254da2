"""repograph: weighted collaboration-graph analytics on Apache Spark.

Scores vertices with weighted PageRank and extracts top-k networks of related
repositories or developers, for one repository or all of them in one job, with
plain DataFrame operations.
"""

from repograph.sources.graph import Graph, read_graph

__all__ = ["Graph", "read_graph"]

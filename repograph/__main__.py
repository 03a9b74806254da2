"""Command-line jobs, for ``spark-submit`` or ``python -m repograph``.

    python -m repograph pagerank  --in-table EDGES --out-table RANKS [--reset-prob 0.15] [--iterations 200]
    python -m repograph networks  --graph DIR --kind repo|developer --out DIR [--k 30] [--legacy-name-guard]
    python -m repograph serve     --graph DIR --requests PATH --kind repo|developer --store DIR [--json DIR]
    python -m repograph influence --graph DIR --out DIR

The session comes from ``spark-submit`` (master, memory, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from repograph.functions.columns import DEVELOPER, REPO


def _arguments(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="repograph", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    rank = jobs.add_parser("pagerank", help="rank a catalog edge table into a catalog rank table")
    rank.add_argument("--in-table", required=True)
    rank.add_argument("--out-table", required=True)
    rank.add_argument("--reset-prob", type=float, default=0.15)
    rank.add_argument("--iterations", type=int, default=200)

    nets = jobs.add_parser("networks", help="write the network of every repository name")
    nets.add_argument("--graph", required=True, help="folder with repos, actors, relationships Parquet tables")
    nets.add_argument("--kind", choices=[REPO, DEVELOPER], default=REPO)
    nets.add_argument("--out", required=True, help="new folder for the networks (Parquet)")
    nets.add_argument("--k", type=int, default=30)
    nets.add_argument("--legacy-name-guard", action="store_true")

    serve = jobs.add_parser("serve", help="answer a request log through the network store")
    serve.add_argument("--graph", required=True)
    serve.add_argument("--requests", required=True, help="request log (Parquet)")
    serve.add_argument("--kind", choices=[REPO, DEVELOPER], default=REPO)
    serve.add_argument("--store", required=True, help="network store folder, created on first use")
    serve.add_argument("--json", help="new folder for the served networks as JSON documents")
    serve.add_argument("--out", help="new folder for the answers (Parquet)")

    influence = jobs.add_parser("influence", help="rank the graph and write repos with fresh influence")
    influence.add_argument("--graph", required=True)
    influence.add_argument("--out", required=True, help="new folder for the refreshed repos table")
    influence.add_argument("--reset-prob", type=float, default=0.15)
    influence.add_argument("--iterations", type=int, default=200)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = _arguments(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"repograph-{args.job}").getOrCreate()
    if args.job == "pagerank":
        from repograph.plans.pagerank_jobs import run_pagerank_job

        run_pagerank_job(spark, args.in_table, args.out_table, args.reset_prob, args.iterations)
    elif args.job == "networks":
        from repograph.plans.networks import developer_network, repo_network
        from repograph.sources.graph import read_graph

        graph = read_graph(spark, args.graph)
        if args.kind == REPO:
            result = repo_network(graph, None, args.k, args.legacy_name_guard)
        else:
            result = developer_network(graph, None, args.k)
        result.write.mode("errorifexists").parquet(args.out)
    elif args.job == "serve":
        from repograph.plans.serving_jobs import serve_requests
        from repograph.sources.graph import read_graph
        from repograph.sources.requests import read_requests
        from repograph.sources.store import NetworkStore

        answers = serve_requests(
            read_graph(spark, args.graph),
            read_requests(spark, args.requests),
            args.kind,
            NetworkStore(spark, args.store),
            args.json,
        )
        if args.out:
            answers.write.mode("errorifexists").parquet(args.out)
    elif args.job == "influence":
        from repograph.plans.pagerank_jobs import graph_ranks, refresh_influence
        from repograph.sources.graph import read_graph

        graph = read_graph(spark, args.graph)
        refresh_influence(graph, graph_ranks(graph, args.reset_prob, args.iterations), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""The command-line jobs run end to end on the small graph."""

from repograph.__main__ import main
from repograph.session import fresh_folder


def test_networks_and_serve_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = fresh_folder(spark, "cli-networks")
    assert main(["networks", "--graph", folder, "--kind", "developer", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    store = fresh_folder(spark, "cli-store")
    answers = fresh_folder(spark, "cli-answers")
    args = ["serve", "--graph", folder, "--requests", f"{folder}/network_requests.parquet", "--store", store]
    assert main(args + ["--out", answers]) == 0
    served = spark.read.parquet(answers)
    assert served.count() == served.select("center").distinct().count() > 0


def test_pagerank_job(spark):
    spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0)], "s long, d long, w double").createOrReplaceTempView(
        "cli_edges"
    )
    assert main(["pagerank", "--in-table", "cli_edges", "--out-table", "cli_ranks", "--iterations", "3"]) == 0
    assert sorted(r.pagerank for r in spark.table("cli_ranks").collect()) == [1.0, 1.0, 1.0]

"""The network store, the JSON export and the request streams: resuming, replacing
and exporting must never lose, duplicate or alter an entry."""

import json
import math
import os

import pyarrow.parquet as pq
from pyspark.sql import types as T
from repograph.session import fresh_folder
from repograph.sources.graph import read_graph, table_path
from repograph.sources.requests import network_requests, read_requests
from repograph.streaming import requests as ST


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_log(source, target, pieces):
    # The latest arrivals come first, so that later files hold requests that are days older.
    table = pq.read_table(source).sort_by([("received_at", "descending")])
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_request_stream_resumes_without_loss_or_duplicates(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    graph = read_graph(spark, folder)
    source = str(tmp_path / "log")
    _split_log(table_path(folder, "network_requests"), source, 3)
    staged = str(tmp_path / "staged")
    os.makedirs(staged)

    once = ST.run_network_request_stream(
        graph, ST.read_request_stream(spark, source, max_files_per_trigger=1), fresh_folder(spark, "stream-once")
    )
    expected = _sorted_rows(once)

    out = fresh_folder(spark, "stream-resumed")
    for name in sorted(os.listdir(source)):
        os.link(os.path.join(source, name), os.path.join(staged, name))
        result = ST.run_network_request_stream(graph, ST.read_request_stream(spark, staged), out)
    assert _sorted_rows(result) == expected
    assert result.count() == result.select("key").distinct().count()


def test_hourly_counts_resume(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    source = str(tmp_path / "log")
    _split_log(table_path(folder, "network_requests"), source, 2)
    staged = str(tmp_path / "staged")
    os.makedirs(staged)
    once = _sorted_rows(
        ST.run_hourly_request_counts(ST.read_request_stream(spark, source), fresh_folder(spark, "hourly-once"))
    )
    out = fresh_folder(spark, "hourly-resumed")
    for name in sorted(os.listdir(source)):
        os.link(os.path.join(source, name), os.path.join(staged, name))
        result = ST.run_hourly_request_counts(ST.read_request_stream(spark, staged), out)
    assert _sorted_rows(result) == once


def test_late_requests_join_bursts(spark, data_dir, tmp_path):
    source, staged = str(tmp_path / "log"), str(tmp_path / "staged")
    _split_log(table_path(f"{data_dir}/odd", "network_requests"), source, 3)
    os.makedirs(staged)
    once = _sorted_rows(ST.run_request_bursts(ST.read_request_stream(spark, source), fresh_folder(spark, "bursts-once")))
    out = fresh_folder(spark, "bursts-resumed")
    for name in sorted(os.listdir(source)):
        os.link(os.path.join(source, name), os.path.join(staged, name))
        result = ST.run_request_bursts(ST.read_request_stream(spark, staged), out)
    assert once and _sorted_rows(result) == once


def test_layout_keeps_every_row(spark, data_dir):
    from repograph.sources.layout import write_layout

    graph = read_graph(spark, f"{data_dir}/odd")
    out = fresh_folder(spark, "layout")
    counts = {r.table_name: r.rows for r in write_layout(graph, out, partitions=5).collect()}
    for name, frame in (("repos", graph.repos), ("actors", graph.actors), ("relationships", graph.relationships)):
        copy = spark.read.parquet(table_path(out, name)).select(*frame.columns)
        assert counts[name] == frame.count()
        assert copy.exceptAll(frame).count() == 0 and frame.exceptAll(copy).count() == 0
    laid_out = read_graph(spark, out)
    assert laid_out.relationships.count() == graph.relationships.count()


def test_streams_read_a_log_of_one_file_or_many(spark, data_dir, tmp_path):
    from repograph.plans.stream_jobs import hourly_request_counts

    folder = f"{data_dir}/sf0.001"
    _split_log(table_path(folder, "network_requests"), str(tmp_path / "network_requests.parquet"), 3)
    whole = _sorted_rows(hourly_request_counts(spark, folder))
    assert whole and _sorted_rows(hourly_request_counts(spark, str(tmp_path))) == whole
    requests = read_requests(spark, table_path(folder, "network_requests"))
    assert sum(row[2] for row in whole) == requests.select("request_id").distinct().count()

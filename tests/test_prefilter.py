"""Rows dropped before a join: never one that the join needs, and most of the others."""

import pytest
from pyspark.sql import functions as F

from repograph.operators import prefilter


def test_keeps_every_joined_row_and_few_others(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "FEW_KEYS", 0)
    keys = spark.range(5000).select((F.col("id") * 7).alias("key"))
    rows = spark.range(35_000).select("id", F.lit("x").alias("more"))
    left = prefilter.likely_joined(rows, ["id"], keys, 5000)
    assert left.join(keys, F.col("id") == F.col("key")).count() == 5000
    assert left.count() < 5000 + 0.1 * 30_000


def test_more_keys_than_bits_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefilter, "FEW_KEYS", 0)
    monkeypatch.setattr(prefilter, "MOST_BITS", 2**15)
    keys = spark.range(100_000)
    assert prefilter.likely_joined(keys, ["id"], keys, 100_000).count() == 100_000

"""Whitened vectors against numpy on all vectors at once."""

import math

import numpy as np
import pytest

from repograph.llm.whitening import whiten, whole_number_vectors


def distinct_matrix(vectors):
    return np.array(sorted(set(vectors)), dtype=float)


@pytest.mark.parametrize("zero", [0, 1_000_000])
def test_equals_numpy(spark, data_dir, zero):
    # The file's odd rows: null vectors and repeated ones.
    embeddings = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet")
    vectors = whole_number_vectors(embeddings, 64, zero)
    rows = [tuple(row.x) for row in vectors.collect()]
    x = distinct_matrix(rows)
    centred = x - x.mean(axis=0)
    variances = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1]
    got = whiten(vectors, 16).toPandas()
    assert len(got) == 16 * len(rows) and (got["n"] == len(x)).all() and got["identity_error"].max() < 1e-9
    assert np.allclose(got.groupby("component")["explained"].first(), variances[:16] / variances.sum(), rtol=1e-9)
    sums = np.array(sorted(set(rows)), dtype=object).sum(axis=0)
    deviations = sorted(int(((np.array(row, dtype=object) * len(x) - sums) ** 2).sum()) for row in rows)
    assert sorted(got[got["component"] == 1]["deviation"]) == deviations
    # Whitened vectors keep the distances that the strongest components give them.
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (np.array(rows, dtype=float) - x.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    found = got[got["component"] == 1]["whitened"].abs().sort_values()
    assert np.allclose(found, np.sort(np.abs(want[:, 0])), atol=1e-9)


def test_odd_vectors(spark):
    rows = [
        (1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [1.5, -1.0]), (3, [0.25, 7.0]), (4, None), (5, [None, 1.0]),
        (6, [math.nan, 1.0]), (7, [math.inf, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]),
    ]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, n string")
    got = whiten(whole_number_vectors(frame, 64, 0), 16).collect()
    assert sorted((row.vec_id is None, row.vec_id or 0, row.component) for row in got) == sorted(
        (i is None, i or 0, component) for i in (1, 1, None, 3) for component in (1, 2)
    )
    assert {row.n for row in got} == {3}
    for few in (frame.limit(0), frame.where("vec_id = 1")):
        assert whiten(whole_number_vectors(few, 64, 0), 16).collect() == []


def test_huge_entries_stay_exact(spark):
    frame = spark.createDataFrame([(i, [i * 2**50 + 1, 3 * i]) for i in range(5)], "vec_id long, x array<long>")
    got = whiten(frame, 1).toPandas().sort_values("vec_id")
    assert got["deviation"].isna().tolist() == [True, True, False, True, True]
    assert np.allclose(got["whitened"].abs(), [2**0.5, 0.5**0.5, 0, 0.5**0.5, 2**0.5])

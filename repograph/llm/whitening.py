"""Whitening of embeddings from exact covariances.

Vectors are whole numbers, so every sum is exact whatever its order and however the rows
are spread.  Only squares are added up: those of each dimension's centred values and those
of the centred sums of each pair of dimensions.  As (a + b)^2 - a^2 - b^2 = 2ab, their
differences give all covariances, which an eigendecomposition turns into the whitening.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repograph.llm.tables import saved

RESULT_SCHEMA = "deviation long, whitened array<double>"
# A component whose variance is below this share of the whole is rounding noise.
NOISE = 1e-12


def whole_number_vectors(embeddings: DataFrame, steps: int, zero: int) -> DataFrame:
    """``vec_id, x``: each entry c of ``embedding`` as the long floor(steps * c) + zero.

    Rows are dropped if their vector is null or empty or holds a null or non-finite entry."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    x = F.transform("embedding", lambda c: F.floor(F.lit(steps) * c.cast("double")) + F.lit(zero).cast("long"))
    return embeddings.where("size(embedding) > 0").where(usable).select("vec_id", x.alias("x"))


def _matrix(column: pd.Series, centre: np.ndarray) -> np.ndarray:
    """Differences from ``centre``; Python's unbounded numbers where their squares might not fit 64 bits."""
    x = np.stack(column.to_numpy())
    if len(x) and max(np.abs(x.astype(float)).max(), np.abs(centre.astype(float)).max()) > 2**40:
        x, centre = x.astype(object), centre.astype(object)
    y = x - centre
    return y.astype(object) if len(y) and np.abs(y.astype(float)).max() ** 2 * 4 * len(y) > 2**62 else y


def _totals(vectors: DataFrame, values: Callable[[pd.Series], np.ndarray], type_name: str) -> np.ndarray:
    """Add up an array of statistics over all rows.  Each task sends one array, so what is
    shuffled and what the driver receives depend on the number of dimensions, not of rows."""

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                own = values(frame["x"])
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "value": [str(value) for value in total]})

    summed = vectors.mapInPandas(parts, "place long, value string").groupBy("place").agg(
        F.sum(F.col("value").cast(type_name)).alias("value")
    )
    return np.array([row.value for row in summed.orderBy("place").collect()])


def _squares(y: np.ndarray) -> np.ndarray:
    """Sums, then squares of every dimension, then squares of every pair's sum, as Python's numbers."""
    pairs = [((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(axis=0) for i in range(y.shape[1] - 1)]
    return np.concatenate([y.sum(axis=0), (y**2).sum(axis=0), *pairs]).astype(object)


def _covariance(totals: np.ndarray, n: int, dimensions: int) -> np.ndarray:
    """The covariance matrix, each entry rounded once."""
    sums, squares = totals[:dimensions], totals[dimensions : 2 * dimensions]
    products = np.zeros((dimensions, dimensions), dtype=object)
    i, j = np.triu_indices(dimensions, 1)
    products[i, j] = products[j, i] = (totals[2 * dimensions :] - squares[i] - squares[j]) // 2
    np.fill_diagonal(products, squares)
    return ((products * n - np.outer(sums, sums)) / n**2).astype(float)


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Project vectors of whole numbers on their strongest components, each at variance one.

    ``vectors`` has ``vec_id`` and ``x`` (array<long>).  Statistics are over each distinct
    vector once, so copies don't weigh.  Returns one row per input row and component:
    ``vec_id, component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean, times n squared; null if no long holds it), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (largest
    difference between the whitened vectors' covariance and the identity, measured on all of them).

    Repeated rows and null ids are kept.  Vectors of another length than the most common one
    (of ties, the longest) are left out.  Components without variance have no rows, so a table
    with fewer than two distinct vectors gives none."""
    spark = vectors.sparkSession
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    nothing = spark.createDataFrame([], schema.format(vectors.schema["vec_id"].dataType.simpleString()))
    if common is None:
        return nothing
    dimensions = common["size"]
    vectors = vectors.where(F.size("x") == dimensions)
    distinct = saved(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()

    origin = np.zeros(dimensions, dtype=np.int64)
    sums = _totals(distinct, lambda x: _matrix(x, origin).sum(axis=0).astype(object), "decimal(38,0)")
    centre = np.array([int(value) // n for value in sums], dtype=np.int64)
    totals = _totals(distinct, lambda x: _squares(_matrix(x, centre)), "decimal(38,0)")
    totals = np.array([int(value) for value in totals], dtype=object)
    rest = totals[:dimensions]
    covariance = _covariance(totals, n, dimensions)

    variances, directions = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > NOISE * np.trace(covariance)]
    if not order:
        return nothing
    explained = variances[order] / np.trace(covariance)
    projection = directions[:, order] / np.sqrt(variances[order])
    shift = (rest / n).astype(float)

    def project(x: pd.Series) -> np.ndarray:
        return (_matrix(x, centre).astype(float) - shift) @ projection

    def moments(x: pd.Series) -> np.ndarray:
        white = project(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    means, products = np.split(_totals(distinct, moments, "double") / n, [len(order)])
    found = products.reshape(len(order), -1) - np.outer(means, means)
    identity_error = float(np.abs(found - np.eye(len(order))).max())

    @F.pandas_udf(RESULT_SCHEMA)
    def results(x: pd.Series) -> pd.DataFrame:
        squared = ((_matrix(x, centre).astype(object) * n - rest) ** 2).sum(axis=1)
        fitting = [int(value) if value < 2**63 else None for value in squared]
        return pd.DataFrame({"deviation": pd.array(fitting, dtype="Int64"), "whitened": list(project(x))})

    shares = F.array(*[F.lit(float(share)) for share in explained])
    return (
        vectors.select("vec_id", results("x").alias("r"))
        .select("vec_id", F.col("r.deviation").alias("deviation"), F.posexplode("r.whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.element_at(shares, F.col("place") + 1).alias("explained"),
            F.lit(identity_error).alias("identity_error"),
        )
    )

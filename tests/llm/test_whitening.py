"""Whitening against a full eigendecomposition in one process."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tripyard.llm import queries, whitening

SCHEMA = "vec_id long, vector array<long>, n string"


def plain(x, components):
    """Projections, eigenvalue shares and exact deviations of the rows of x."""
    n = len(x)
    exact = n * x - x.sum(axis=0)
    y = exact / n
    values, axes = np.linalg.eigh(y.T @ y / n)
    values, axes = values[::-1], axes[:, ::-1]
    k = min(components, int((values > 1e-12 * values.sum()).sum()))
    return y @ axes[:, :k] / np.sqrt(values[:k]), values[:k] / values.sum(), [int(sum(int(v) ** 2 for v in row)) for row in exact]


def assert_alike(found, expected, within=1e-9):
    """Equal but for the sign of each axis."""
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < within


def test_whole_table_equals_a_full_decomposition(spark, sf001):
    table = pd.read_parquet(f"{sf001}/embeddings.parquet")
    x = np.floor(64 * np.stack(table["embedding"]).astype(float)).astype(np.int64) + 1_000_000
    z, explained, deviations = plain(x, 32)
    rows = queries.whitened_embeddings(spark, sf001).toPandas().merge(
        pd.DataFrame({"vec_id": table["vec_id"], "row": range(len(table))}), on="vec_id"
    ).sort_values(["row", "component"])
    assert len(rows) == 32 * len(table) and set(rows["n"]) == {len(table)}
    assert rows["deviation"].tolist() == np.repeat(deviations, 32).tolist()
    assert_alike(rows["whitened"].to_numpy().reshape(-1, 32), z)
    assert np.allclose(rows["explained"].to_numpy()[:32], explained, rtol=1e-9) and rows["identity_error"].max() < 1e-9


def test_odd_vectors(spark):
    random = np.random.default_rng(2)
    x = random.integers(-50, 50, (60, 5)) * [1, 2, 3, 4, 0] + 10**9  # one dimension never varies
    x[7] = x[6]
    rows = [(i, row, "a") for i, row in enumerate(x.tolist())]
    rows += [(100, None, None), (101, [1, None, 2, 3, 4], None), (102, [], "b"), (103, [1, 2], "b")]
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA), ["vec_id", "n"]).orderBy("document.vec_id").collect()
    z, explained, deviations = plain(x, 32)
    assert [r["document"]["vec_id"] for r in found] == list(range(60)) and {r["n"] for r in found} == {60}
    assert_alike(np.array([r["whitened"] for r in found]), z)
    assert np.allclose(found[0]["explained"], explained) and len(explained) == 4
    assert [r["deviation"] for r in found] == deviations


def test_nothing_to_tell_apart(spark):
    equal = spark.createDataFrame([(i, [3, 4], "") for i in range(3)], SCHEMA)
    assert [(r["deviation"], r["whitened"]) for r in whitening.whitened(equal, ["vec_id"]).collect()] == [(0, [])] * 3
    assert whitening.whitened(equal.limit(0), ["vec_id"]).count() == 0


def test_axes_of_hard_spectra():
    random = np.random.default_rng(4)
    turn = np.linalg.qr(random.normal(size=(90, 90)))[0]
    close = 1 + np.linspace(0.01, 0, 90)
    spiked = np.concatenate([[1e6, 1e3], np.linspace(9, 1, 88)])
    tied = np.concatenate([np.full(70, 5.0), np.ones(20)])
    for values in (close, spiked, tied, np.full(90, 2.0)):
        covariance = (turn * values) @ turn.T
        axes, found = whitening.main_axes(lambda block, v=covariance: v @ block, 90, 10)
        assert np.allclose(found, values[:10], rtol=1e-9)
        assert np.abs(covariance @ axes - axes * found).max() < 1e-9 * values[0]

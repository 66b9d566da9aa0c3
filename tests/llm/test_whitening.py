"""Components against a dense eigendecomposition, exact sums against whole numbers in Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from textscreen.llm import queries, whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, v array<double>")


def dense(rows, k=4):
    """Whitened rows, deviations and shares of variance, by a dense decomposition."""
    x = np.floor(256 * np.array(rows)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:k]
    return (x - sums / n) @ vectors[:, order] / np.sqrt(values[order]), ((n * x - sums) ** 2).sum(1), values[order] / values.sum()


def agree(got, want):
    signs = np.sign((got * want).sum(0))
    return np.allclose(got * signs, want, atol=1e-6)


@pytest.mark.parametrize("d, rows", [(3, 40), (12, 300)])
def test_equals_dense_decomposition(spark, d, rows):
    vectors = np.random.default_rng(d).normal(size=(rows, d)) * np.linspace(1, 3, d)
    vectors[rows // 2:] = vectors[0]  # half of the rows are copies of one
    odd = [(None, vectors[1].tolist()), (-1, None), (-2, []), (-3, [math.nan] * d), (-4, [math.inf] * d), (-5, [None] * d)]
    found = whitening.whiten(table(spark, [*enumerate(vectors.tolist()), *odd]), "id", "v").collect()
    assert len(found) == rows + 1  # the row without an id counts
    named = sorted((r for r in found if r["id"] is not None), key=lambda r: r["id"])
    want, deviations, shares = dense(vectors)
    assert agree(np.array([r["whitened"] for r in named]), want)
    assert [r["deviation"] for r in named] == deviations.tolist()
    assert np.allclose(named[0]["explained"], shares) and named[0]["identity_error"] < 1e-9
    assert {r["n"] for r in found} == {len(np.unique(np.floor(256 * vectors), axis=0))}


def test_directions_without_variance_are_no_components(spark):
    line = [(i, [i / 256, 2 * i / 256, 0.0, 1.0, 0.5]) for i in range(20)]
    rows = whitening.whiten(table(spark, line), "id", "v").collect()
    assert all(len(r["whitened"]) == 1 and abs(r["explained"][0] - 1) < 1e-12 for r in rows)


def test_equal_variances(spark):
    cross = [(i, [float(s * (i == j)) for j in range(6)]) for i in range(6) for s in (1, -1)]
    rows = whitening.whiten(table(spark, cross), "id", "v").collect()
    assert len(rows) == 12 and rows[0]["identity_error"] < 1e-9 and np.allclose(rows[0]["explained"], [1 / 6] * 4)


def test_nothing_to_fit(spark):
    assert whitening.whiten(table(spark, []), "id", "v").count() == 0
    assert whitening.whiten(table(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]), "id", "v").count() == 0
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whiten(table(spark, [(1, [0.5]), (2, [0.5, 1.0])]), "id", "v")


def test_deviation_beyond_a_long_is_null(spark):
    rows = whitening.whiten(table(spark, [(1, [1e8, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])]), "id", "v").collect()
    assert {r["id"]: r["deviation"] is None for r in rows} == {1: True, 2: True, 3: True}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, data_dir, scale):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{data_dir}/{scale}/embeddings.parquet").collect()]
    usable = sorted((i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v))
    want, deviations, shares = dense([v for _, v in usable])
    found = queries.whitened_embeddings(spark, f"{data_dir}/{scale}").collect()
    place = {i: k for k, (i, _) in enumerate(usable)}
    got = np.zeros_like(want)
    for r in found:
        got[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == deviations[place[r["vec_id"]]] and abs(r["explained"] / shares[r["component"] - 1] - 1) < 1e-9
    assert len(found) == 4 * len(usable) and agree(got, want)

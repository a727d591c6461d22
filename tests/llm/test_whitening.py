import math

import numpy as np
import pytest

from starsift.llm import batches, whitening
from starsift.llm.whitening import (
    fit_whitening,
    is_valid_vector,
    leading_eigenpairs,
    whiten,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
]

SPECTRA = {
    "flat": np.linspace(68, 58, 64),
    "flat with outliers": np.append([400, 130], np.linspace(68, 48, 62)),
    "steep": 0.7 ** np.arange(200),
    "a power law": 1 / np.arange(1, 301),
    "low rank": np.append(np.arange(10, 0, -1), np.zeros(90)),
}
# No spectral filter can separate these eigenvalues, so the solver must increase its block size.
CLUSTERED_SPECTRA = {
    "ties across the cut": np.repeat([9.0, 4.0, 1.0], [20, 60, 20]),
    "near ties across the cut": np.append(
        np.linspace(1 + 1e-7, 1, 90), np.linspace(0.9, 0, 30)
    ),
    "a gap at the bottom": np.append(np.linspace(68, 58, 99), 0),
}


@pytest.mark.parametrize("shape", SPECTRA | CLUSTERED_SPECTRA)
def test_solver_converges_to_true_eigenpairs_in_few_passes(shape):
    spectrum = (SPECTRA | CLUSTERED_SPECTRA)[shape]
    block_sizes = []
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[
        0
    ]
    matrix = rotation * spectrum @ rotation.T

    def multiply(block):
        block_sizes.append(block.shape[1])
        return matrix @ block

    values, vectors, _, residual = leading_eigenpairs(
        multiply, len(spectrum), 32, 1e-13, seed=0
    )
    assert residual <= 1e-13 and values == pytest.approx(
        spectrum[:32], abs=1e-12 * spectrum[0]
    )
    assert np.abs(vectors.T @ vectors - np.eye(32)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * spectrum[0]
    assert len(block_sizes) <= 70 and (max(block_sizes) > 49) == (
        shape in CLUSTERED_SPECTRA
    )


def test_whitening_with_large_mean_matches_full_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_BYTES", 1000)
    monkeypatch.setattr(batches, "NUMBERS_PER_ADDER", 5000)
    rng = np.random.default_rng(0)
    offsets = np.rint(
        rng.normal(size=(400, 24))
        @ rng.normal(size=(24, 24))
        * 0.8 ** np.arange(24)
        * 20
    )
    offsets[:130] = offsets[0]
    df = table(spark, enumerate((offsets + 1e9).tolist()), VECTORS_SCHEMA)
    model = fit_whitening(df, components=5)

    values, vectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(offsets.T, bias=True))
    )
    expected = (offsets - offsets.mean(axis=0)) @ vectors[:, :5] / np.sqrt(values[:5])
    actual = np.array(
        [row.whitened for row in whiten(df, model).sort("vec_id").collect()]
    )
    assert (
        model.n == 400 and model.total.tolist() == (offsets + 1e9).sum(axis=0).tolist()
    )
    assert model.explained == pytest.approx(values[:5] / values.sum(), rel=1e-10)
    assert actual * np.sign(actual[0]) == pytest.approx(
        expected * np.sign(expected[0]), abs=1e-7
    )
    assert (
        model.identity_error < 1e-12
        and np.abs(np.cov(actual.T, bias=True) - np.eye(5)).max() < 1e-12
    )


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    vectors = [[1.0, 5.0, 0.1], [3.0, 5.0, 0.1]] * 2 + [[7.0]] + INVALID_VECTORS
    df = add_conflicting_columns(
        table(spark, enumerate(vectors), VECTORS_SCHEMA)
    ).selectExpr("*", "'old' as whitened")
    model = fit_whitening(df)
    assert (model.n, model.eigenvalues.tolist(), model.trace) == (
        4,
        [pytest.approx(1)],
        1,
    )
    result = whiten(df, model).sort("vec_id")
    assert [row.whitened for row in result.collect()] == [
        [pytest.approx(-1)],
        [pytest.approx(1)],
    ] * 2 + [None] * 6
    assert df.where(is_valid_vector("embedding")).count() == 5
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = table(spark, [(None, vector) for vector in vectors], VECTORS_SCHEMA)
    model = fit_whitening(df)
    assert len(model.explained) == 0 and model.identity_error == 0
    assert [row.whitened for row in whiten(df, model).collect()] == [
        [] if model.n else None
    ] * len(vectors)

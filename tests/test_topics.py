"""Test that blockwise topic inference matches per-document inference."""

import tracemalloc

import numpy as np
import pyarrow as pa

from starsift.models.topics import _exp_digamma, _infer_topics


def test_blockwise_inference_matches_per_document_inference():
    rng = np.random.default_rng(7)
    weights = 0.25 + rng.gamma(0.3, 100, (4, 50))
    docs = [
        rng.integers(50, size=size).tolist()
        for size in [3, 0, *rng.integers(40, size=200), 20_000, 0]
    ]
    exp_elog_beta = _exp_digamma(weights) / _exp_digamma(
        weights.sum(axis=1, keepdims=True)
    )
    expected_proportions = []
    expected_counts = np.zeros_like(weights)
    for terms in docs[1:]:
        gamma = np.ones(4)
        for _ in range(10):
            responsibilities = exp_elog_beta[:, terms] * _exp_digamma(gamma)[:, None]
            responsibilities /= responsibilities.sum(axis=0)
            gamma = 0.25 + responsibilities.sum(axis=1)
        expected_proportions.append(gamma / gamma.sum())
        np.add.at(expected_counts.T, terms, responsibilities.T)
    actual_proportions, actual_counts = _infer_topics(
        pa.array(docs, pa.list_(pa.int32()))[1:], weights
    )
    np.testing.assert_allclose(actual_proportions, expected_proportions, rtol=1e-9)
    np.testing.assert_allclose(actual_counts, expected_counts, rtol=1e-9)


def test_inference_peak_memory_is_bounded_for_large_batches():
    docs = pa.array([list(range(50))] * 10_000, pa.list_(pa.int32()))
    weights = np.ones((8, 50))
    tracemalloc.start()
    try:
        _infer_topics(docs, weights)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # A dense topic-by-token matrix for the whole batch would take 32 MB.
    assert peak_bytes < 8e6

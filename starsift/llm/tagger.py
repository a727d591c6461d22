"""Character-level BiLSTM-CRF sequence tagger implemented in NumPy.

Tag 0 means "outside any span". The LSTM uses hard (piecewise linear) sigmoid and tanh activations,
which cost an eighth as much as the smooth versions and make it practical to tag a full corpus.
Arrays have shape [time, ..., sequence], so each time step is vectorized across the batch.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import sizes_to_offsets, concat_ranges
from starsift.llm.training import Adam

# Each input window has CORE characters plus MARGIN characters of context on either side.
CORE, MARGIN = 288, 32

_ALPHABET, _EMBEDDING, _HIDDEN = 128, 7, 10
_WINDOWS_PER_BATCH = 600
_PAD_CHAR = "\n"


class Tagger(NamedTuple):
    embedding: np.ndarray  # [feature, character]; the last feature is the constant 1
    gates: (
        np.ndarray
    )  # [direction, input/forget/output/candidate unit, feature + hidden unit]
    emission: np.ndarray  # [direction, tag, hidden unit]
    bias: np.ndarray  # [tag, 1]
    transition: np.ndarray  # [tag, next tag]


def encode(text: str) -> np.ndarray:
    """Encode each code point as its ASCII code, mapping all digits to "0" and all non-ASCII to one symbol."""
    codes = np.minimum(
        np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), _ALPHABET - 1
    ).astype(np.uint8)
    codes[codes - ord("0") < 10] = ord("0")
    return codes


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    steps: int,
    batch_size: int = 48,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on windows of symbols and their tags, both of shape [window, time]."""
    rng = np.random.default_rng(seed)
    input_dim = _EMBEDDING + 1 + _HIDDEN
    tagger = Tagger(
        np.vstack([rng.normal(0, 0.5, (_EMBEDDING, _ALPHABET)), np.ones(_ALPHABET)]),
        rng.normal(0, 0.1, (2, 4 * _HIDDEN, input_dim)),
        rng.normal(0, 0.3, (2, n_tags, _HIDDEN)),
        np.zeros((n_tags, 1)),
        2 * np.eye(n_tags),
    )
    # Initialize letters with similar embeddings and gates partly open, with a high forget bias to retain context.
    letters = [
        code
        for code in range(_ALPHABET)
        if chr(code).isalpha() or code == _ALPHABET - 1
    ]
    tagger.embedding[:-1, letters] = (
        tagger.embedding[:-1, letters[:1]] + 0.2 * tagger.embedding[:-1, letters]
    )
    tagger.gates[:, :, _EMBEDDING] = np.repeat([0.5, 0.85, 0.7, 0.0], _HIDDEN)
    tagger = Tagger(*(weights.astype(np.float32) for weights in tagger))

    optimizer = Adam(tagger)
    for step in range(steps):
        batch = rng.integers(len(symbols), size=batch_size)
        optimizer.step(
            loss_and_gradient(tagger, symbols[batch].T, tags[batch].T)[1],
            0.03 * min(1, 2 - 2 * step / steps),
        )
    return tagger


def tag_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
    """Return the (tag, start, end) spans in the most likely tag sequence of each text.

    The LSTM runs on overlapping windows, and each character is scored by the window whose core contains
    it. The CRF then decodes a single path over the whole text, so windows cannot produce conflicting tags
    and a span can cross any number of window boundaries.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    n_windows = -(-lengths // CORE)
    text_offsets = sizes_to_offsets(n_windows * CORE + MARGIN)
    padded = (
        _PAD_CHAR * MARGIN + text.ljust(count * CORE, _PAD_CHAR)
        for text, count in zip(texts, n_windows)
    )
    symbols = encode("".join(padded) + _PAD_CHAR * (CORE + 2 * MARGIN))
    text_idx = np.repeat(np.arange(len(texts)), n_windows)
    starts = CORE * concat_ranges(0, n_windows)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, CORE + 2 * MARGIN)[
        text_offsets[text_idx] + starts
    ]

    scores = np.empty((CORE, len(tagger.bias), len(windows)), np.float32)
    for first_window in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = slice(first_window, first_window + _WINDOWS_PER_BATCH)
        scores[:, :, batch] = _emissions(
            tagger,
            _run_bilstm(tagger, _bidirectional_inputs(windows[batch].T, MARGIN)),
            MARGIN,
        )

    spans = []
    gains = _max_span_gains(tagger.transition, scores).T
    for length, (first_window, end_window) in zip(
        lengths, pairwise(sizes_to_offsets(n_windows))
    ):
        text_spans = []
        for start, end in _find_candidate_ranges(
            tagger.transition, gains[first_window:end_window].ravel()[:length]
        ):
            positions = np.arange(start, end)
            path = viterbi(
                tagger.transition,
                scores[positions % CORE, :, first_window + positions // CORE],
            )
            boundaries = np.flatnonzero(np.diff(path, prepend=0, append=0)).tolist()
            text_spans += [
                (int(path[a]), start + a, start + b)
                for a, b in pairwise(boundaries)
                if path[a]
            ]
        spans.append(text_spans)
    return spans


def viterbi(transition: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Decode the best tag sequence for scores [time, tag], assuming tag 0 before and after the sequence."""
    best_scores = transition[0] + scores[0]
    backpointers = []
    for score in scores[1:]:
        path_scores = best_scores[:, None] + transition
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + score
    path = [np.argmax(best_scores + transition[:, 0])]
    for prev_tags in reversed(backpointers):
        path.append(prev_tags[path[-1]])
    return np.array(path[::-1])


def loss_and_gradient(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the CRF negative log-likelihood of tags [time, sequence] and backpropagate its gradient through time."""
    symbols = _bidirectional_inputs(symbols, 0)
    cache = []
    states = _run_bilstm(tagger, symbols, cache)
    loss, d_scores, d_transition = _crf_loss(
        tagger.transition, _emissions(tagger, states, 0), tags
    )
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden = tagger.emission.mT @ d_scores

    units, cells = (np.stack(arrays) for arrays in zip(*cache))
    input_gate, forget_gate, output_gate, candidate = np.split(units, 4, axis=2)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    unsaturated = (units < 1) & (units > np.repeat([0, 0, 0, -1], _HIDDEN)[:, None])
    d_units = (
        np.concatenate([candidate, prev_cells, cells.clip(-1, 1), input_gate], axis=2)
        * unsaturated
    )
    dh_dc = output_gate * (np.abs(cells) < 1)
    recurrent_weights = tagger.gates[:, :, -_HIDDEN:].mT.copy()
    d_hidden_next = 0
    d_cell = 0
    for t in reversed(range(len(symbols))):
        d_out = d_hidden[t] + d_hidden_next
        d_cell = d_cell + d_out * dh_dc[t]
        d_units[t] *= np.concatenate([d_cell, d_cell, d_out, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_units[t]
        d_cell = d_cell * forget_gate[t]

    d_features = tagger.gates[:, :, :_EMBEDDING].mT @ d_units
    d_embedding = np.zeros_like(tagger.embedding)
    for feature in range(_EMBEDDING):
        d_embedding[feature] = np.bincount(
            symbols.ravel(), d_features[:, :, feature].ravel(), _ALPHABET
        )
    d_gates = (d_units @ states[:-1].mT).sum(axis=0)
    d_emission = (d_scores @ states[1:, :, -_HIDDEN:].mT).sum(axis=0)
    return loss, Tagger(
        d_embedding,
        d_gates,
        d_emission,
        d_scores[:, 0].sum(axis=(0, 2))[:, None],
        d_transition,
    )


def _bidirectional_inputs(symbols: np.ndarray, margin: int) -> np.ndarray:
    """Stack forward and reversed inputs as [time, direction, sequence], dropping their unused trailing margins."""
    return np.stack([symbols, symbols[::-1]], axis=1)[: len(symbols) - margin].astype(
        np.intp, order="C"
    )


def _run_bilstm(
    tagger: Tagger, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run both LSTM directions. Row t of the result holds step t's input features and the previous hidden state."""
    steps, _, batch_size = symbols.shape
    dtype = tagger.gates.dtype.type
    states = np.empty((steps + 1, 2, tagger.gates.shape[2], batch_size), dtype)
    states[0], cell = 0, np.zeros((2, _HIDDEN, batch_size), dtype)
    units = np.empty((2, 4 * _HIDDEN, batch_size), dtype)
    zero = dtype(0)
    one = dtype(1)
    gates, (input_gate, forget_gate, output_gate, candidate) = units[
        :, : 3 * _HIDDEN
    ], np.split(units, 4, axis=1)
    for t in range(steps):
        for direction in (0, 1):
            tagger.embedding.take(
                symbols[t, direction], 1, states[t, direction, :-_HIDDEN], "wrap"
            )
        np.matmul(tagger.gates, states[t], out=units)
        gates.clip(zero, one, out=gates)
        cell *= forget_gate
        cell += input_gate * candidate.clip(-one, one, out=candidate)
        np.multiply(output_gate, cell.clip(-one, one), out=states[t + 1, :, -_HIDDEN:])
        if cache is not None:
            cache.append((units.copy(), cell.copy()))
    return states


def _emissions(tagger: Tagger, states: np.ndarray, margin: int) -> np.ndarray:
    """Compute emission scores of shape [time, tag, sequence], excluding the margins."""
    scores = tagger.emission @ states[margin + 1 :, :, -_HIDDEN:]
    return scores[:, 0] + scores[::-1, 1] + tagger.bias


def _crf_loss(
    transition: np.ndarray, scores: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients with the forward-backward algorithm."""
    steps, n_tags, _ = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores.astype(np.float64))
    exp_transition = np.exp(transition.astype(np.float64))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    norm = np.empty_like(exp_scores[:, :1])
    for t in range(steps):
        unnormalized = exp_scores[t] * (exp_transition.T @ forward[t - 1] if t else 1)
        norm[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / norm[t]
    exp_scores /= norm
    for t in reversed(range(1, steps)):
        backward[t - 1] = exp_transition @ (exp_scores[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(scores.dtype)
    gold_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transition * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(norm).sum() - (scores * one_hot).sum() - (transition * gold_counts).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        (expected_counts - gold_counts).astype(scores.dtype),
    )


def _max_span_gains(transition: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return a per-character upper bound on the score gained by using a span tag instead of tag 0."""
    best_scores = np.full_like(scores[:, 0], -np.inf)
    for tag in range(1, len(transition)):
        np.maximum(
            best_scores, scores[:, tag] + transition[:, tag].max(), out=best_scores
        )
    return best_scores - scores[:, 0] - transition[0, 0]


def _find_candidate_ranges(
    transition: np.ndarray, gains: np.ndarray
) -> list[list[int]]:
    """Return the ranges that need Viterbi decoding. All other characters are guaranteed to have tag 0.

    A span on the best path scores at least as well as tagging the same range 0, so its total gain minus
    the minimum transition cost of entering and leaving a span must be non-negative.
    """
    min_cost = (
        (transition[:, 1:].max(axis=0) - transition[0, 1:]).min()
        + transition[0, 0]
        - transition[1:, 0].max()
    )
    if gains.max(initial=-np.inf) < min(min_cost, 0):
        return []
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=np.float64)])
    best_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return (
        np.flatnonzero(np.diff(best_span_gain >= min_cost, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )

"""A NumPy neural network that predicts a token from its left and right context window.

Tokens are identified by frequency rank. The output layer is a hierarchical softmax with one leaf per token,
regardless of vocabulary size. The root predicts a *class* of tokens with similar frequency, and each internal
node below it predicts one digit of the token's index within that class. Every prediction is conditioned on the
context, and scoring a token evaluates only the nodes on its path. `starts` holds the first rank of each class
(at most 256), followed by the vocabulary size.
"""

import math
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import Ragged, sizes_to_offsets
from starsift.llm.training import Adam

EMBEDDING, HIDDEN, DIGIT_BITS = 16, 32, 5
BRANCHES = 1 << DIGIT_BITS
# The lowest token and node IDs get dedicated weight rows; the rest are hashed into a prime number of shared rows.
OWN_ROWS, SHARED_ROWS = 2048, 16_381
LAYER_RATE, ROW_RATE = 0.01, 0.1
# The batch size is this fraction of the tokens trained on so far, clamped to these bounds.
BATCH_SHARE = 0.004
MIN_BATCH = 256
MAX_BATCH = 2048

_PADDING_ROW = 0
_LOGIT_BOUND = 2.0**20
# Paths for this many of the most frequent tokens are computed once rather than per occurrence.
_PRECOMPUTED_RANKS = 1 << 14
# BLAS skips repacking for matrix products of up to this many terms, which halves the work for thin matrices.
_SMALL_PRODUCT = 1_000_000


class Network(NamedTuple):
    embedding: np.ndarray  # [row, feature]: context token embeddings
    gate: np.ndarray  # [row, unit]: per-node weights on the hidden units
    hidden: np.ndarray  # [feature, unit]
    hidden_bias: np.ndarray
    output: np.ndarray  # [class, unit]
    output_bias: np.ndarray  # [class, 1]
    branch: np.ndarray  # [digit, unit]

    @classmethod
    def untrained(cls, class_counts: np.ndarray, radius: int, seed: int) -> "Network":
        """Initialize weights that predict each class in proportion to `class_counts`, regardless of context."""
        if radius < 1:
            raise ValueError("radius must be at least 1")
        rng = np.random.default_rng(seed)
        input_dim = 2 * radius * EMBEDDING
        init_std = np.repeat([0.1, 0.01], [OWN_ROWS, SHARED_ROWS])[:, None]
        weights = (
            rng.normal(0, init_std, (len(init_std), EMBEDDING)),
            np.zeros((len(init_std), HIDDEN)),
            rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros((len(class_counts), HIDDEN)),
            np.log(class_counts / max(class_counts.sum(), 1))[:, None],
            np.linalg.qr(rng.normal(size=(BRANCHES, HIDDEN)))[0],
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def radius(self) -> int:
        return len(self.hidden) // (2 * EMBEDDING)

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def moved(self, delta: np.ndarray) -> "Network":
        """Return a copy with `delta` added to the weights. `delta` has the same layout as `flat()`."""
        updates = np.split(
            delta.astype(np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return Network(
            *(
                param + update.reshape(param.shape)
                for param, update in zip(self, updates)
            )
        )


class PathNodes(NamedTuple):
    """The internal nodes on the softmax paths of a batch of tokens, excluding the root."""

    token: np.ndarray
    row: np.ndarray
    width: np.ndarray  # number of valid digits (children) at the node
    digit: np.ndarray
    levels: (
        np.ndarray
    )  # start offset of each depth; a token appears at most once per depth


def compute_softmax_paths(
    starts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, PathNodes]:
    """Return each token's class and path nodes. The least significant digit comes first to balance the subtrees."""
    classes = (
        (ranks >= starts[1:-1, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
        .astype(np.intp)
    )
    token, node, index, size = (
        np.arange(len(ranks)),
        classes,
        ranks - starts[classes],
        np.diff(starts)[classes],
    )
    levels = []
    while len(active := np.flatnonzero(size > 1)) or not levels:
        token, node, index, size = (
            array[active] for array in (token, node, index, size)
        )
        digit = index & (BRANCHES - 1)
        levels.append((token, node, size, digit))
        node = len(starts) + (node << DIGIT_BITS) + digit
        index, size = index >> DIGIT_BITS, (size - digit + (BRANCHES - 1)) >> DIGIT_BITS
    token, node, size, digit = map(np.concatenate, zip(*levels))
    level_offsets = sizes_to_offsets([len(level[0]) for level in levels])
    return classes, PathNodes(
        token, _to_row_index(node), np.minimum(size, BRANCHES), digit, level_offsets
    )


class PathTable:
    """Precomputed softmax paths for a long token sequence, looked up one batch at a time."""

    def __init__(self, starts: np.ndarray, ranks: np.ndarray):
        n_precomputed = min(_PRECOMPUTED_RANKS, starts[-1], len(ranks))
        rare_indices = np.flatnonzero(ranks >= n_precomputed)
        self._entries = ranks.astype(np.intp)
        self._entries[rare_indices] = n_precomputed + np.arange(len(rare_indices))
        self._classes, nodes = compute_softmax_paths(
            starts, np.append(np.arange(n_precomputed), ranks[rare_indices])
        )
        # [depth, entry]: a node's row, packed with one byte each for its width and digit; 0 past the end of a path.
        self._forks = np.zeros((len(nodes.levels) - 1, len(self._classes)), np.int32)
        packed = nodes.row << 16 | nodes.width << 8 | nodes.digit
        for level_nodes, level in zip(
            self._forks, map(slice, nodes.levels, nodes.levels[1:])
        ):
            level_nodes[nodes.token[level]] = packed[level]

    def __getitem__(self, batch: slice) -> tuple[np.ndarray, PathNodes]:
        entries = self._entries[batch]
        packed = self._forks.take(entries, axis=1)
        flat_indices = np.flatnonzero(packed != 0)
        row_offsets = len(entries) * np.arange(len(packed) + 1)
        packed = packed.take(flat_indices).astype(np.intp)
        levels = flat_indices.searchsorted(row_offsets)
        token = flat_indices - row_offsets[:-1].repeat(levels[1:] - levels[:-1])
        return self._classes.take(entries), PathNodes(
            token, packed >> 16, packed >> 8 & 0xFF, packed & 0xFF, levels
        )


def build_context_windows(ranks: Ragged, radius: int) -> np.ndarray:
    """Return the embedding row indices of each token's context as [token, neighbour], excluding the token itself."""
    padded = np.insert(
        _to_row_index(ranks.values + 1).astype(np.int32),
        np.repeat(ranks.offsets, radius),
        _PADDING_ROW,
    )
    centres = np.arange(len(ranks.values)) + radius * (ranks.rows + 1)
    return np.column_stack(
        [padded[centres + offset] for offset in range(-radius, radius + 1) if offset]
    )


def log_probabilities(
    network: Network, starts: np.ndarray, windows: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each token given its window from `build_context_windows`."""
    log_probs = np.empty(len(ranks))
    path_table = PathTable(starts, ranks)
    for offset in range(0, len(ranks), MAX_BATCH):
        batch = slice(offset, offset + MAX_BATCH)
        classes, nodes = path_table[batch]
        hidden = _forward_hidden(network, windows[batch])[1]
        gated = hidden.take(nodes.token, axis=0) * network.gate.take(nodes.row, axis=0)
        log_probs[batch] = _log_softmax(_class_logits(network, hidden), classes)
        digit_log_probs = _log_softmax(
            _digit_logits(network, gated, nodes), nodes.digit
        )
        log_probs[batch] += np.bincount(nodes.token, digit_log_probs, len(classes))
    return log_probs


def gradient(
    network: Network, windows: np.ndarray, classes: np.ndarray, nodes: PathNodes
) -> Network:
    """Return the gradient of the summed cross-entropy loss of the target paths given their context windows."""
    inputs, hidden = _forward_hidden(network, windows)
    node_hidden = hidden.take(nodes.token, axis=0)
    gates = network.gate.take(nodes.row, axis=0)
    gated = node_hidden * gates
    d_class = _softmax_gradient(_class_logits(network, hidden), classes)
    d_digit = _softmax_gradient(_digit_logits(network, gated, nodes), nodes.digit)
    d_gated = _product(d_digit.T, network.branch)
    d_hidden = _product(d_class.T, network.output)
    gates *= d_gated
    for level in map(slice, nodes.levels, nodes.levels[1:]):
        _put_rows(
            d_hidden,
            nodes.token[level],
            d_hidden.take(nodes.token[level], axis=0) + gates[level],
        )
    d_hidden *= hidden > 0
    d_inputs = _product(d_hidden, network.hidden.T.copy()).reshape(-1, EMBEDDING)
    return Network(
        _add_rows(np.zeros_like(network.embedding), windows.ravel(), d_inputs),
        _add_rows(
            np.zeros_like(network.gate),
            nodes.row,
            np.multiply(node_hidden, d_gated, out=node_hidden),
        ),
        _product(inputs.T, d_hidden),
        np.ones(len(hidden), hidden.dtype) @ d_hidden,
        _product(d_class, hidden),
        d_class.sum(axis=1, keepdims=True),
        _product(d_digit, gated),
    )


def train_epoch(
    network: Network,
    starts: np.ndarray,
    ranks: Ragged,
    tokens_seen: int,
    rng: np.random.Generator,
) -> Network:
    """Train a copy of the network for one epoch, masking each token once, and return it.

    `tokens_seen` is the number of tokens already trained on. Dense layers are updated with Adam. Embeddings and
    gates use sparse AdaGrad, which updates only the rows used by each batch.
    """
    network, order = Network(*(param.copy() for param in network)), rng.permutation(
        len(ranks.values)
    )
    windows = build_context_windows(ranks, network.radius).take(order, axis=0)
    targets = ranks.values[order]
    embed_opt = _SparseAdaGrad(network.embedding)
    gate_opt = _SparseAdaGrad(network.gate)
    dense_opt = Adam(network[2:])
    path_table, offset = PathTable(starts, targets), 0
    while offset < len(targets):
        batch = slice(
            offset,
            offset
            + min(max(int((tokens_seen + offset) * BATCH_SHARE), MIN_BATCH), MAX_BATCH),
        )
        classes, nodes = path_table[batch]
        batch_windows = embed_opt.pick(windows[batch])
        nodes = nodes._replace(row=gate_opt.pick(nodes.row))
        grads = gradient(
            Network(embed_opt.picked, gate_opt.picked, *network[2:]),
            batch_windows,
            classes,
            nodes,
        )
        embed_opt.step(grads.embedding)
        gate_opt.step(grads.gate)
        dense_opt.step(grads[2:], LAYER_RATE / math.sqrt(1 + dense_opt.steps / 50))
        offset = batch.stop
    return network


class _SparseAdaGrad:
    """AdaGrad optimizer for a weight table where each batch updates only a few rows."""

    def __init__(self, table: np.ndarray):
        self._table = table
        self._squares = np.full(len(table), 0.1, np.float32)
        self._places = np.zeros(len(table), np.intp)

    def pick(self, rows: np.ndarray) -> np.ndarray:
        """Gather the distinct `rows` into `picked` and return each input row's index in it."""
        is_used = np.zeros(len(self._table), bool)
        is_used[rows] = True
        self._used = np.flatnonzero(is_used)
        self.picked = self._table.take(self._used, axis=0)
        self._places[self._used] = np.arange(len(self._used))
        return self._places.take(rows)

    def step(self, grads: np.ndarray) -> None:
        sum_squares = (
            self._squares.take(self._used)
            + np.einsum("ij,ij->i", grads, grads) / grads.shape[1]
        )
        self._squares.put(self._used, sum_squares)
        grads *= (ROW_RATE / np.sqrt(sum_squares))[:, None]
        self.picked -= grads
        _put_rows(self._table, self._used, self.picked)


def _to_row_index(ids: np.ndarray) -> np.ndarray:
    return ids - np.maximum(ids - OWN_ROWS, 0) // SHARED_ROWS * SHARED_ROWS


def _forward_hidden(
    network: Network, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated input embeddings [token, feature] and the hidden activations [token, unit]."""
    inputs = network.embedding.take(windows, axis=0).reshape(len(windows), -1)
    hidden = _product(inputs, network.hidden)
    hidden += network.hidden_bias
    return inputs, np.maximum(hidden, 0, out=hidden)


def _class_logits(network: Network, hidden: np.ndarray) -> np.ndarray:
    logits = _product(np.asfortranarray(network.output), hidden.T)
    logits += network.output_bias
    return logits


def _digit_logits(network: Network, gated: np.ndarray, nodes: PathNodes) -> np.ndarray:
    """Compute digit logits, masking digits beyond each node's width.

    The mask is an upper bound: far below any logit for invalid digits, and far above for valid ones.
    """
    logits = _product(np.asfortranarray(network.branch), gated.T)
    widths, digits = (
        (_LOGIT_BOUND * values).astype(logits.dtype)
        for values in (nodes.width, np.arange(BRANCHES) + 0.5)
    )
    return np.minimum(logits, widths - digits[:, None], out=logits)


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of each column's target row. Overwrites `logits`, as does `_softmax_gradient`."""
    logits -= logits.max(axis=0)
    return logits.take(_flat_indices(targets)) - np.log(
        np.exp(logits, out=logits).sum(axis=0)
    )


def _softmax_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    logits.ravel()[_flat_indices(targets)] -= 1
    return logits


def _flat_indices(targets: np.ndarray) -> np.ndarray:
    return targets * len(targets) + np.arange(len(targets))


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in blocks along the longest dimension."""
    dims = n_rows, n_inner, n_cols = *left.shape, right.shape[1]
    block_size = (
        max(_SMALL_PRODUCT * max(dims) // max(math.prod(dims), 1) // 64, 1) * 64
    )
    blocks = [
        slice(start, start + block_size) for start in range(0, max(dims), block_size)
    ]
    if n_inner == max(dims):
        return sum(left[:, block] @ right[block] for block in blocks)
    result = np.empty((n_rows, n_cols), left.dtype)
    for block in blocks:
        row_slice, col_slice = (
            (block, slice(None)) if n_rows > n_cols else (slice(None), block)
        )
        np.matmul(
            left[row_slice], right[:, col_slice], out=result[row_slice, col_slice]
        )
    return result


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign `values` to `table[rows]`. Viewing each row as a single element makes the copy several times faster."""
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(rows, values.view(row_dtype))


def _add_rows(totals: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scatter-add `values` into `totals[rows]`. Viewing float pairs as complex numbers halves the element count."""
    complex_dtype = np.result_type(values, 1j)
    n_cols = values.shape[1] // 2
    flat_indices = (
        np.arange(len(totals) * n_cols).reshape(-1, n_cols).take(rows, axis=0)
    )
    np.add.at(
        totals.view(complex_dtype).ravel(),
        flat_indices.ravel(),
        values.view(complex_dtype).ravel(),
    )
    return totals

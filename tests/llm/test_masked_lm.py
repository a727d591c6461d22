import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starsift.llm import window_network
from starsift.llm.masked_lm import (
    UNSEEN_COUNT,
    fit_masked_model,
    score_corpus,
    score_documents,
)
from starsift.llm.window_network import (
    BRANCHES,
    OWN_ROWS,
    SHARED_ROWS,
    Network,
    gradient,
    log_probabilities,
    compute_softmax_paths,
)
from starsift.llm.words import WITH_PUNCTUATION, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    table,
    add_conflicting_columns,
)

GRAMMAR = [
    ["the", "a"],
    ["old", "red", "shy"],
    ["cat", "fox", "owl", "bee"],
    ["sees", "likes"],
    ["us", "them"],
    ["."],
]


def sentences(seed, count=40):
    rng = random.Random(seed)
    return [rng.choice(choices) for _ in range(count) for choices in GRAMMAR]


def get_token_ranks(model, tokens):
    hashes = split_words(pa.array([" ".join(tokens)]), WITH_PUNCTUATION).hashes().values
    return model.tokens.frequent.value.get(hashes, model.tokens.starts[-1]).tolist()


def get_embedding_row(index):
    return index if index < OWN_ROWS else OWN_ROWS + (index - OWN_ROWS) % SHARED_ROWS


def log_probability(model, tokens, position):
    """Compute a single token's log probability without the batched implementation."""
    ranks = get_token_ranks(model, tokens)
    starts = model.tokens.starts
    unseen_prob = UNSEEN_COUNT / (model.tokens.occurrences.sum() + 1)
    if ranks[position] == starts[-1]:
        return np.log(unseen_prob)
    context_positions = [
        position + offset
        for offset in range(-model.network.radius, model.network.radius + 1)
        if offset
    ]
    window = [
        get_embedding_row(ranks[i] + 1) if 0 <= i < len(tokens) else 0
        for i in context_positions
    ]
    return np.log(1 - unseen_prob) + leaf_log_probability(
        model.network, starts, window, ranks[position]
    )


def leaf_log_probability(network, starts, window, rank):
    """Sum log probabilities down the hierarchical softmax tree, narrowing the candidate tokens at each level."""
    hidden = np.maximum(
        network.embedding[window].ravel() @ network.hidden + network.hidden_bias, 0
    ).astype(float)
    node = sum(start <= rank for start in starts) - 1
    logits = network.output @ hidden + network.output_bias[:, 0]
    log_prob = logits[node] - np.log(np.exp(logits).sum())
    candidates = range(starts[node], starts[node + 1])
    while len(candidates) > 1:
        branch = candidates.index(int(rank)) % BRANCHES
        logits = (network.branch @ (hidden * network.gate[get_embedding_row(node)]))[
            : len(candidates)
        ]
        log_prob += logits[branch] - np.log(np.exp(logits).sum())
        node = len(starts) + node * BRANCHES + branch
        candidates = candidates[branch::BRANCHES]
    return log_prob


def make_random_network(n_classes):
    rng = np.random.default_rng(0)
    return Network(
        *(
            rng.normal(0, 0.3, param.shape)
            for param in Network.untrained(np.ones(n_classes), 2, 0)
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        documents(spark, [*map(sentences, range(3000)), *EDGE_CASE_TEXTS])
    )


def test_held_out_perplexity_is_near_optimal_and_far_below_shuffled_text(spark, model):
    held_out = sentences(-1)
    texts = [
        held_out,
        random.Random(0).sample(held_out, len(held_out)),
        ["unseen", "words"] * 9,
    ]
    scored = score_documents(documents(spark, texts), model).sort("doc_id").collect()
    natural, shuffled, unseen = (row.pseudo_perplexity for row in scored)
    assert natural < 1.1 * np.prod([len(choices) for choices in GRAMMAR]) ** (
        1 / len(GRAMMAR)
    )
    assert 5 * natural < shuffled < unseen


def test_document_score_is_sum_of_token_log_probabilities(spark, model):
    texts = [["the"], ["a", "zebra", "sees", "us", "."], sentences(1, 400)]
    for row in score_documents(documents(spark, texts).coalesce(1), model).collect():
        tokens = texts[row.doc_id]
        contexts = (
            (tokens[max(i - 2, 0) : i + 3], min(i, 2)) for i in range(len(tokens))
        )
        assert row.n_tokens == len(tokens)
        assert row.pseudo_log_likelihood == pytest.approx(
            sum(log_probability(model, *context) for context in contexts), rel=1e-4
        )


def test_probabilities_sum_to_one_and_respond_to_context_differently_per_token():
    starts = np.array([0, 1, 3, 35, 68, 1200, 40_000])
    network = make_random_network(len(starts) - 1)
    ranks = np.arange(starts[-1])
    log_probs_a, log_probs_b = (
        log_probabilities(network, starts, np.full((len(ranks), 4), row), ranks)
        for row in (1, 2)
    )
    assert np.exp(log_probs_a).sum() == pytest.approx(1) and np.exp(
        log_probs_b
    ).sum() == pytest.approx(1)
    assert len(np.unique((log_probs_a - log_probs_b).round(12))) == len(ranks)


def test_tokens_beyond_max_tokens_keep_their_counts(spark):
    unigram = fit_masked_model(
        documents(spark, ["a " * 9 + "b " * 5 + "c"]), epochs=0, max_tokens=1
    )
    unseen_prob = UNSEEN_COUNT / 16
    texts = ["a", "b", "c", "z", "b a b c z", "b a b c z"]
    probs = {
        token: count / 15 * (1 - unseen_prob)
        for token, count in {"a": 9, "b": 5, "c": 1}.items()
    } | {"z": unseen_prob}
    scored = score_documents(documents(spark, texts), unigram).sort("doc_id").collect()
    expected = [sum(np.log(probs[token]) for token in text.split()) for text in texts]
    assert [row.pseudo_log_likelihood for row in scored] == pytest.approx(
        expected, rel=1e-5
    )


def test_duplicate_texts_score_identically_across_shards(spark):
    scored = score_corpus(
        documents(spark, [generate_words(0, 50)] * 9), max_tokens=3
    ).drop("doc_id", "text")
    assert scored.count() == 9 and [
        row.n_tokens for row in scored.distinct().collect()
    ] == [50]


def test_outperforms_unigram_baseline_on_held_out_documents(spark, warehouse):
    docs = spark.read.parquet(f"{warehouse}/documents.parquet")
    scored = score_documents(
        docs.where("doc_id % 5 = 0"), fit_masked_model(docs.where("doc_id % 5 != 0"))
    ).toPandas()

    def tokenize(text):
        return re.findall(
            rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", text.encode().lower()
        )

    train_docs = pd.read_parquet(f"{warehouse}/documents.parquet").query(
        "doc_id % 5 != 0"
    )
    counts = Counter(token for text in train_docs.text for token in tokenize(text))
    held_out_counts = [
        counts.get(token, UNSEEN_COUNT)
        for text in scored.text
        for token in tokenize(text)
    ]
    unigram_perplexity = np.exp(
        -np.log(np.array(held_out_counts) / counts.total()).mean()
    )
    assert scored.n_tokens.sum() == len(held_out_counts)
    assert (
        np.exp(-scored.pseudo_log_likelihood.sum() / len(held_out_counts))
        < 0.7 * unigram_perplexity
    )


def test_context_distinguishes_rare_tokens_in_same_class(spark):
    common = [f"w{i}" for i in range(2100)]
    model = fit_masked_model(
        documents(spark, [common] * 101 + ["ping pong", "tick tock"] * 100), epochs=3
    )
    assert (
        len(
            set(
                compute_softmax_paths(
                    model.tokens.starts,
                    np.array(get_token_ranks(model, ["ping pong tick tock"])),
                )[0]
            )
        )
        == 1
    )
    scored = score_documents(
        documents(spark, ["ping pong", "tick tock", "ping tock", "tick pong"]), model
    )
    likelihoods = [row.pseudo_log_likelihood for row in scored.sort("doc_id").collect()]
    assert sum(likelihoods[:2]) > sum(likelihoods[2:]) + 1


def test_single_epoch_trains_on_every_position_of_short_texts(spark):
    texts = ["ping pong", "tick tock"]
    model = fit_masked_model(documents(spark, texts * 20_000))
    assert all(
        row.pseudo_perplexity < 1.2
        for row in score_documents(documents(spark, texts), model).collect()
    )


@pytest.mark.parametrize("starts", [[0, 1], [0, 1, 3, 40, 2000, 5_000_000]])
def test_precomputed_paths_match_per_batch_paths(starts):
    starts = np.array(starts)
    ranks = (starts[-1] ** np.random.default_rng(0).random(40_000)).astype(np.int64) - 1
    path_table = window_network.PathTable(starts, ranks)
    for batch in (slice(0, 1), slice(1, 3000), slice(39_000, 41_000)):
        (classes, nodes), (expected_classes, expected_nodes) = path_table[
            batch
        ], compute_softmax_paths(starts, ranks[batch])
        assert all(
            map(
                np.array_equal,
                (classes, *nodes[:-1]),
                (expected_classes, *expected_nodes[:-1]),
            )
        )
        assert set(nodes.levels) == set(expected_nodes.levels)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    starts = np.array([0, 1, 3, 40, 50_000])
    network = make_random_network(len(starts) - 1)
    windows = rng.integers(90, size=(20, 4))
    ranks = np.append([0, 1, 2, 3, 35, 39], rng.integers(starts[-1], size=14))

    def loss(network):
        return -sum(
            leaf_log_probability(network, starts, window, rank)
            for window, rank in zip(windows, ranks)
        )

    for name, grad in (
        gradient(network, windows, *compute_softmax_paths(starts, ranks))
        ._asdict()
        .items()
    ):
        step = 1e-7 * rng.normal(size=grad.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-4
        ), name


def test_edge_case_rows_and_empty_corpus(spark):
    empty_model = fit_masked_model(documents(spark, []))
    docs = add_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    ).selectExpr("*", "'old' as n_tokens")
    scored = score_documents(docs, empty_model)
    assert_conflicting_columns_preserved(scored)
    for row in scored.collect():
        assert (
            (row.n_tokens == 0)
            == (row.pseudo_log_likelihood == 0)
            == (row.pseudo_perplexity is None)
        )
    assert (
        scored.where("n_tokens = 0").count() == 6
        and score_documents(documents(spark, []), empty_model).collect() == []
    )

"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

A small network (see `window_network`) predicts each token from its left and right context, and a document's
score is the sum of these conditional log-probabilities. Outliers at both ends are worth inspecting: garbled or
foreign text is hard to predict, while repetitive junk is much easier to predict than prose.

The vocabulary covers every token in the corpus and stays in Spark. Texts are hash-partitioned into *shards* by
content, and each shard receives the ranks of its own rare tokens. Scores therefore do not depend on input
partitioning, cluster size or broadcast size.

Tokens are runs of letters and digits or runs of other symbols, with A-Z lower-cased.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import KeyMap, Ragged, sizes_to_offsets
from starsift.llm.batches import map_chunks, sum_partition_vectors
from starsift.llm.rows import pack, text_digest, unpack
from starsift.llm.window_network import (
    Network,
    log_probabilities,
    build_context_windows,
    train_epoch,
)
from starsift.llm.words import WITH_PUNCTUATION, split_words
from starsift.operators.joins import GROUP_SIZE, lookup_join
from starsift.operators.ranking import number_rows
from starsift.session import get_parallelism
from starsift.workspace import materialize_as_table, temporary_table

SHARD_TOKENS, MIN_SHARDS = 1 << 19, 4
# Token counts within a frequency class differ by a factor of less than 2 ** (1 / CLASSES_PER_OCTAVE).
CLASSES_PER_OCTAVE = 2
UNSEEN_COUNT = 0.5

_RARE_RANK = -1
_CHUNKS_PER_COUNT = 8
# Weight updates are quantized to multiples of this value, so their sum does not depend on order.
_RESOLUTION = 2.0**-20


class RankedVocabulary(NamedTuple):
    """The vocabulary, ranked from 0 by descending count."""

    frequent: Broadcast  # a `KeyMap` from token to rank
    rare: DataFrame  # token and rank of the remaining tokens
    starts: (
        np.ndarray
    )  # the first rank of each frequency class, followed by the vocabulary size
    occurrences: np.ndarray  # total count per frequency class


class MaskedModel(NamedTuple):
    tokens: RankedVocabulary
    network: Network


class _Shards(NamedTuple):
    """Deduplicated texts, partitioned into `count` shards."""

    texts: DataFrame  # the columns of `_deduplicate_texts`, plus shard
    rare: DataFrame  # shard, token and rank
    count: int


def fit_masked_model(
    docs: DataFrame,
    radius: int = 2,
    epochs: int = 1,
    max_tokens: int = 1 << 18,
    seed: int = 0,
    text: str = "text",
) -> MaskedModel:
    """Build the vocabulary and train on all documents, with `radius` context tokens on each side.

    An epoch masks every token of every text once, in rounds that each use twice as many shards as the previous one.
    All shards in a round start from the same weights, and their updates are averaged. The ranks of the `max_tokens`
    most frequent tokens are broadcast and the rest are joined, so `max_tokens` affects only performance.

    Null and empty texts contribute nothing, duplicate rows each count, and other columns are ignored.
    Empty input produces a model that treats every token as unseen.
    """
    texts = docs.select(F.col(text).alias("text"))
    tokens = _rank_tokens(texts, max_tokens)
    with _training_shards(texts, tokens) as shards:
        return _fit_on_shards(shards, tokens, radius, epochs, seed)


def score_documents(
    docs: DataFrame, model: MaskedModel, text: str = "text"
) -> DataFrame:
    """Add n_tokens, pseudo_log_likelihood (natural log, summed over all tokens) and pseudo_perplexity.

    A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. An out-of-vocabulary token gets
    the probability of `UNSEEN_COUNT` occurrences, regardless of context. All rows are preserved, including
    duplicates, and existing columns with those three names are overwritten. Empty input produces empty output.
    """
    with temporary_table(
        _deduplicate_texts(docs.select(F.col(text).alias("text")), model.tokens)
    ) as texts:
        num_shards = _choose_num_shards(texts.agg(F.sum("n_tokens")).first()[0] or 0)
        sharded = texts.withColumn(
            "shard", F.expr(f"pmod(xxhash64(digest), {num_shards})")
        )
        return _with_scores(
            docs,
            text,
            _Shards(sharded, _lookup_rare_ranks(sharded, model.tokens), num_shards),
            model,
        )


def score_corpus(
    docs: DataFrame,
    radius: int = 2,
    epochs: int = 1,
    max_tokens: int = 1 << 18,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Fit a model and score the same documents, preprocessing once. See `fit_masked_model` and `score_documents`."""
    texts = docs.select(F.col(text).alias("text"))
    tokens = _rank_tokens(texts, max_tokens)
    with _training_shards(texts, tokens) as shards:
        deduplicated = shards._replace(texts=shards.texts.where("turn = 0"))
        return _with_scores(
            docs,
            text,
            deduplicated,
            _fit_on_shards(shards, tokens, radius, epochs, seed),
        )


def _rank_tokens(texts: DataFrame, max_tokens: int) -> RankedVocabulary:
    def count_tokens(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        hashes = (
            split_words(chunk["text"], WITH_PUNCTUATION).hashes().values
            for chunk in chunks
        )
        while batch := list(islice(hashes, _CHUNKS_PER_COUNT)):
            yield np.unique(np.concatenate(batch).view(np.int64), return_counts=True)

    token_counts = (
        map_chunks(texts, count_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    with temporary_table(token_counts) as counts:
        ranks = number_rows(counts, [F.desc("n"), "token"]).selectExpr(
            "token", "position - 1 as rank"
        )
        classes = counts.groupBy(
            F.floor(CLASSES_PER_OCTAVE * F.log2("n")).alias("level")
        )
        _, sizes, occurrences = (
            classes.agg(F.count("*"), F.sum("n"))
            .toArrow()
            .sort_by([("level", "descending")])
        )
    frequent = KeyMap.of(
        *map(np.asarray, ranks.where(F.col("rank") < max_tokens).toArrow())
    )
    broadcast = texts.sparkSession.sparkContext.broadcast(frequent)
    return RankedVocabulary(
        broadcast,
        ranks.where(F.col("rank") >= max_tokens),
        sizes_to_offsets(sizes),
        occurrences.to_numpy(),
    )


def _deduplicate_texts(texts: DataFrame, tokens: RankedVocabulary) -> DataFrame:
    """Encode texts as token ranks and return one row per distinct text.

    The columns are digest, n_tokens, copies, the packed `ranks` (with `_RARE_RANK` as a placeholder for rare
    tokens), and the `rare` tokens that correspond to those placeholders.
    """
    frequent = tokens.frequent

    def encode_texts(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            hashes = split_words(chunk["text"], WITH_PUNCTUATION).hashes()
            ranks = frequent.value.get(hashes.values, _RARE_RANK).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(ranks.itemsize * hashes.offsets.astype(np.int32)),
                pa.py_buffer(ranks),
            ]
            rare = (
                hashes.holding(hashes.values.view(np.int64))
                .where(ranks == _RARE_RANK)
                .to_arrow()
            )
            yield chunk["digest"], hashes.sizes, pa.Array.from_buffers(
                pa.binary(), len(chunk), buffers
            ), rare

    schema = "digest binary, n_tokens long, ranks binary, rare array<long>"
    encoded = map_chunks(
        texts.withColumn("digest", text_digest("text")), encode_texts, schema
    )
    return encoded.groupBy(*encoded.columns).agg(F.count("*").alias("copies"))


def _choose_num_shards(tokens: int) -> int:
    return max(math.ceil(tokens / SHARD_TOKENS), MIN_SHARDS)


def _lookup_rare_ranks(
    sharded: DataFrame, tokens: RankedVocabulary, *extra_cols: str
) -> DataFrame:
    """Look up the ranks of each shard's rare tokens. Tokens are distinct per shard, so the join has no hot keys."""
    return (
        sharded.select("shard", F.explode("rare").alias("token"), *extra_cols)
        .distinct()
        .join(tokens.rare, "token")
    )


@contextmanager
def _training_shards(texts: DataFrame, tokens: RankedVocabulary) -> Iterator[_Shards]:
    """Yield materialized shards, partitioned by `rounds_left` so that each round reads only its own.

    Duplicates of a text are distributed round-robin to avoid skew: each `turn` gets `share` of the copies.
    """
    num_shards = _choose_num_shards(tokens.occurrences.sum())
    salted = _deduplicate_texts(texts, tokens).selectExpr(
        "*", f"explode(sequence(0, least(copies, {num_shards}) - 1)) as turn"
    )
    sharded = salted.selectExpr(
        "*",
        f"(copies - turn + {num_shards - 1}) div {num_shards} as share",
        f"(pmod(xxhash64(digest), {num_shards}) + turn) % {num_shards} as shard",
    ).withColumn(
        "rounds_left", F.expr(f"length(bin({num_shards} div (shard + 1))) - 1")
    )
    with (
        temporary_table(sharded, partition_by=["rounds_left"]) as sharded,
        temporary_table(
            _lookup_rare_ranks(sharded, tokens, "rounds_left"),
            partition_by=["rounds_left"],
        ) as rare,
    ):
        yield _Shards(sharded, rare, num_shards)


def _fit_on_shards(
    shards: _Shards, tokens: RankedVocabulary, radius: int, epochs: int, seed: int
) -> MaskedModel:
    model = MaskedModel(tokens, Network.untrained(tokens.occurrences, radius, seed))
    tokens_per_shard = tokens.occurrences.sum() / shards.count
    rounds = range(shards.count.bit_length())
    for round_idx, (_, rounds_left) in enumerate(
        product(range(epochs if tokens_per_shard else 0), reversed(rounds))
    ):
        tables = (
            table.where(F.col("rounds_left") == rounds_left)
            for table in (shards.texts, shards.rare)
        )
        round_shards = _Shards(
            *tables, (shards.count >> rounds_left) - (shards.count >> rounds_left + 1)
        )
        model = _train_round(model, round_shards, tokens_per_shard, seed, round_idx)
    return model


def _train_round(
    model: MaskedModel,
    shards: _Shards,
    tokens_per_shard: float,
    seed: int,
    round_idx: int,
) -> MaskedModel:
    """Train on each shard of round `round_idx` (zero-based) and apply the mean update, weighted by token count."""
    network = model.network
    starts = model.tokens.starts
    vector_size = len(network.flat()) + 1

    def train_shard(texts: pa.Table, ranks: Ragged) -> pa.Table:
        examples = ranks.take(
            np.repeat(np.arange(len(texts)), texts["share"].to_numpy())
        )
        trained = train_epoch(
            network,
            starts,
            examples,
            int(round_idx * tokens_per_shard),
            np.random.default_rng([seed, round_idx]),
        )
        weight = np.float32(len(examples.values) / tokens_per_shard / _RESOLUTION)
        update = np.rint(
            weight * np.append(trained.flat() - network.flat(), np.float32(1))
        )
        return pa.table({"change": [update.tobytes()]})

    def sum_updates(chunks: Iterator[pa.RecordBatch]) -> np.ndarray:
        updates = (
            np.frombuffer(value.as_buffer(), np.float32)
            for chunk in chunks
            for value in chunk["change"]
        )
        total = sum(updates, np.zeros(vector_size))
        return total.astype(np.min_scalar_type(-1 - int(np.abs(total).max())))

    total = sum_partition_vectors(
        _map_shards(shards, starts[-1], train_shard, "change binary"),
        sum_updates,
        vector_size,
        _num_tasks(shards),
    )
    return model._replace(network=network.moved(total[:-1] / max(total[-1], 1)))


def _with_scores(
    docs: DataFrame, text: str, shards: _Shards, model: MaskedModel
) -> DataFrame:
    network = model.network
    starts = model.tokens.starts
    unseen_prob = UNSEEN_COUNT / (model.tokens.occurrences.sum() + 1)

    def score_shard(texts: pa.Table, ranks: Ragged) -> pa.Table:
        known = np.flatnonzero(ranks.values < starts[-1])
        log_p = np.full(len(ranks.values), math.log(unseen_prob))
        windows = build_context_windows(ranks, network.radius).take(known, axis=0)
        log_p[known] = log_probabilities(
            network, starts, windows, ranks.values[known]
        ) + math.log1p(-unseen_prob)
        scores = {
            "pseudo_log_likelihood": ranks.holding(log_p).sums(),
            GROUP_SIZE: texts["copies"],
        }
        return pa.table(
            {"digest": texts["digest"], "n_tokens": texts["n_tokens"], **scores}
        )

    schema = (
        f"digest binary, n_tokens long, pseudo_log_likelihood double, {GROUP_SIZE} long"
    )
    scores = materialize_as_table(_map_shards(shards, starts[-1], score_shard, schema))
    scored = lookup_join(pack(docs, digest=text_digest(text)), scores, ["digest"])
    scored = scored.withColumn(
        "pseudo_perplexity",
        F.exp(F.try_divide(-F.col("pseudo_log_likelihood"), "n_tokens")),
    )
    return unpack(scored, ["n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"])


def _map_shards(
    shards: _Shards,
    unseen_rank: int,
    kernel: Callable[[pa.Table, Ragged], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each shard's texts, sorted by digest, and their ranks. Unknown tokens get `unseen_rank`."""

    def process_shard(texts: pa.Table, rare_ranks: pa.Table) -> pa.Table:
        texts = texts.sort_by("digest")
        lookup = KeyMap.of(
            rare_ranks["token"].to_numpy(), rare_ranks["rank"].to_numpy()
        )
        ranks = np.frombuffer(b"".join(texts["ranks"].to_pylist()), np.int32).astype(
            np.int64
        )
        ranks[ranks == _RARE_RANK] = lookup.get(
            Ragged.of(texts["rare"]).values.view(np.uint64), unseen_rank
        )
        return kernel(
            texts, Ragged(ranks, sizes_to_offsets(texts["n_tokens"].to_numpy()))
        )

    sides = (shards.texts, "shard"), (
        shards.rare.selectExpr("shard as asker", "token", "rank"),
        "asker",
    )
    texts, rare_ranks = (
        side.repartition(_num_tasks(shards), key).groupBy(key) for side, key in sides
    )
    return texts.cogroup(rare_ranks).applyInArrow(process_shard, schema)


def _num_tasks(shards: _Shards) -> int:
    return min(shards.count, get_parallelism(shards.texts.sparkSession))

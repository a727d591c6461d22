"""Content-based item similarity from review text. Items do not need to have any raters in common."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import NOISE, round_for_comparison
from starsift.operators.ranking import number_rows, top_k
from starsift.operators.relational import Keys, select_keys
from starsift.workspace import materialize, get_materialized_size

# Targets are processed in blocks of this many matrix cells, which caps each broadcast at 8 MB.
BLOCK_CELLS = 1_000_000
_MAX_WORDS = 100_000


def text_neighbors(
    features: DataFrame, key: str, targets: Keys, k: int = 10
) -> DataFrame:
    """Find each target's `k` nearest neighbors by TF-IDF cosine similarity. Columns: target, rank, neighbor, sim.

    `features` holds key, word and rel_freq for a top-k vocabulary, as returned by `relative_frequency`,
    so the size of an item's vector is bounded regardless of its number of documents.
    """
    term_weights = (
        features.where(F.col(key).isNotNull())
        .groupBy(key, "word")
        .agg(F.sum("rel_freq").alias("weight"))
    )
    vectors = materialize(
        term_weights.groupBy(key).agg(
            F.collect_list(F.struct("word", "weight")).alias("entries")
        )
    )
    doc_frequencies = (
        vectors.select(F.explode("entries.word").alias("word")).groupBy("word").count()
    )
    idf_df = doc_frequencies.select(
        "word", F.log(get_materialized_size(vectors).rows / F.col("count")).alias("idf")
    )
    idf = idf_df.limit(_MAX_WORDS + 1).toArrow()
    if idf.num_rows > _MAX_WORDS:
        raise ValueError(f"this needs a vocabulary of at most {_MAX_WORDS} words")

    target_vectors = materialize(select_keys(vectors, key, targets))
    rows_per_block = BLOCK_CELLS // max(idf.num_rows, 1000)
    blocks = [target_vectors]
    if get_materialized_size(target_vectors).rows > rows_per_block:
        numbered = number_rows(target_vectors, [key])
        n_blocks = math.ceil(
            get_materialized_size(target_vectors).rows / rows_per_block
        )
        blocks = [
            numbered.where(F.col("position") % n_blocks == block_id)
            for block_id in range(n_blocks)
        ]

    block_results = []
    for block in map(DataFrame.toArrow, blocks):
        broadcast_targets = vectors.sparkSession.sparkContext.broadcast(
            (
                block[key].combine_chunks(),
                _unit_vectors(block["entries"].combine_chunks(), idf),
            )
        )
        candidates = (
            _top_k_candidates(vectors, key, broadcast_targets, idf, k)
            .where("target != neighbor")
            .where(round_for_comparison("sim") > 0)
        )
        block_results.append(
            materialize(
                top_k(
                    candidates,
                    [round_for_comparison("sim").desc(), "neighbor"],
                    k,
                    by=["target"],
                )
            )
        )
        broadcast_targets.destroy()
    return reduce(DataFrame.union, block_results).select(
        "target", "rank", "neighbor", "sim"
    )


def _top_k_candidates(
    vectors: DataFrame, key: str, broadcast_targets: Broadcast, idf: pa.Table, k: int
) -> DataFrame:
    """Select each target's top `k` candidates per slice of `vectors`, plus ties and one extra to allow for a self-match."""
    rows_per_slice = BLOCK_CELLS // max(idf.num_rows, 1000)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_keys, target_vectors = broadcast_targets.value
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_slice):
                items = batch.slice(start, rows_per_slice)
                sims = target_vectors @ _unit_vectors(items["entries"], idf).T
                cutoff_idx = min(k, items.num_rows - 1)
                threshold = -np.partition(-sims, cutoff_idx, axis=1)[:, [cutoff_idx]]
                target_idx, item_idx = np.nonzero(
                    (sims >= threshold - NOISE) & (sims > 0)
                )
                yield pa.record_batch(
                    {
                        "target": target_keys.take(target_idx),
                        "neighbor": items[key].take(item_idx),
                        "sim": sims[target_idx, item_idx],
                    }
                )

    key_type = vectors.schema[key].dataType.simpleString()
    return vectors.mapInArrow(
        score_batches, f"target {key_type}, neighbor {key_type}, sim double"
    )


def _unit_vectors(entries: pa.ListArray, idf: pa.Table) -> np.ndarray:
    """Build a dense matrix of L2-normalized TF-IDF rows. All-zero rows stay zero."""
    words, weights = entries.flatten().flatten()
    tfidf = np.zeros((len(entries), idf.num_rows))
    tfidf[
        pc.list_parent_indices(entries).to_numpy(),
        pc.index_in(words, idf["word"]).to_numpy(),
    ] = weights
    tfidf *= idf["idf"].to_numpy()
    norms = np.linalg.norm(tfidf, axis=1, keepdims=True)
    return tfidf / np.where(norms > 0, norms, 1)

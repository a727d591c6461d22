"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Two signatures collide on each coordinate with probability equal to the Jaccard similarity of their sets. Each
distinct set is indexed under all its (coordinate, value) pairs, and a pair of sets is retained if it collides in
enough posting lists. Collisions are counted without scanning the long lists (DivideSkip: Li, Lu and Lu, 2008):

- *Prefix merging.* Any candidate that reaches the match threshold must be in one of a set's shortest lists. Only
  those are merged, so a passage quoted by many documents generates no candidate pairs.
- *Skip merging.* Candidates are then looked up directly in the long lists, and each is pruned as soon
  as the remaining lists cannot bring it up to the threshold.

Retained pairs are verified on their full sets, so there are no false positives. Counting runs in the tiles of
`linking`, which handle near-duplicate groups at linear cost and never materialize a rejected pair as a row.

Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than the shingle width is
a single shingle. A null or blank text has an empty set and matches nothing.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import Ragged, splitmix64, concat_ranges
from starsift.llm.batches import map_chunks
from starsift.llm.bloom import build_bloom_filter, may_contain
from starsift.llm.linking import Comparison, linked_components
from starsift.llm.shingle_sets import (
    assign_component_ids,
    compute_set_digests,
    exact_threshold,
    threshold_overlaps,
    iter_unseen_sets,
    overlaps,
    with_components,
    resolve_digest_collisions,
)
from starsift.llm.words import text_shingles
from starsift.operators.arrays import to_lists
from starsift.operators.joins import GROUP_SIZE, lookup_join
from starsift.workspace import materialize_as_table, temporary_table

_PROBES_PER_MERGE = 32
_LISTS_PER_SKIP = 32


def minhash_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    coordinates: int = 128,
    miss_rate: float = 1e-7,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id, kept and component_size per input row.

    Documents are linked when their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.
    A pair exactly at the threshold is missed with probability at most `miss_rate`. More similar pairs are missed
    far less often, and exact duplicates never. `component_id` is the smallest id in the connected component, and
    `kept` is true for rows with that id.

    Texts are never truncated. Rows are identified by their text, so ids may be null or duplicated;
    `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    ratio = exact_threshold(threshold)
    min_matches = match_threshold(coordinates, threshold, miss_rate)
    if width < 1 or min_matches < 1:
        raise ValueError(
            "width must be at least 1, and the coordinates enough for this threshold and miss rate"
        )
    texts = docs.select(
        F.col(text).alias("text"), F.col(id).cast("long").alias("doc_id")
    )

    with temporary_table(
        _build_signature_table(texts, width, coordinates)
    ) as signatures:
        signatures, digest_collisions = resolve_digest_collisions(signatures)
        members = materialize_as_table(signatures.drop("signature"))
        # Each task emits a signature only once per set, so few duplicates are left to drop here.
        with temporary_table(
            signatures.where("signature is not null")
            .dropDuplicates(["node"])
            .drop("doc_id")
        ) as nodes:
            candidates = materialize_as_table(
                _build_prefix_index(nodes, min_matches).join(nodes, "node")
            )

    with temporary_table(
        candidates.join(
            _recompute_shingle_sets(
                candidates, texts.select("text"), width, digest_collisions
            ),
            "node",
        )
    ) as nodes:
        components = linked_components(nodes, _make_comparator(min_matches, ratio))
        result = assign_component_ids(
            materialize_as_table(with_components(members, components))
        )
    return result.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id as kept",
        "component_size",
    )


def match_threshold(coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold with a false negative rate of at most `miss_rate` at this similarity."""
    probabilities = (
        math.comb(coordinates, count)
        * similarity**count
        * (1 - similarity) ** (coordinates - count)
        for count in range(coordinates)
    )
    return sum(cumulative <= miss_rate for cumulative in accumulate(probabilities))


def compute_signatures(sets: Ragged, coordinates: int) -> np.ndarray:
    """Return a [set, coordinate] matrix of keys, each hashing a coordinate and its MinHash. Sets must be non-empty."""
    minima = np.empty((coordinates, len(sets.sizes)), np.uint64)
    permuted = np.empty_like(sets.values)
    for coordinate, factor in enumerate(splitmix64(1 + np.arange(coordinates)) | 1):
        np.minimum.reduceat(
            np.multiply(sets.values, factor, out=permuted),
            sets.offsets[:-1],
            out=minima[coordinate],
        )
    return splitmix64(minima.T + np.arange(coordinates, dtype=np.uint64)).view(np.int64)


def find_colliding_pairs(
    left: np.ndarray, prefixes: Ragged, right: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return a [left, right] mask of the signature pairs that agree on at least `min_matches` coordinates.

    `prefixes` holds the prefix keys of the `left` signatures.
    """
    order = np.argsort(right, axis=None)
    posting_keys = right.ravel()[order]
    posting_rows = order // right.shape[1]
    retained = np.zeros((len(left), len(right)), bool)
    for batch_start in range(0, len(left), _PROBES_PER_MERGE):
        rows = np.arange(batch_start, min(batch_start + _PROBES_PER_MERGE, len(left)))
        probes, prefix_keys = left[rows], prefixes.take(rows)
        starts, stops = (
            np.searchsorted(posting_keys, prefix_keys.values, side)
            for side in ("left", "right")
        )
        pair_ids = (
            np.repeat(prefix_keys.rows * len(right), stops - starts)
            + posting_rows[concat_ranges(starts, stops - starts)]
        )
        collisions = np.bincount(pair_ids)
        (a, b), count = (
            np.divmod(np.flatnonzero(collisions), len(right)),
            collisions[collisions > 0],
        )

        is_long = np.ones(probes.shape, bool)
        is_long[
            prefix_keys.rows,
            (probes[prefix_keys.rows] == prefix_keys.values[:, None]).argmax(axis=1),
        ] = False
        for offset in range(0, left.shape[1], _LISTS_PER_SKIP):
            columns = slice(offset, offset + _LISTS_PER_SKIP)
            remaining = is_long[:, offset + _LISTS_PER_SKIP :].sum(axis=1)
            count += (
                (probes[a, columns] == right[b, columns]) & is_long[a, columns]
            ).sum(axis=1)
            can_match = count + remaining[a] >= min_matches
            a = a[can_match]
            b = b[can_match]
            count = count[can_match]
        retained[rows[a], b] = True
    return retained


def _build_signature_table(texts: DataFrame, width: int, coordinates: int) -> DataFrame:
    """Return one row per document. Within a task, only one row per distinct non-empty set has a signature."""

    def hash_documents(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        seen = set()
        for chunk in chunks:
            sets = text_shingles(chunk["text"], width).distinct()
            node, secondary_digest = compute_set_digests(sets)
            set_keys = zip(
                node.tolist(), secondary_digest.tolist(), sets.sizes.tolist()
            )
            unseen = {
                key: row
                for row, key in enumerate(set_keys)
                if key[-1] and key not in seen
            }
            seen.update(unseen)
            rows = np.fromiter(unseen.values(), np.int64)
            indices = np.full(len(chunk), -1)
            indices[rows] = np.arange(len(rows))
            signatures = to_lists(
                compute_signatures(sets.take(rows), coordinates)
            ).take(pa.array(indices, mask=indices < 0))
            yield chunk["doc_id"], node, secondary_digest, sets.sizes, signatures

    return map_chunks(
        texts,
        hash_documents,
        "doc_id long, node long, spare long, n long, signature array<long>",
    )


def _build_prefix_index(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Build the columns `linking` needs, for nodes that collide with others on at least `min_matches` coordinates.

    Two nodes with that many collisions still share a posting list after each drops its `min_matches` - 1 longest.
    """
    postings = nodes.select("node", F.explode("signature").alias("key"))
    lengths = (
        postings.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    )
    with temporary_table(lengths.withColumn(GROUP_SIZE, F.col("length"))) as key_stats:
        sorted_keys = F.sort_array(F.collect_list(F.struct("length", "key")))["key"]
        node_keys = (
            lookup_join(postings, key_stats, ["key"])
            .repartition("node")
            .groupBy("node")
        )
        node_keys = node_keys.agg(
            sorted_keys.alias("keys"), F.sum(F.log("length")).alias("centrality")
        )
        candidates = node_keys.withColumn(
            "n_close", F.size("keys") - min_matches + 1
        ).where("n_close > 0")
        return materialize_as_table(
            candidates.withColumn("keys", F.slice("keys", 1, "n_close"))
        )


def _recompute_shingle_sets(
    nodes: DataFrame, texts: DataFrame, width: int, digest_collisions: list[int]
) -> DataFrame:
    """Return node and shingles for at least the given nodes. Rereading the texts is cheaper than storing all sets."""
    bloom_filter = build_bloom_filter(nodes, F.col("node"))

    def filter_sets(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for node, sets in iter_unseen_sets(chunks, width, digest_collisions):
            rows = np.flatnonzero(may_contain(bloom_filter.value, node.view(np.uint64)))
            selected = sets.take(rows)
            yield node[rows], selected.holding(
                selected.values.view(np.int64)
            ).to_arrow()

    return map_chunks(
        texts, filter_sets, "node long, shingles array<long>"
    ).dropDuplicates(["node"])


def _make_comparator(min_matches: int, threshold: Fraction) -> Comparison:
    def compare(left: pa.Table, right: pa.Table) -> np.ndarray:
        left_sigs, right_sigs = (
            Ragged.of(side["signature"]).values.reshape(len(side), -1)
            for side in (left, right)
        )
        retained = find_colliding_pairs(
            left_sigs, Ragged.of(left["keys"]), right_sigs, min_matches
        )
        rows = np.flatnonzero(retained.any(axis=1))
        columns = np.flatnonzero(retained.any(axis=0))
        overlap_matrix = np.zeros(retained.shape, np.int64)
        overlap_matrix[np.ix_(rows, columns)] = overlaps(
            Ragged.of(left["shingles"]).take(rows),
            Ragged.of(right["shingles"]).take(columns),
        )
        return threshold_overlaps(overlap_matrix * retained, left, right, threshold)

    return compare

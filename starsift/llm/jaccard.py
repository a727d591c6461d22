"""Exact Jaccard self-join on word shingles using vertical partitioning (FS-Join, Rong et al., 2017).

The shingle hash space is split into equal-width ranges called fragments. A document has one segment
in each fragment. The overlap of two documents is computed per fragment and summed per pair. Four
optimizations reduce the work without losing any matching pair:

- Documents with identical sets are deduplicated into one node, so duplicates cost as much as one text.
- A shingle unique to one node cannot add to any overlap. It is dropped from the segments, and nodes with
  too many unique shingles are pruned from the join. Finding them is the only shuffle of all shingles. It runs
  over `WAVES` hash ranges sequentially, so only that fraction of the shuffle data is on disk at a time.
- Candidate pairs must share one of their rarest shingles (prefix filtering), so a passage quoted by
  many documents does not generate candidates.
- Candidates are compared in tiles (see `linking`). A task sums the per-fragment overlaps for a whole tile
  at once, so pairs below the threshold never become rows, and near-duplicates are not compared pair by pair.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width produces one shingle. A null text or one without words has an empty set and matches nothing.
Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import KeyMap, Ragged
from starsift.llm.batches import map_chunks
from starsift.llm.bloom import split_by_bloom_filter
from starsift.llm.bounded import collect_most_frequent
from starsift.llm.linking import Comparison, linked_components, linked_pairs
from starsift.llm.rows import ROW, pack, unpack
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
from starsift.operators.joins import GROUP_SIZE, group_size, lookup_join
from starsift.session import get_parallelism
from starsift.workspace import (
    materialize_as_table,
    materialize_with_metrics,
    temporary_table,
)

# The (node, shingle) pairs are about three times the size of the texts. Each wave scans the texts once.
WAVES = 4
SLICE_SHINGLES = 1_000_000
MAX_COMMON_SHINGLES = 250_000
# Maximum number of blocks a chunk of shingles is partitioned into. More slices require extra shuffle rounds.
MAX_FAN_OUT = 512
_COMMON_IN_CHUNK = 3
_SLICES_PER_TASK = 2


class JaccardLinks(NamedTuple):
    """The result of `jaccard_links`.

    `members` has one row per input row: doc_id, n_shingles and class_id, the smallest id among the
    documents with the same set. `links` has one row per linked pair of classes: class_a, class_b,
    overlap and jaccard.
    """

    members: DataFrame
    links: DataFrame


class _PreparedCorpus(NamedTuple):
    """Materialized tables and comparison function for one self-join."""

    members: DataFrame  # doc_id, text_hash, node, n: one row per document
    nodes: DataFrame  # node, n, class_id: one row per distinct set
    sets: DataFrame  # candidate nodes in the schema `linking` expects, with their `shared` shingles
    compare: Comparison


def jaccard_links(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    fragments: int = 8,
    id: str = "doc_id",
    text: str = "text",
) -> JaccardLinks:
    """Find all pairs of distinct shingle sets whose Jaccard similarity is at least `threshold`.

    Near-duplicates of a text all match each other, so the output size can be inherently quadratic.
    `jaccard_components` finds the clusters without enumerating those pairs.

    Ids may be null or duplicated, and `class_id` is null only if all ids in the class are null. A text without
    words forms its own class. Other columns are ignored, and empty input returns two empty DataFrames.
    """
    corpus = _prepare_corpus(docs, threshold, width, fragments, id, text)
    links = linked_pairs(corpus.sets, corpus.compare)
    for side in "ab":
        node_lookup = corpus.nodes.selectExpr(
            f"node as {side}", f"class_id as id_{side}", f"n as n_{side}"
        )
        links = lookup_join(links, node_lookup, [side])
    classes = lookup_join(corpus.members, corpus.nodes.drop("n"), ["node"])
    return JaccardLinks(
        classes.selectExpr(
            "doc_id", "n as n_shingles", "if(n = 0, doc_id, class_id) as class_id"
        ),
        links.selectExpr(
            "if(id_b < id_a, id_b, id_a) as class_a",
            "if(id_b < id_a, id_a, id_b) as class_b",
            "overlap",
            "overlap / (n_a + n_b - overlap) as jaccard",
        ),
    )


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    fragments: int = 8,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each input row.

    Documents are linked when their Jaccard similarity is at least `threshold`, and `component_id` is the
    smallest id in the connected component. Rows are distinguished by their text, so ids may be null or
    duplicated; `component_id` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns an empty result.
    """
    return assign_component_ids(
        _with_components(_prepare_corpus(docs, threshold, width, fragments, id, text))
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    fragments: int = 8,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per component of `jaccard_components`, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by content. Identical rows are
    deduplicated. Rows without words match nothing, so they are all kept.
    """
    keys = ["doc_id", "text_hash"]
    members = _with_components(
        _prepare_corpus(docs, threshold, width, fragments, id, text)
    ).where("n > 0")
    members = members.withColumn(
        "rank", F.struct(F.isnull("doc_id").alias("unnamed"), *keys)
    )
    representatives = members.groupBy("component").agg(
        F.min("rank").alias("best"), group_size()
    )
    duplicate_members = lookup_join(
        members, representatives.where(F.col(GROUP_SIZE) > 1), ["component"]
    )
    keep_flags = duplicate_members.groupBy(*keys).agg(
        F.expr("any(rank <=> best) as stays"), group_size()
    )
    duplicate_keys, metrics = materialize_with_metrics(
        keep_flags.where(f"not stays or {GROUP_SIZE} > 1"), repeated=F.count_if("stays")
    )

    unmatched, candidates = split_by_bloom_filter(
        pack(docs, doc_id=F.col(id).cast("long"), text_hash=F.xxhash64(text)),
        duplicate_keys,
        keys,
    )
    deduplicated = unmatched.union(
        lookup_join(candidates, duplicate_keys, keys, "left_anti")
    )
    if metrics["repeated"]:
        exact_duplicates = lookup_join(
            candidates, duplicate_keys.where("stays"), keys, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.groupBy(*keys).agg(
                F.min_by(ROW, F.col(ROW).cast("string")).alias(ROW)
            )
        )
    return unpack(deduplicated)


def _prepare_corpus(
    docs: DataFrame, threshold: float, width: int, fragments: int, id: str, text: str
) -> _PreparedCorpus:
    if width < 1 or fragments < 1:
        raise ValueError("width and fragments must be at least 1")
    ratio = exact_threshold(threshold)
    texts = docs.select(
        F.col(text).alias("text"), F.col(id).cast("long").alias("doc_id")
    )

    shingle_stats = materialize_as_table(
        _compute_shingle_stats(texts.withColumn("text_hash", F.xxhash64("text")), width)
    )
    members, collisions = resolve_digest_collisions(
        shingle_stats.where("n is not null").drop("shingle", "frequency")
    )
    nodes, metrics = materialize_with_metrics(
        members.groupBy("node").agg(
            F.max("n").alias("n"), F.min("doc_id").alias("class_id"), group_size()
        ),
        shingles=F.sum("n"),
    )
    slices = max(
        get_parallelism(docs.sparkSession),
        (metrics["shingles"] or 0) // (WAVES * SLICE_SHINGLES),
    )
    find_shared = partial(
        _find_shared_shingles,
        texts.select("text"),
        width,
        slices,
        _collect_common_shingles(shingle_stats),
        collisions,
    )
    with ExitStack() as stack:
        wave_dfs = [
            stack.enter_context(temporary_table(find_shared(wave)))
            for wave in range(WAVES)
        ]
        sets = materialize_as_table(
            _build_candidate_sets(
                reduce(lambda acc, df: acc.union(df), wave_dfs), nodes, ratio
            )
        )
    return _PreparedCorpus(
        members, nodes, sets, partial(_compute_overlaps, fragments, ratio)
    )


def _build_candidate_sets(
    shared_shingles: DataFrame, nodes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the nodes with enough shared shingles to match, with those shingles sorted rarest first."""
    # The first shingle two matching nodes share lies in both prefixes. In the smaller node it also lies in
    # the shorter prefix needed to match a set of the same size: the first `n_close` keys.
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    prefix_length, short_prefix_length = (
        F.size("shared") - _ceil_fraction_of_n(fraction) + 1
        for fraction in (ratio, 2 * ratio / (1 + ratio))
    )
    return (
        shared_shingles.repartition("node")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
        .join(nodes.select("node", "n"), "node")
        .where(prefix_length > 0)
        .withColumns(
            {
                "keys": F.slice("shared", 1, prefix_length),
                "n_close": short_prefix_length,
                "centrality": F.expr("size(shared) / n"),
            }
        )
    )


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per document with its set digests, plus one per frequent shingle in each chunk."""
    schema = "doc_id long, text_hash long, node long, spare long, n long, shingle long, frequency long"

    def compute_chunk_stats(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks:
            sets = text_shingles(chunk["text"], width).distinct()
            node, secondary_digest = compute_set_digests(sets)
            yield chunk["doc_id"], chunk[
                "text_hash"
            ], node, secondary_digest, sets.sizes, *[pa.nulls(len(chunk))] * 2

            distinct_sets = sets.take(np.unique(node, return_index=True)[1])
            shingles, counts = np.unique(
                distinct_sets.values.view(np.int64), return_counts=True
            )
            is_common = counts >= _COMMON_IN_CHUNK
            yield *[pa.nulls(is_common.sum())] * 5, shingles[is_common], counts[
                is_common
            ]

    return map_chunks(texts, compute_chunk_stats, schema)


def _collect_common_shingles(shingle_stats: DataFrame) -> KeyMap:
    """Collect the frequencies of up to `MAX_COMMON_SHINGLES` hot shingles that could cause task skew."""
    with temporary_table(
        shingle_stats.where("n is null")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("n"))
    ) as totals:
        top = collect_most_frequent(totals, MAX_COMMON_SHINGLES)
    return KeyMap.of(top["shingle"].to_numpy(), top["n"].to_numpy())


def _find_shared_shingles(
    texts: DataFrame,
    width: int,
    slices: int,
    common: KeyMap,
    clashes: list[int],
    wave: int,
) -> DataFrame:
    """Return node, shingle and frequency for each shingle in this wave that occurs in at least two nodes.

    The (node, shingle) pairs are packed into binary blocks and partitioned into slices by shingle. Common
    shingles already have a known frequency, so their pairs are salted across all slices instead.
    """

    def pack_blocks(node_ids: np.ndarray, shingles: np.ndarray, span: int) -> Sequence:
        """Pack the pairs into one block per non-empty bucket of `span` consecutive slices."""
        partition_keys = np.where(
            common.get(shingles, 0) > 0, node_ids.view(np.uint64), shingles
        )
        buckets = (partition_keys % slices // span).astype(
            np.min_scalar_type(slices // span)
        )
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
        offsets = pa.py_buffer(8 * np.append(starts, len(order)).astype(np.int32))
        packed = (
            [None, offsets, pa.py_buffer(values[order])]
            for values in (node_ids, shingles)
        )
        blocks = (
            pa.Array.from_buffers(pa.binary(), len(starts), buffers)
            for buffers in packed
        )
        return buckets[order[starts]].astype(np.int64), *blocks

    def partition_shingles(
        span: int, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[Sequence]:
        for node, sets in iter_unseen_sets(chunks, width, clashes):
            wave_sets = sets.where(_shingle_range_index(sets.values, WAVES) == wave)
            yield pack_blocks(np.repeat(node, wave_sets.sizes), wave_sets.values, span)

    def repartition_blocks(
        span: int, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[Sequence]:
        return (pack_blocks(*_unpack_blocks(chunk), span) for chunk in chunks)

    def count_shared_shingles(blocks: pa.Table) -> pa.Table:
        node_ids, shingles = _unpack_blocks(blocks)
        # Different tasks can emit the same pair, so the first count is only a prefilter before deduplication.
        rows = np.flatnonzero(_lookup_frequencies(shingles, common) > 1)
        rows = rows[np.lexsort((shingles[rows], node_ids[rows]))]
        rows = np.delete(
            rows,
            np.flatnonzero(
                (np.diff(shingles[rows]) == 0) & (np.diff(node_ids[rows]) == 0)
            ),
        )
        frequency = _lookup_frequencies(shingles[rows], common)
        shingle_counts = pa.table(
            {
                "node": node_ids[rows],
                "shingle": shingles[rows].view(np.int64),
                "frequency": frequency,
            }
        )
        return shingle_counts.filter(frequency > 1)

    span, num_partitions = 1, max(
        get_parallelism(texts.sparkSession), slices // _SLICES_PER_TASK
    )
    while span * MAX_FAN_OUT < slices:
        span *= MAX_FAN_OUT
    blocks = map_chunks(
        texts,
        partial(partition_shingles, span),
        "run long, holders binary, shingles binary",
    )
    while span > 1:
        salt = F.pmod(F.xxhash64("shingles"), F.lit(math.ceil(span / _SLICES_PER_TASK)))
        sorted_blocks = (
            blocks.repartition(num_partitions, "run", salt)
            .sortWithinPartitions("run")
            .drop("run")
        )
        span //= MAX_FAN_OUT
        blocks = map_chunks(
            sorted_blocks, partial(repartition_blocks, span), blocks.schema
        )
    blocks_by_slice = blocks.repartition(num_partitions, "run").groupBy("run")
    return blocks_by_slice.applyInArrow(
        count_shared_shingles, "node long, shingle long, frequency long"
    )


def _unpack_blocks(blocks: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    node_ids, shingles = (
        b"".join(blocks[name].to_pylist()) for name in ("holders", "shingles")
    )
    return np.frombuffer(node_ids, np.int64), np.frombuffer(shingles, np.uint64)


def _lookup_frequencies(shingles: np.ndarray, common: KeyMap) -> np.ndarray:
    distinct, counts = np.unique(shingles, return_counts=True)
    return common.get(
        shingles, KeyMap.of(distinct[counts > 1], counts[counts > 1]).get(shingles, 1)
    )


def _with_components(corpus: _PreparedCorpus) -> DataFrame:
    return materialize_as_table(
        with_components(corpus.members, linked_components(corpus.sets, corpus.compare))
    )


def _compute_overlaps(
    fragments: int, threshold: Fraction, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Compute pairwise overlaps per fragment, sum them and apply the threshold."""

    def iter_segments(nodes: pa.Table) -> Iterator[Ragged]:
        sets = Ragged.of(nodes["shared"])
        fragment_ids = _shingle_range_index(sets.values, fragments)
        return (sets.where(fragment_ids == fragment) for fragment in range(fragments))

    return threshold_overlaps(
        sum(map(overlaps, iter_segments(left), iter_segments(right))),
        left,
        right,
        threshold,
    )


def _shingle_range_index(shingles: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each shingle to one of `num_ranges` equal-width ranges of the hash space."""
    return (shingles.view(np.uint64) >> 32) * num_ranges >> 32


def _ceil_fraction_of_n(fraction: Fraction) -> Column:
    """Return ceil(fraction * n), where column `n` is the number of shingles in the set."""
    return F.expr(
        f"int((n * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"
    )

"""A spatial index of items by rating vector direction, with a guaranteed upper bound on `similarity`.

Items are sorted by their raters, then along a Z-order curve over the angles of their rating vectors, and split
into blocks in that order. Consecutive blocks are grouped into a tree. Each node stores the raters common to all
its items and the bounding box of their ratings after each item is normalized to unit length.

Projected onto these raters, the box lies within a cone at some angle from the target vector. Additional common
raters can reduce that angle only to the extent that they contribute to the target's norm. The search can
therefore prune any node whose bound is too low for the target without missing a match.

Item DataFrames have the columns circle, item, hubs (sorted raters) and ratings. Items are only compared
within the same `circle`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.functions.numeric import round_for_comparison
from starsift.operators.joins import fanout_join, group_size, lookup_join
from starsift.operators.ranking import number_rows
from starsift.workspace import materialize

BRANCHING_FACTOR = 8
# Maximum number of raters used by the Z-order curve and bounding boxes. Additional raters only loosen the bound.
MAX_AXES = 12

_ANGLE_BITS = 18


def assign_blocks(items: DataFrame, block_size: int) -> DataFrame:
    """Add each item's `block` and its `nearest` blocks, which contain the first few items with the same direction.

    Items with the same direction are sorted by id, so these blocks also contain the items that win tie-breaks.
    """
    ordered = number_rows(
        _with_direction(items), ["circle", "hubs", "direction", "item"]
    )
    ordered = ordered.withColumn("run", F.xxhash64("circle", "hubs", "direction"))
    run_starts = ordered.groupBy("run").agg(
        F.min("position").alias("first"), group_size()
    )
    nearest = f"sequence(first div {block_size}, (first + {1 + block_size // 16}) div {block_size}) as nearest"
    joined = lookup_join(ordered, run_starts, ["run"])
    return materialize(
        joined.selectExpr(
            *items.columns, f"position div {block_size} as block", nearest
        )
    )


def find_candidate_blocks(items: DataFrame, predicate: Column) -> DataFrame:
    """Return one row per item and unpruned `block` in the same `circle`, excluding the item's `nearest` blocks.

    `items` is the output of `assign_blocks` and must also have a `label` column. `predicate` selects the nodes
    to keep. It can use the item's columns, `max_sim` (rounded) and `max_common` (upper bounds between this item
    and any item in the node), and the node's `lowest` and `highest` label. It must be true for a node whenever
    it is true for any subset of that node.
    """
    spans = items.groupBy("circle").agg((F.max("block") - F.min("block")).alias("span"))
    max_span = spans.agg(F.max("span")).first()[0]
    node_sizes = [1]
    if not max_span:
        return items.limit(0)
    while node_sizes[0] * BRANCHING_FACTOR <= max_span:
        node_sizes.insert(0, node_sizes[0] * BRANCHING_FACTOR)

    frontier = items.withColumn("node", F.lit(0).cast("long"))
    for blocks_per_node in node_sizes:
        parent = F.expr(
            "0L" if blocks_per_node == node_sizes[0] else f"node div {BRANCHING_FACTOR}"
        )
        children = (
            _build_tree_level(items, blocks_per_node)
            .withColumn("parent", F.xxhash64("circle", parent))
            .drop("circle")
        )
        candidates = fanout_join(
            frontier.withColumn("parent", F.xxhash64("circle", "node")).drop("node"),
            children,
            "parent",
        )
        frontier = (
            _with_bounds(candidates).where(predicate).select(*items.columns, "node")
        )
    return (
        frontier.withColumn("block", F.col("node"))
        .drop("node")
        .where("not array_contains(nearest, block)")
    )


def _with_direction(items: DataFrame) -> DataFrame:
    """Add `direction`: the Z-order code (interleaved bits) of the rating vector's hyperspherical angles."""
    norm = "sqrt(aggregate(slice(ratings, 1, axis), 0d, (squares, rating) -> squares + rating * rating))"
    azimuth = "atan2(coalesce(get(ratings, 1), 0), ratings[0]) + pi()"
    angle = f"if(axis = 1, {azimuth}, atan2(ratings[axis], {norm}) + pi() / 2)"
    axes = f"sequence(1, greatest(least(size(ratings), {MAX_AXES}) - 1, 1))"
    angles = f"transform({axes}, axis -> bigint({angle} / (2 * pi()) * {2**_ANGLE_BITS - 1}))"
    next_bit = f"getbit(angles[bit % size(angles)], {_ANGLE_BITS - 1} - int(bit div size(angles)))"
    bits = f"sequence(0, least({_ANGLE_BITS} * size(angles), 62) - 1)"
    direction = F.expr(f"aggregate({bits}, 0L, (code, bit) -> 2 * code + {next_bit})")
    return (
        items.withColumn("angles", once(F.expr(angles)))
        .withColumn("direction", direction)
        .drop("angles")
    )


def _build_tree_level(items: DataFrame, blocks_per_node: int) -> DataFrame:
    """Build one tree level: circle, node, lowest, highest, box and other (maximum raters per item not in the box)."""
    members = items.withColumn("node", F.expr(f"block div {blocks_per_node}"))
    nodes = members.groupBy("circle", "node").agg(
        F.count("*").alias("n"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
        F.max(F.size("hubs")).alias("raters"),
    )
    cells = members.withColumn(
        "length", F.sqrt(_array_sum("ratings", "x * x"))
    ).selectExpr(
        "circle", "node", "length", "inline(arrays_zip(hubs, ratings)) as (hub, rating)"
    )
    # A zero vector is not similar to any item, so the bounding box does not need to contain it.
    low, high = (
        F.coalesce(agg_func(F.try_divide("rating", "length")), F.lit(0.0))
        for agg_func in (F.min, F.max)
    )
    axes = cells.groupBy("circle", "node", "hub").agg(
        F.count("*").alias("n"),
        ((high + low) / 2).alias("centre"),
        ((high - low) / 2).alias("radius"),
    )
    box = F.slice(
        F.sort_array(F.collect_list(F.struct("hub", "centre", "radius"))), 1, MAX_AXES
    )
    boxes = (
        axes.join(nodes, ["circle", "node", "n"], "left_semi")
        .groupBy("circle", "node")
        .agg(box.alias("box"))
    )
    nodes_with_boxes = nodes.join(boxes, ["circle", "node"], "left").withColumn(
        "box", F.coalesce("box", F.array())
    )
    return nodes_with_boxes.selectExpr(
        "circle", "node", "lowest", "highest", "box", "raters - size(box) as other"
    )


def _with_bounds(candidates: DataFrame) -> DataFrame:
    """Add the upper bounds `max_sim` and `max_common` to each item-node pair."""
    item_rating = "get(ratings, int(array_position(hubs, axis.hub)) - 1) as own"
    shared_axes = F.expr(
        f"filter(transform(box, axis -> ({item_rating}, axis.centre, axis.radius)), x -> x.own is not null)"
    )
    terms = {
        "aa": "x.own * x.own",
        "ac": "x.own * x.centre",
        "cc": "x.centre * x.centre",
        "rr": "x.radius * x.radius",
    }
    with_sums = candidates.withColumn("shared", once(shared_axes)).select(
        "*",
        F.expr("least(other, size(hubs) - size(shared)) as unseen"),
        once(
            F.struct(
                *(
                    _array_sum("shared", term).alias(name)
                    for name, term in terms.items()
                )
            )
        ).alias("sums"),
    )
    aa, ac, cc, rr = (F.col("sums")[name] for name in terms)
    # The safety margins are much larger than any floating-point error in these formulas.
    angle_to_center = F.acos(
        F.least(F.greatest(F.try_divide(ac, F.sqrt(aa * cc)), F.lit(-1.0)), F.lit(1.0))
    )
    sin_half_angle = F.sqrt(F.try_divide(rr, cc)) * (1 + 1e-9)
    min_angle = F.when((cc == 0) & (rr == 0), F.pi()).when(
        sin_half_angle < 1, angle_to_center - F.asin(sin_half_angle)
    )
    cosine = F.cos(F.least(F.greatest(min_angle, F.lit(0.0)), F.pi() / 2))
    residual_sq_norm = F.when(
        F.col("unseen") > 0, _array_sum("ratings", "x * x") * (1 + 1e-12) - aa
    ).otherwise(0.0)
    bound = (
        F.sqrt(
            F.try_divide(cosine * cosine * aa + residual_sq_norm, aa + residual_sq_norm)
        )
        + 1e-12
    )
    return with_sums.withColumns(
        {
            "max_sim": round_for_comparison(F.coalesce(bound, F.lit(0.0))),
            "max_common": F.expr("bigint(size(shared) + unseen)"),
        }
    )


def _array_sum(array_col: str, term: str) -> Column:
    """Sum the SQL expression `term` over each element `x` of an array column."""
    return F.expr(f"aggregate({array_col}, 0d, (total, x) -> total + {term})")

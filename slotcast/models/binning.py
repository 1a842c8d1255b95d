"""Discretize features into ordered bins whose edges are the candidate split thresholds for trees."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    lag,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    when,
)

from slotcast.models.routing import Tree
from slotcast.models.tree_ensemble import LEAF, Node

# Maps each feature to the inclusive lower bounds of all bins but the first, in ascending order.
BinEdges = Mapping[str, Sequence[float]]

_KEY_BITS = 63


def bin_edges(df: DataFrame, features: Sequence[str], max_bins: int) -> BinEdges:
    """Compute bin edges: one bin per distinct value if there are at most ``max_bins``, else quantile bins of all rows.

    If a frequent value spans several quantiles, the unused bins go to the following values. Each edge lies just above
    the midpoint of two adjacent values.
    """
    exploded_values = posexplode(
        array(*(col(name).cast("double") for name in features))
    ).alias("place", "value")
    feature_window = Window.partitionBy("place")
    ordered_window = feature_window.orderBy("value")
    rank = row_number().over(ordered_window) - 1
    quantile = (F.sum("count").over(ordered_window) - col("count") / 2) / F.sum(
        "count"
    ).over(feature_window)
    target_bin = when(
        count("*").over(feature_window) > max_bins, ceil(quantile * max_bins) - 1
    ).otherwise(rank)
    midpoint = (lag("value").over(ordered_window) + col("value")) / 2
    counts_df = df.select(exploded_values).groupBy("place", "value").count()
    ranked_df = counts_df.withColumns(
        {"rank": rank, "due": target_bin, "middle": midpoint}
    )
    binned_df = ranked_df.withColumn(
        "bin", col("rank") + F.min(expr("least(due - rank, 0)")).over(ordered_window)
    )

    edges = {name: [] for name in features}
    for feature_index, _, edge in sorted(
        binned_df.filter("bin > 0").groupBy("place", "bin").min("middle").collect()
    ):
        edges[features[feature_index]].append(math.nextafter(edge, math.inf))
    return edges


def bin_offsets(edges: BinEdges) -> np.ndarray:
    """Return the offsets of each feature's bins in a flat array of all bins."""
    return np.cumsum([0, *(len(feature_edges) + 1 for feature_edges in edges.values())])


def tree_to_nodes(
    tree_index: int, tree: Tree, edges: BinEdges, base_score: float = 0
) -> list[Node]:
    """Convert a tree to nodes that split on feature values instead of bins, adding ``base_score`` to each leaf."""
    (splits, leaves), features = tree, list(edges)
    split_nodes = [
        Node(
            tree_index,
            node,
            features[feature_index],
            edges[features[feature_index]][split_bin],
        )
        for node, (feature_index, split_bin) in splits.items()
    ]
    return sorted(
        split_nodes
        + [
            Node(tree_index, node, LEAF, base_score + value)
            for node, value in leaves.items()
        ]
    )


def with_bins(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Replace each feature value with its zero-based bin index."""
    multi_bin_features = [name for name in edges if edges[name]]
    if multi_bin_features:
        splits = [[-math.inf, *edges[name], math.inf] for name in multi_bin_features]
        output_cols = [f"{name}_bin" for name in multi_bin_features]
        df = Bucketizer(
            splitsArray=splits, inputCols=multi_bin_features, outputCols=output_cols
        ).transform(df)
        df = df.withColumns(
            {name: col(f"{name}_bin").cast("int") for name in multi_bin_features}
        ).drop(*output_cols)
    return df.withColumns(
        {name: lit(0) for name in edges if name not in multi_bin_features}
    )


def pack_bin_keys(edges: BinEdges) -> list[Column]:
    """Bit-pack a row's bin indices into as few long columns as needed, which are cheap to shuffle and group by."""
    terms_by_key = {}
    for name, key, shift, _ in _bin_key_layout(edges):
        terms_by_key.setdefault(key, []).append(
            shiftleft(col(name).cast("long"), shift)
        )
    return [sum(terms[1:], terms[0]).alias(key) for key, terms in terms_by_key.items()]


def unpack_bin_keys(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Replace the columns from ``pack_bin_keys`` with one bin index column per feature."""
    layout = list(_bin_key_layout(edges))
    bin_cols = {
        name: shiftright(key, shift).bitwiseAND(2**width - 1).cast("int")
        for name, key, shift, width in layout
    }
    return df.withColumns(bin_cols).drop(*(key for _, key, _, _ in layout))


def _bin_key_layout(edges: BinEdges) -> Iterator[tuple[str, str, int, int]]:
    """Yield each feature's name, packed key column, bit offset and bit width."""
    key_index = shift = 0
    for name, feature_edges in edges.items():
        width = len(feature_edges).bit_length()
        if shift + width > _KEY_BITS:
            key_index, shift = key_index + 1, 0
        yield name, f"bins_{key_index}", shift, width
        shift += width

"""Regression tree ensemble for demand forecasting, stored as a node table and evaluated on Arrow batches."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from slotcast.models.routing import Router, iter_blocks
from slotcast.operators.features import FEATURE_SETS, ROLLING_WINDOW
from slotcast.schemas import MODEL_NODES
from slotcast.sources.small_tables import collect_at_most, create_small_table
from slotcast.sources.storage import Folder
from slotcast.sources.tables import conform_to_schema, read_table, write_table

LEAF = "leaf"

# The model is serialized to every task, so its size is capped: this many nodes use 64 MB per task.
MAX_NODES = 2_000_000

# Bitmap routing scales with node count and direct traversal with depth, so traverse small batches and large trees.
_MIN_ROUTED_ROWS = 30_000
_MAX_ROUTED_NODES = 1_023


class Node(NamedTuple):
    """A tree node. The root is 1, and node n sends a row to 2n if its feature is below ``value``, else to 2n + 1."""

    tree_no: int
    node_no: int
    feature: str
    value: float


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble that predicts the sum of a row's leaf values across all trees.

    Attributes:
        features: the input column names, in order.
        rolling_window: the number of slots in the ``rolling_mean`` that the model was trained with.
        details: training parameters and evaluation metrics, for reference only.
    """

    name: str
    nodes: tuple[Node, ...] = field(repr=False)
    features: tuple[str, ...]
    rolling_window: int = ROLLING_WINDOW
    details: dict[str, Any] = field(default_factory=dict, compare=False)

    @classmethod
    def from_table(
        cls, nodes: DataFrame, name: str, **description: Any
    ) -> TreeEnsemble:
        """Build the named model from a node table. Its features default to the feature set of the same name."""
        model_df = (
            conform_to_schema(nodes, MODEL_NODES)
            .filter(col("model_name") == name)
            .drop("model_name")
        )
        model_nodes = tuple(
            sorted(
                map(Node._make, collect_at_most(model_df, MAX_NODES, f"model {name!r}"))
            )
        )
        if not model_nodes:
            raise ValueError(f"there is no model named {name!r}")
        features = description.pop("features", None) or FEATURE_SETS[name]
        return cls(name, model_nodes, tuple(features), **description)

    @classmethod
    def load(cls, spark: SparkSession, path: str, name: str) -> TreeEnsemble:
        """Load a model from a directory written by ``save``, or from a plain node table."""
        metadata_dir = Folder(spark, f"{path}/{name}/saves")
        if not (filenames := metadata_dir.names()):
            return cls.from_table(read_table(spark, path, MODEL_NODES), name)
        metadata = metadata_dir.read_json(filenames[-1])
        nodes_df = spark.read.schema(MODEL_NODES).parquet(
            f"{path}/{name}/{metadata.pop('nodes')}"
        )
        return cls.from_table(nodes_df, name, **metadata)

    def save(self, spark: SparkSession, path: str) -> TreeEnsemble:
        """Save the model under its name, verify that it round-trips unchanged, and return the reloaded model.

        The nodes are written to a new directory and committed by publishing a metadata file that references it, so
        an interrupted save leaves the previous model intact.
        """
        nodes_dirname = f"nodes-{uuid.uuid4().hex}"
        metadata_dir = Folder(spark, f"{path}/{self.name}/saves")
        nodes_df = create_small_table(
            spark, [(self.name, *node) for node in self.nodes], MODEL_NODES
        )
        write_table(nodes_df, f"{path}/{self.name}/{nodes_dirname}")
        metadata = {
            "features": self.features,
            "rolling_window": self.rolling_window,
            "details": self.details,
        }
        metadata_dir.publish_json(
            f"{len(metadata_dir.names()) + 1:06d}.json",
            {"nodes": nodes_dirname, **metadata},
        )
        reloaded = TreeEnsemble.load(spark, path, self.name)
        if reloaded != self:
            raise RuntimeError(
                f"model {self.name!r} read back from {path} differs from the one saved"
            )
        return reloaded

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature."""
        counts = Counter(node.feature for node in self.nodes)
        return {feature: counts[feature] for feature in self.features}

    def prediction(self) -> Column:
        """Return the prediction column, without rounding or clipping. The result is null if any feature is null.

        Trees are not compiled into CASE expressions: with a few dozen trees that is already several times slower,
        and a full-size model would not compile at all.
        """
        predict = self.predictor()
        feature_names = list(self.features)

        @arrow_udf("double")
        def predict_demand(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            record_batches = (
                pa.record_batch(
                    list(batch) if isinstance(batch, tuple) else [batch], feature_names
                )
                for batch in batches
            )
            for block in iter_blocks(record_batches):
                matrix = np.array(
                    [feature.to_numpy() for feature in block.columns], np.float64
                )
                yield pa.array(predict(matrix), mask=np.isnan(matrix).any(axis=0))

        return predict_demand(*self.features)

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a self-contained function that maps a (features, rows) matrix to predictions, for use on executors."""
        index_by_node = {
            (node.tree_no, node.node_no): index for index, node in enumerate(self.nodes)
        }
        try:
            feature_indices = np.array(
                [
                    0 if node.feature == LEAF else self.features.index(node.feature)
                    for node in self.nodes
                ]
            )
            children = np.array(
                [
                    (
                        index
                        if node.feature == LEAF
                        else index_by_node[node.tree_no, 2 * node.node_no + side]
                    )
                    for index, node in enumerate(self.nodes)
                    for side in (0, 1)
                ]
            )
            depth_by_root = {
                index_by_node[node.tree_no, 1]: node.node_no.bit_length() - 1
                for node in sorted(self.nodes)
            }
        except (KeyError, ValueError) as exc:
            raise ValueError(
                f"model {self.name!r} lacks a node or tests an unknown feature: {exc}"
            ) from None
        values = np.array([node.value for node in self.nodes])
        has_small_trees = len(self.nodes) <= _MAX_ROUTED_NODES * len(depth_by_root)

        def extract_tree(
            root: int,
        ) -> tuple[dict[int, tuple[int, float]], dict[int, float]]:
            splits, leaves, queue = {}, {}, [(1, root)]
            for node, index in queue:
                if (left := children.item(2 * index)) == index:
                    leaves[node] = values.item(index)
                else:
                    splits[node] = feature_indices.item(index), math.nextafter(
                        values.item(index), -math.inf
                    )
                    queue += (2 * node, left), (
                        2 * node + 1,
                        children.item(2 * index + 1),
                    )
            return splits, leaves

        def predict(matrix: np.ndarray) -> np.ndarray:
            row_count = matrix.shape[1]
            if has_small_trees and row_count >= _MIN_ROUTED_ROWS:
                router = Router(np.ascontiguousarray(matrix, np.float64))
                return sum(
                    (router.values(*extract_tree(root)) for root in depth_by_root),
                    np.zeros(row_count),
                )
            flat_features = matrix.T.ravel()
            row_offsets = np.arange(row_count) * len(matrix)
            predictions = np.zeros(row_count)
            for root, depth in depth_by_root.items():
                node_indices = root
                for _ in range(depth):
                    node_indices = children[
                        2 * node_indices
                        + (
                            flat_features[row_offsets + feature_indices[node_indices]]
                            >= values[node_indices]
                        )
                    ]
                predictions += values[node_indices]
            return predictions

        return predict

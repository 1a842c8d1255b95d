"""Random forests for demand: the mean of regression trees, each fit on its own Poisson bootstrap of the training rows.

MLlib handles training and prediction for small datasets. On large ones its overhead of several objects per row and tree
is too high, so trees are grown with the same split criterion from histograms of binned, pre-aggregated rows.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from slotcast.functions.timeslots import is_train_day
from slotcast.models.binning import (
    BinEdges,
    bin_offsets,
    bin_edges,
    tree_to_nodes,
    unpack_bin_keys,
)
from slotcast.models.growing import TreeBuilder
from slotcast.models.residuals import Residuals
from slotcast.models.training_data import Scores, TrainingData, feature_vector, score
from slotcast.models.tree_ensemble import MAX_NODES, TreeEnsemble
from slotcast.operators.features import FEATURE_SETS, has_all_features
from slotcast.session import map_concurrently
from slotcast.sources.storage import create_scratch_dir, working_tables

# MLlib stores a weight per row and tree, and scans all of them in each pass. Both the number of passes and
# their cost would grow with the number of trees, so a forest is trained as independent subforests of this size.
TREES_PER_SUBFOREST = 25
# Caching each row's node id for every tree more than doubles the cache size and the data a task reads per pass.
# Trees up to this depth are small enough to be sent to the tasks instead.
_DEEPEST_SENT_TREES = 10
_LONGEST_SHORT_HISTORY = 1_000_000
# Each tree in a pass adds at least half a byte per cached example, and sixteen histogram bytes per node and bin.
_MAX_TREES_PER_PASS = 10
_CELL_BYTES = 16


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Every split considers all features; each level of depth roughly doubles the model size.

    With more zones than ``max_bins``, adjacent zone ids share a bin. ``histogram_mb`` is a task's memory budget
    for one pass over the rows; raising it reduces the number of passes, if the executors have enough memory.
    """

    trees: int
    seed: int
    depth: int = 12
    max_bins: int = 128
    histogram_mb: int = 256


FOREST_DEFAULTS = {
    "calendar": ForestSettings(trees=300, seed=42),
    "lags": ForestSettings(trees=500, seed=0),
}


@dataclass(frozen=True)
class Forest:
    """A random forest fitted on the train days for one feature set."""

    feature_set: str
    settings: ForestSettings
    groves: tuple[RandomForestRegressionModel, ...]

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        feature_set: str,
        settings: ForestSettings | None = None,
    ) -> Forest:
        """Fit the forest, training several subforests concurrently."""
        settings = settings or FOREST_DEFAULTS[feature_set]
        if data.rows(feature_set).filter(is_train_day()).isEmpty():
            raise ValueError(f"there are no rows to train the {feature_set} forest on")
        fits_one_ensemble = (
            settings.depth > 0
            and settings.trees * 2 ** (settings.depth + 1) <= MAX_NODES
        )
        if data.row_count > _LONGEST_SHORT_HISTORY and fits_one_ensemble:
            return HistogramForest.grow(data, feature_set, settings)

        def fit_subforest(first_tree: int) -> RandomForestRegressionModel:
            return RandomForestRegressor(
                numTrees=min(TREES_PER_SUBFOREST, settings.trees - first_tree),
                maxDepth=settings.depth,
                maxBins=settings.max_bins,
                seed=settings.seed + 1_000_003 * first_tree,
                featureSubsetStrategy="all",
                maxMemoryInMB=settings.histogram_mb,
                cacheNodeIds=settings.depth > _DEEPEST_SENT_TREES,
                checkpointInterval=10,
                predictionCol=f"grove_{first_tree}",
            ).fit(data.examples(feature_set, is_train_day()))

        return cls(
            feature_set,
            settings,
            tuple(
                map_concurrently(
                    data.spark,
                    fit_subforest,
                    range(0, settings.trees, TREES_PER_SUBFOREST),
                )
            ),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean prediction of all trees as ``output_col``; it is null for rows with missing features."""
        predictions_df = df.select("*", feature_vector(self.feature_set))
        for subforest in self.groves:
            predictions_df = subforest.transform(predictions_df)
        means = [col(subforest.getPredictionCol()) for subforest in self.groves]
        # Summing differences keeps the result exact when all subforests agree.
        weighted_diff_sum = sum(
            (mean - means[0]) * subforest.getNumTrees
            for mean, subforest in zip(means, self.groves)
        )
        prediction = when(
            self._has_features(), means[0] + weighted_diff_sum / self.settings.trees
        )
        return predictions_df.select(*df.columns, prediction.alias(output_col))

    def score(self, data: TrainingData) -> Scores:
        """Evaluate the forest on the train and test days."""
        return score(
            self.predict(data.rows(self.feature_set), "expected"), col("expected")
        )

    def importances(self, spark: SparkSession) -> dict[str, float]:
        """Return each feature's fraction of the total squared-error reduction across all splits.

        MLlib averages importances normalized per tree, so the gains are summed here from the saved nodes instead.
        """
        scratch_dir = create_scratch_dir(spark, "forest")
        map_concurrently(
            spark,
            lambda subforest: subforest.save(f"{scratch_dir}/{subforest.uid}"),
            self.groves,
        )
        nodes = spark.read.parquet(
            *(f"{scratch_dir}/{subforest.uid}/data" for subforest in self.groves)
        )
        splits = nodes.select("nodeData.*").filter("leftChild >= 0")
        rows_in_node = col("impurityStats")[0]
        feature_gains = dict(
            splits.groupBy("split.featureIndex")
            .agg(F.sum(col("gain") * rows_in_node))
            .collect()
        )
        total_gain = sum(feature_gains.values()) or 1
        return {
            name: feature_gains.get(feature_index, 0) / total_gain
            for feature_index, name in enumerate(FEATURE_SETS[self.feature_set])
        }

    def _has_features(self) -> Column:
        return lit(True) if self.feature_set == "calendar" else has_all_features()


@dataclass(frozen=True)
class HistogramForest(Forest):
    """A histogram-based forest with no subforests. Leaf values in ``model`` are scaled to sum to the mean prediction.

    Attributes:
        limits: the minimum and maximum leaf means, used to clip predictions that rounding pushes out of range.
        removed: the total squared-error reduction from the splits on each feature.
    """

    model: TreeEnsemble
    limits: tuple[float, float]
    removed: tuple[float, ...]

    @classmethod
    def grow(
        cls, data: TrainingData, feature_set: str, settings: ForestSettings
    ) -> HistogramForest:
        """Bin and aggregate the training rows once, then fit all trees on them."""
        features = FEATURE_SETS[feature_set]
        train = is_train_day()
        edges = bin_edges(
            data.rows(feature_set).filter(train), features, settings.max_bins
        )
        with working_tables(data.spark, "examples", free_shuffles=False) as materialize:
            examples = materialize(
                data.weighted_examples(
                    feature_set, edges, train, lit(False), by_label=True
                )
            )
            with closing(
                Residuals(unpack_bin_keys(examples, edges), features, examples.count())
            ) as labels:
                trees = _grow_bagged_trees(labels, edges, settings)

        nodes = []
        leaf_means = [mean for tree in trees for _, mean in tree.leaves.values()]
        for tree_index, tree in enumerate(trees):
            scaled_leaves = {
                leaf: mean / len(trees) for leaf, (_, mean) in tree.leaves.items()
            }
            nodes += tree_to_nodes(tree_index, (tree.splits, scaled_leaves), edges)
        model = TreeEnsemble(feature_set, tuple(nodes), features, data.rolling_window)
        feature_gains = tuple(sum(tree.removed for tree in trees).tolist())
        return cls(
            feature_set,
            settings,
            (),
            model,
            (min(leaf_means), max(leaf_means)),
            feature_gains,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean prediction of all trees as ``output_col``; it is null for rows with missing features."""
        lower_bound, upper_bound = map(lit, self.limits)
        prediction = least(greatest(self.model.prediction(), lower_bound), upper_bound)
        return df.select("*", when(self._has_features(), prediction).alias(output_col))

    def importances(self, spark: SparkSession) -> dict[str, float]:
        """Return each feature's fraction of the total squared-error reduction across all splits."""
        return {
            name: gain / (sum(self.removed) or 1)
            for name, gain in zip(self.model.features, self.removed)
        }


def _grow_bagged_trees(
    labels: Residuals, edges: BinEdges, settings: ForestSettings
) -> list[TreeBuilder]:
    """Grow trees in batches that share passes, sized so the histograms of their widest level fit in ``histogram_mb``."""
    offsets, trees = bin_offsets(edges), []
    max_nodes_per_pass = max(
        1, (settings.histogram_mb << 20) // (_CELL_BYTES * int(offsets[-1]))
    )
    trees_per_pass = max(
        1, min(max_nodes_per_pass >> max(settings.depth - 2, 0), _MAX_TREES_PER_PASS)
    )
    for first_tree in range(0, settings.trees, trees_per_pass):
        seeds = [
            (settings.seed % 2**64, tree_index)
            for tree_index in range(
                first_tree, min(first_tree + trees_per_pass, settings.trees)
            )
        ]
        tree_batch = [
            TreeBuilder(offsets, settings.depth, max_nodes_per_pass // trees_per_pass)
            for _ in seeds
        ]
        with closing(labels.resampled(seeds)) as samples:
            while any(tree.wanted for tree in tree_batch):
                requests = [(tree.splits, tree.wanted) for tree in tree_batch]
                for tree, histograms in zip(
                    tree_batch, samples.sample_histograms(requests, offsets)
                ):
                    if tree.wanted:
                        tree.extend(histograms)
        trees += tree_batch
    return trees

"""Gradient-boosted trees for demand, with early stopping on held-out error.

Rows are binned and aggregated into weighted examples once. For each tree level, Spark sums all residuals by node,
feature and bin, and each node takes the split that most reduces squared error. Held-out rows are scored once per stage.
A stage ends at the earliest round where early stopping could trigger, so no extra trees are trained. The same sums
give the training and held-out errors, so no separate prediction pass is needed.

The splits match those of MLlib's regression trees. MLlib's booster is not used because it has no patience setting,
cannot resume training, applies no shrinkage to the first tree, and processes several objects per row in every pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from slotcast.functions.timeslots import is_train_day
from slotcast.models.binning import (
    BinEdges,
    bin_offsets,
    bin_edges,
    tree_to_nodes,
    unpack_bin_keys,
)
from slotcast.models.growing import boosted_tree
from slotcast.models.residuals import Residuals
from slotcast.models.training_data import Scores, TrainingData
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.operators.features import FEATURE_SETS
from slotcast.session import map_concurrently
from slotcast.sources.storage import working_tables

log = logging.getLogger(__name__)

# Levels with more nodes take several passes, which bounds the histogram size.
_NODES_PER_PASS = 256
_EMPTY_TREE = {}, {1: 0.0}


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for squared-error boosting initialized with the label mean.

    Attributes:
        rate: the learning rate, which scales each tree's contribution.
        patience: the number of rounds without improvement in held-out error before training stops.
        max_bins: the maximum number of bins per feature. With more zones than this,
            adjacent zone ids share a bin; time and memory per tree scale linearly with it.
    """

    rate: float = 0.01
    depth: int = 8
    max_rounds: int = 1_500
    patience: int = 20
    seed: int = 0
    max_bins: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= 20 or min(self.max_rounds, self.patience) < 1:
            raise ValueError(
                "depth must be from 1 to 20, and max_rounds and patience at least 1"
            )
        if not 0 < self.rate <= 2 or self.max_bins < 2:
            raise ValueError(
                "rate must be above 0 and at most 2, and max_bins at least 2"
            )


BOOSTING_DEFAULTS = {
    "calendar": BoostingSettings(max_rounds=1_000, patience=15),
    "lags": BoostingSettings(max_rounds=600, patience=30),
    "full": BoostingSettings(max_rounds=1_500, patience=20),
}


@dataclass(frozen=True)
class BoostedFit:
    """A training result: the ``model`` at its ``best_round`` and the ``curve`` of held-out RMSE for every round run.

    ``scores`` holds the model's evaluation metrics, with the held-out rows as the test set.
    """

    model: TreeEnsemble
    best_round: int
    curve: list[float]
    scores: Scores


def fit_boosted(
    data: TrainingData,
    feature_set: str,
    settings: BoostingSettings | None = None,
    train: Column | None = None,
    held_out: Column | None = None,
    stop_early: bool = True,
) -> BoostedFit:
    """Fit on ``train`` rows with early stopping on ``held_out`` rows, which default to the train and test days.

    If ``stop_early`` is False or there are no held-out rows, all ``max_rounds`` trees are kept.
    """
    candidates = [settings or BOOSTING_DEFAULTS[feature_set]]
    return fit_candidates(data, feature_set, candidates, train, held_out, stop_early)[0]


def fit_candidates(
    data: TrainingData,
    feature_set: str,
    candidates: Sequence[BoostingSettings],
    train: Column | None = None,
    held_out: Column | None = None,
    stop_early: bool = True,
) -> list[BoostedFit]:
    """Fit all candidates concurrently, as in ``fit_boosted``. Those with equal ``max_bins`` share binned examples."""
    train = is_train_day() if train is None else train
    held_out = (~train if held_out is None else held_out) & lit(stop_early)
    with working_tables(data.spark, "examples", free_shuffles=False) as materialize:
        binned_data = {}
        for max_bins in {settings.max_bins for settings in candidates}:
            edges = bin_edges(
                data.rows(feature_set).filter(train),
                FEATURE_SETS[feature_set],
                max_bins,
            )
            examples = materialize(
                data.weighted_examples(feature_set, edges, train, held_out)
            )
            binned_data[max_bins] = edges, unpack_bin_keys(examples, edges)
        return map_concurrently(
            data.spark,
            lambda candidate: _boost(
                data, feature_set, candidate, *binned_data[candidate.max_bins]
            ),
            candidates,
        )


def _boost(
    data: TrainingData,
    feature_set: str,
    settings: BoostingSettings,
    edges: BinEdges,
    examples: DataFrame,
) -> BoostedFit:
    features = FEATURE_SETS[feature_set]
    with ExitStack() as stack:
        agg_exprs = (
            "count(*) AS examples",
            "sum(weight) AS rows",
            "sum(spread) AS spread",
            "sum(weight * label) AS labels",
        )
        totals = {
            row.is_train: row
            for row in examples.groupBy("is_train").agg(*map(expr, agg_exprs)).collect()
        }
        if True not in totals:
            raise ValueError(f"there are no rows to train the {feature_set} model on")
        label_mean = totals[True].labels / totals[True].rows
        held_out_totals = totals.get(False)
        residuals = {}
        for is_train, subset_totals in totals.items():
            subset_df = examples.filter(col("is_train") == is_train).withColumn(
                "label", col("label") - label_mean
            )
            residuals[is_train] = stack.enter_context(
                closing(Residuals(subset_df, features, subset_totals.examples))
            )
        baseline_sse = {
            subset: subset_residuals.squared_errors([_EMPTY_TREE])[0]
            + totals[subset].spread
            for subset, subset_residuals in residuals.items()
        }

        grow_tree = partial(
            boosted_tree,
            bin_offsets(edges),
            settings.depth,
            _NODES_PER_PASS,
            settings.rate,
        )
        trees, gains, curve, stage_trees = [], [], [], []
        while stage_rounds := min(
            rounds_until_early_stop(curve, settings.patience),
            settings.max_rounds - len(trees),
        ):
            if held_out_totals and stage_trees:
                residuals[False].subtract(*stage_trees)
            stage_trees, stage_gains = zip(
                *residuals[True].fit_trees(stage_rounds, grow_tree)
            )
            trees += stage_trees
            gains += stage_gains
            if held_out_totals:
                curve += np.sqrt(
                    (
                        residuals[False].squared_errors(stage_trees)
                        + held_out_totals.spread
                    )
                    / held_out_totals.rows
                ).tolist()
                log.info(
                    "%s model: held-out RMSE %.4f after %d trees",
                    feature_set,
                    curve[-1],
                    len(trees),
                )

    best_round = curve.index(min(curve)) + 1 if curve else len(trees)
    nodes = [
        node
        for tree_index in range(best_round)
        for node in tree_to_nodes(
            tree_index, trees[tree_index], edges, 0 if tree_index else label_mean
        )
    ]
    details = {"settings": asdict(settings), "best_round": best_round}
    model = TreeEnsemble(
        feature_set, tuple(nodes), features, data.rolling_window, details
    )
    train_sse = max(baseline_sse[True] - math.fsum(gains[:best_round]), 0)
    scores = Scores(
        train_rows=int(totals[True].rows),
        test_rows=int(held_out_totals.rows) if held_out_totals else 0,
        baseline_rmse=(
            math.sqrt(baseline_sse[False] / held_out_totals.rows)
            if held_out_totals
            else None
        ),
        train_rmse=math.sqrt(train_sse / totals[True].rows),
        test_rmse=min(curve, default=None),
        train_r2=(
            float(1 - train_sse / baseline_sse[True]) if baseline_sse[True] else None
        ),
    )
    return BoostedFit(model, best_round, curve, scores)


def rounds_until_early_stop(errors: Sequence[float], patience: int) -> int:
    """Return the rounds remaining until training is ``patience`` rounds past the best round (the earliest, on ties)."""
    best_round = errors.index(min(errors)) + 1 if errors else 1
    return best_round + patience - len(errors)

"""Tests for the histogram-based random forest used for long demand histories."""

from contextlib import closing
from unittest.mock import patch

import numpy as np
import pytest

from slotcast.models.forest import Forest, ForestSettings
from slotcast.models.residuals import Residuals
from slotcast.models.training_data import TrainingData
from slotcast.schemas import DEMAND
from slotcast.sources.small_tables import create_small_table
from tests.rows import demand_series, values

SETTINGS = ForestSettings(trees=23, seed=1, depth=4)


def fit_histogram_forest(data):
    with patch("slotcast.models.forest._LONGEST_SHORT_HISTORY", 0):
        return Forest.fit(data, "lags", SETTINGS)


def test_forest_has_requested_tree_count_and_matches_mllib_accuracy(spark):
    counts = (
        np.random.default_rng(0)
        .poisson(np.outer([1, 2, 4], 5 + np.arange(1_400) % 48))
        .tolist()
    )
    rows = [
        row
        for zone, zone_counts in enumerate(counts)
        for row in demand_series(zone, "2021-03-01", zone_counts)
    ]
    data = TrainingData(create_small_table(spark, rows, DEMAND))
    forest = fit_histogram_forest(data)
    mllib_forest = Forest.fit(data, "lags", SETTINGS)
    trees = {
        tuple(node[1:] for node in forest.model.nodes if node.tree_no == tree_no)
        for tree_no in range(23)
    }
    assert not forest.groves and len(trees - {()}) == 23
    assert forest.score(data).test_rmse == pytest.approx(
        mllib_forest.score(data).test_rmse, rel=0.05
    )
    assert forest.importances(spark) == pytest.approx(
        mllib_forest.importances(spark), abs=0.05
    )


def test_predictions_stay_within_training_range_and_are_null_without_lags(spark):
    data = TrainingData(
        create_small_table(spark, demand_series(0, "2021-03-23", [7] * 60), DEMAND)
    )
    predictions_df = fit_histogram_forest(data).predict(data.table, "expected")
    assert [value for _, value in values(predictions_df, "ts", "expected")] == [
        None
    ] * 3 + [7] * 57


def test_bootstrap_samples_of_weighted_examples_are_independent_and_reproducible(spark):
    examples_df = spark.range(0, 2_000, 1, 3).selectExpr(
        "int(id) AS a", "4D AS weight", "2D AS label"
    )
    histogram_requests = [({}, [1]), ({}, []), ({}, [1]), ({}, [1])]
    seeds = [[0], [1], [2], [0]]
    with patch.multiple(
        "slotcast.models.residuals", _LEAST_EXAMPLES_PER_TASK=600, _SUMS_PER_MERGE=2
    ):
        with closing(Residuals(examples_df, ["a"], 2_000)) as residuals, closing(
            residuals.resampled(seeds)
        ) as samples:
            (hist,), empty_hists, (other_seed_hist,), (same_seed_hist,) = (
                samples.sample_histograms(histogram_requests, np.array([0, 2_000]))
            )
    assert (
        not len(empty_hists)
        and (hist == same_seed_hist).all()
        and (hist[1] == 2 * hist[0]).all()
    )
    assert (hist[0].mean(), hist[0].var()) == pytest.approx((4, 4), rel=0.15)
    assert abs(np.corrcoef(hist[0], other_seed_hist[0])[0, 1]) < 0.1

"""Tests that boosting avoids unnecessary Spark jobs and reports correct error metrics."""

from dataclasses import asdict
from unittest.mock import patch

import numpy as np
import pytest

from slotcast.models.binning import pack_bin_keys, unpack_bin_keys
from slotcast.models.boosting import BoostingSettings, fit_boosted
from slotcast.models.residuals import Residuals
from slotcast.models.training_data import TrainingData, score
from slotcast.schemas import DEMAND
from slotcast.sources.small_tables import create_small_table
from tests.rows import demand_series, values

SETTINGS = BoostingSettings(rate=0.5, depth=3, max_rounds=12, patience=2)
NOISY_COUNTS = (
    np.random.default_rng(0).integers(0, 20, 200) + np.arange(200) % 48
).tolist()


def make_training_data(spark, counts):
    return TrainingData(
        create_small_table(spark, demand_series(0, "2021-03-21", counts), DEMAND)
    )


def test_small_dataset_skips_per_level_jobs_and_produces_same_trees(spark):
    data = make_training_data(spark, NOISY_COUNTS)
    with patch.object(Residuals, "histograms", side_effect=AssertionError):
        fast_path_fit = fit_boosted(data, "full", SETTINGS)
    with patch("slotcast.models.residuals._LEAST_EXAMPLES_PER_TASK", 60):
        per_level_fit = fit_boosted(data, "full", SETTINGS)
    assert (
        fast_path_fit.model == per_level_fit.model
        and fast_path_fit.curve == per_level_fit.curve
    )


@pytest.mark.parametrize(
    "counts",
    [NOISY_COUNTS, NOISY_COUNTS[:100], [4] * 200],
    ids=["noisy", "no test days", "constant"],
)
def test_fit_scores_match_model_evaluation(spark, counts):
    data = make_training_data(spark, counts)
    fit = fit_boosted(
        data,
        "full",
        BoostingSettings(rate=0.5, depth=3, max_rounds=12, patience=2, max_bins=4),
    )
    assert asdict(fit.scores) == pytest.approx(
        asdict(score(data.rows("full"), fit.model.prediction()))
    )


def test_bin_packing_round_trips_across_multiple_keys(spark):
    edges = {
        f"feature_{i}": range(num_edges)
        for i, num_edges in enumerate([0, 1, 2**20, 2**30, 5, 2**30, 0, 2**30])
    }
    bins_df = spark.range(7).selectExpr(
        *(
            f"int(id * {len(bin_edges)} div 6) AS {name}"
            for name, bin_edges in edges.items()
        )
    )
    packed_df = bins_df.select(*pack_bin_keys(edges))
    assert len(packed_df.columns) == 2 and values(
        unpack_bin_keys(packed_df, edges)
    ) == values(bins_df)

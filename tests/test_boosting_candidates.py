"""Tests for fitting multiple boosting hyperparameter candidates together."""

from unittest.mock import patch

from slotcast.models.boosting import BoostingSettings, fit_boosted, fit_candidates
from slotcast.models.training_data import TrainingData
from slotcast.schemas import DEMAND
from slotcast.sources.small_tables import create_small_table
from tests.rows import demand_series


def test_candidates_with_same_max_bins_share_examples_and_match_individual_fits(spark):
    data = TrainingData(
        create_small_table(
            spark,
            demand_series(0, "2021-03-22", [slot**2 % 23 for slot in range(120)]),
            DEMAND,
        )
    )
    candidates = [
        BoostingSettings(0.5, 2, 2),
        BoostingSettings(0.5, 2, 2, max_bins=4),
        BoostingSettings(0.3, 3, 2),
    ]
    with patch.object(
        data, "weighted_examples", wraps=data.weighted_examples
    ) as weighted_examples_spy:
        fits = fit_candidates(data, "full", candidates)
    assert weighted_examples_spy.call_count == 2
    assert fits == [fit_boosted(data, "full", settings) for settings in candidates]

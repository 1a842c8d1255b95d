"""Tests for executor-side caching during random forest training."""

from unittest.mock import patch

from slotcast.models.forest import Forest, ForestSettings
from slotcast.models.training_data import TrainingData
from slotcast.schemas import DEMAND
from slotcast.sources.small_tables import create_small_table
from tests.rows import demand_series, values


def test_shallow_forest_skips_node_id_cache_without_changing_predictions(spark):
    data = TrainingData(
        create_small_table(
            spark,
            demand_series(0, "2021-03-22", [slot**2 % 23 for slot in range(120)]),
            DEMAND,
        )
    )
    settings = ForestSettings(trees=3, seed=1, depth=9)
    uncached = Forest.fit(data, "calendar", settings)
    assert not any(subforest.getCacheNodeIds() for subforest in uncached.groves)
    with patch("slotcast.models.forest._DEEPEST_SENT_TREES", 0):
        cached = Forest.fit(data, "calendar", settings)
    assert values(uncached.predict(data.table, "expected")) == values(
        cached.predict(data.table, "expected")
    )

"""Tests for comparing the lag model across two rolling-mean window sizes."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from slotcast.models.boosting import BoostingSettings
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.plans.experiments import compare_rolling_windows
from slotcast.schemas import DEMAND
from tests.rows import demand_series, write_parquet

FAST_SETTINGS = BoostingSettings(rate=0.5, depth=4, max_rounds=8, patience=7)


def run_comparison(spark, base_dir, rows, settings=FAST_SETTINGS):
    return compare_rolling_windows(
        spark,
        write_parquet(rows, DEMAND, base_dir / "history.parquet"),
        f"{base_dir}/out",
        settings,
    )


def test_both_fits_use_rows_after_longer_warm_up(spark, tmp_path):
    counts = [slot * slot % 11 for slot in range(60)]
    result = run_comparison(
        spark,
        tmp_path,
        demand_series(0, "2021-03-23", counts)
        + demand_series(1, "2021-03-24", [9] * 6),
    )
    default_window_fit, long_window_fit = result.table.orderBy(
        "rolling_window"
    ).collect()

    for fit, window in ((default_window_fit, 3), (long_window_fit, 6)):
        errors = [
            np.mean(counts[slot - window : slot]) - counts[slot]
            for slot in range(48, 60)
        ]
        assert (fit.rolling_window, fit.train_rows, fit.test_rows) == (window, 42, 12)
        assert fit.naive_rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert [(fit["rolling_window"], fit["rate"]) for fit in result.report["fits"]] == [
        (3, 0.5),
        (6, 0.5),
    ]


def test_model_is_rescored_only_on_rolling_mean_it_was_not_trained_on(spark, tmp_path):
    with patch.object(
        TreeEnsemble, "prediction", autospec=True, side_effect=TreeEnsemble.prediction
    ) as prediction_spy:
        run_comparison(
            spark,
            tmp_path,
            demand_series(0, "2021-03-23", [slot * slot % 11 for slot in range(60)]),
        )
    assert [call.args[0].rolling_window for call in prediction_spy.call_args_list] == [
        6
    ]


@pytest.mark.parametrize(
    "slots", [0, 6, 7], ids=["no rows", "warm-up only", "test rows only"]
)
def test_skips_fitting_when_train_or_test_split_is_empty(spark, tmp_path, slots):
    assert run_comparison(
        spark, tmp_path, demand_series(0, "2021-03-23 21:00", range(slots))
    ).table.isEmpty()


def test_rejects_patience_that_cannot_trigger_early_stopping(spark, tmp_path):
    with pytest.raises(ValueError, match="patience"):
        run_comparison(
            spark,
            tmp_path,
            [],
            replace(FAST_SETTINGS, patience=FAST_SETTINGS.max_rounds),
        )

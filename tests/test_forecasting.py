"""Tests for recursive forecasts and the end-to-end pipeline from booking log to forecast."""

import json
from datetime import date

import numpy as np
import pytest

from slotcast.cli import main, get_builtin_queries
from slotcast.models.boosting import BoostingSettings
from slotcast.models.tree_ensemble import Node, TreeEnsemble
from slotcast.operators.features import FEATURE_SETS, FEATURE_TABLE_SCHEMA, LAGS
from slotcast.operators.forecasts import recursive_forecast
from slotcast.plans.end_to_end import run_forecast_pipeline
from slotcast.queries.bookings_sql import CLEAN_BOOKINGS
from slotcast.queries.forecasts import raw_log_to_forecast
from slotcast.schemas import DEMAND, DEMAND_GRID, PICKUP, ZONE
from slotcast.settings import SLOT, Period
from slotcast.sources.booking_files import HEADER
from slotcast.sources.small_tables import create_small_table
from tests.comparison import run_sql
from tests.rows import (
    AIRPORT,
    HOME,
    OFFICE,
    at,
    read_gzip_lines,
    demand_series,
    interrupt_after_stage,
    values,
    write_gzip,
)


@pytest.fixture
def log_file(tmp_path):
    """Write two days of bookings from two pickup points to a gzip file with a ``.csv`` extension."""
    rides = [
        (
            at("2021-03-23") + slot * SLOT,
            10 * slot + rider,
            *(HOME, OFFICE)[rider % 2],
            *AIRPORT,
        )
        for slot in range(96)
        for rider in range(slot % 5)
    ]
    write_gzip(
        tmp_path / "log.csv", HEADER, *(",".join(map(str, ride)) for ride in rides)
    )
    return str(tmp_path / "log.csv")


def test_predictions_update_lags_and_model_specific_rolling_window(spark):
    nodes = (
        Node(0, 1, "rolling_mean", 3.5),
        Node(0, 2, "leaf", 10.0),
        Node(0, 3, "leaf", -2.0),
    )
    model = TreeEnsemble("full", nodes, FEATURE_SETS["full"], rolling_window=6)
    demand_df = create_small_table(
        spark,
        demand_series(0, "2021-03-26 20:30", [50, 1, 2, 3, 4, 5, 6, 1_000]),
        DEMAND,
    )
    forecast_df = recursive_forecast(
        demand_df, demand_df, model, Period(at("2021-03-27"), 3)
    )
    assert values(forecast_df, "step_no", *LAGS, "rolling_mean", "request_count") == [
        (1, 6, 5, 4, 21 / 6, -2),
        (2, -2, 6, 5, 18 / 6, 10),
        (3, 10, -2, 6, 26 / 6, -2),
    ]


def test_raw_log_forecast_uses_clean_bookings_as_history(spark, medium_dir):
    fast_settings = dict.fromkeys(
        ("calendar", "full"), BoostingSettings(rate=0.5, depth=5, max_rounds=10)
    )
    forecast_pdf = (
        raw_log_to_forecast(spark, medium_dir, boosting=fast_settings)
        .orderBy(ZONE, "ts")
        .toPandas()
    )
    clean_pdf = run_sql(CLEAN_BOOKINGS, medium_dir).to_pandas()
    offsets = (
        clean_pdf[list(PICKUP)].to_numpy()[:, None]
        - forecast_pdf[["lat", "lng"]].to_numpy()[None, ::3]
    )
    clean_pdf[ZONE], forecast_start = (offsets**2).sum(axis=2).argmin(axis=1), at(
        "2021-03-27"
    )

    assert len(forecast_pdf) == 150
    assert np.isfinite(forecast_pdf[["calendar_prediction", "full_prediction"]]).all(
        axis=None
    )
    for zone, zone_pdf in forecast_pdf.groupby(ZONE):
        slot_lags = -(
            (clean_pdf.loc[clean_pdf[ZONE] == zone, "ts"] - forecast_start) // SLOT
        )
        demand = [(slot_lags == lag).sum() for lag in (3, 2, 1)] + zone_pdf[
            "full_prediction"
        ].tolist()
        assert zone_pdf["ts"].tolist() == [
            forecast_start + step * SLOT for step in range(3)
        ]
        assert zone_pdf["day_requests"].tolist() == [slot_lags.between(1, 48).sum()] * 3
        assert zone_pdf[list(LAGS)].to_numpy().tolist() == [
            demand[step : step + 3][::-1] for step in range(3)
        ]


def test_interrupted_run_resumes_from_first_incomplete_stage(spark, log_file, tmp_path):
    boosting = dict.fromkeys(
        ["calendar", "full"], BoostingSettings(depth=2, max_rounds=2)
    )
    args = (
        spark,
        log_file,
        str(tmp_path / "work"),
        Period.of_days(date(2021, 3, 23), date(2021, 3, 24)),
    )
    with pytest.raises(InterruptedError):
        run_forecast_pipeline(
            *args, boosting=boosting, check=interrupt_after_stage("models")
        )
    result = run_forecast_pipeline(*args, boosting=boosting)
    assert result.report["reused"] == {
        "clean": True,
        "demand": True,
        "models": False,
        "forecast": False,
    }
    assert result.table.count() == 2 * 3


def test_cli_commands_run_end_to_end_via_csv_files(spark, log_file, tmp_path, capsys):
    def run_cli(*args):
        main(args)
        return json.loads(capsys.readouterr().out)

    clean_dir, zones_dir, grid_dir, models_dir, output_dir = (
        str(tmp_path / name) for name in ("clean", "zones", "grid", "models", "out")
    )
    assert run_cli("clean", log_file, clean_dir)["after_rules"] == 190
    assert (
        run_cli(
            "prepare",
            clean_dir,
            zones_dir,
            grid_dir,
            "--first-day=2021-03-23",
            "--last-day=2021-03-24",
        )["zones"]
        == 2
    )
    assert (
        run_cli("train", grid_dir, models_dir, "--depth=2", "--max-rounds=2")["full"][
            "settings"
        ]["rate"]
        == 0.01
    )
    assert (
        run_cli(
            "forecast",
            clean_dir,
            zones_dir,
            models_dir,
            output_dir,
            "--start=2021-03-25",
            "--horizon=2",
        )["unusable_rows"]
        == 0
    )
    for name, schema in {
        "calendar": DEMAND_GRID,
        "recursive": FEATURE_TABLE_SCHEMA,
    }.items():
        lines_per_file = [
            read_gzip_lines(part) for part in (tmp_path / "out" / name).glob("*.csv.gz")
        ]
        assert {lines[0] for lines in lines_per_file} == {",".join(schema.names)}
        assert sum(len(lines) - 1 for lines in lines_per_file) == 2 * 2


def test_builtin_queries_run_from_cli(spark, small_dir, capsys):
    main(["query", "split_coverage", small_dir])
    assert "in_both" in capsys.readouterr().out
    assert all(query.__doc__ for query in get_builtin_queries().values())

"""Forecast half-hourly ride demand per pickup zone from a raw booking log."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from slotcast.models.boosting import BOOSTING_DEFAULTS, BoostingSettings
from slotcast.models.forest import FOREST_DEFAULTS, ForestSettings
from slotcast.models.registry import ModelRegistry
from slotcast.models.zoning import ZONE_COUNT, ZONE_SEED
from slotcast.operators.features import ROLLING_WINDOW
from slotcast.operators.forecasts import HORIZON
from slotcast.plans import (
    cleaning,
    end_to_end,
    experiments,
    forecasting,
    preparation,
    training,
)
from slotcast.plans.results import JobResult, log
from slotcast.queries import bookings, demand, forecasts, inputs, models, streams, zones
from slotcast.session import build_session
from slotcast.settings import DEFAULT_RULES, CleaningRules, Period
from slotcast.sources.tables import is_csv_path, write_csv, write_table
from slotcast.streaming.commands import add_stream_commands

_WRITERS = {"csv": write_csv, "parquet": write_table}
_RULE_OPTIONS = {
    "rebooking_seconds": int,
    "retry_seconds": int,
    "short_trip_km": float,
    "long_trip_km": float,
}
_BOOSTING_OPTIONS = {
    "rate": float,
    "depth": int,
    "max_rounds": int,
    "patience": int,
    "max_bins": int,
}
_FOREST_OPTIONS = {"forest_trees": int, "forest_depth": int, "max_bins": int}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its report."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    if result := args.run(build_session(args.master), args):
        print(json.dumps(result.report, indent=2, default=str))


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``slotcast.queries``, keyed by name."""
    return {
        name: function
        for module in (inputs, bookings, zones, demand, models, forecasts, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Ingest a directory of log files into a table and quarantine malformed lines."""
    return cleaning.ingest_files(spark, args.files, args.table, args.quarantine)


def _clean(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Clean the raw log (a table or CSV files) and write the valid ride requests."""
    rules = _build_cleaning_rules(args)
    writer = _WRITERS[args.format]
    if is_csv_path(spark, args.log):
        quarantine_path = args.quarantine or f"{args.output.rstrip('/')}-quarantine"
        return cleaning.clean_files(
            spark, args.log, args.output, quarantine_path, rules, writer
        )
    return cleaning.clean_bookings(spark, args.log, args.output, rules, writer)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Cluster requests into pickup zones and write the half-hourly demand grid."""
    return preparation.prepare_demand(
        spark,
        args.requests,
        args.zone_map,
        args.grid,
        Period.of_days(args.first_day, args.last_day),
        args.zones,
        args.seed,
        args.spacing_report,
        _WRITERS[args.format],
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Fit, evaluate and save the calendar model and the lag model."""
    return training.train_models(
        spark,
        args.history,
        args.models,
        _build_boosting_settings(args),
        args.rolling_window,
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Compare error metrics for linear, random forest and gradient-boosted models."""
    return experiments.compare_models(
        spark,
        args.history,
        args.output,
        _build_forest_settings(args),
        _build_boosting_settings(args),
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Tune the lag model's learning rate, depth and size on validation days, and save the best model."""
    return training.tune_lag_model(spark, args.history, args.models)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Train a new lag model and promote it if it outperforms the current one."""
    registry = ModelRegistry(spark, args.registry, args.initial_models)
    return training.retrain_and_promote(
        spark, args.history, registry, _build_boosting_settings(args)["full"]
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Forecast the next slots from recent requests with both saved models."""
    paths = args.requests, args.zone_map, args.models, args.output
    return forecasting.forecast_demand(
        spark, *paths, Period(args.start, args.horizon), args.every_zone
    )


def _allocate(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Allocate the vehicles that become available in each slot to zones by forecast demand."""
    return forecasting.allocate_fleet(
        spark, args.requests, args.zone_map, args.models, args.output
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Run the full pipeline (clean, prepare, train, forecast), resuming where a previous run stopped."""
    history_period = Period.of_days(args.first_day, args.last_day)
    return end_to_end.run_forecast_pipeline(
        spark,
        args.log,
        args.work,
        history_period,
        args.horizon,
        _build_cleaning_rules(args),
        args.zones,
        _build_boosting_settings(args),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of the standard tables, and show or write the result."""
    result_df = get_builtin_queries()[args.name](spark, args.data_dir)
    if args.output:
        _WRITERS[args.format](result_df, args.output)
    else:
        result_df.show(truncate=False)


def _build_cleaning_rules(args: argparse.Namespace) -> CleaningRules:
    return replace(DEFAULT_RULES, **_get_overrides(args, _RULE_OPTIONS))


def _build_boosting_settings(args: argparse.Namespace) -> dict[str, BoostingSettings]:
    return {
        name: replace(defaults, **_get_overrides(args, _BOOSTING_OPTIONS))
        for name, defaults in BOOSTING_DEFAULTS.items()
    }


def _build_forest_settings(args: argparse.Namespace) -> dict[str, ForestSettings]:
    overrides = {
        name.removeprefix("forest_"): value
        for name, value in _get_overrides(args, _FOREST_OPTIONS).items()
    }
    return {
        name: replace(defaults, **overrides)
        for name, defaults in FOREST_DEFAULTS.items()
    }


def _get_overrides(args: argparse.Namespace, option_types: dict[str, type]) -> dict:
    return {
        name: value
        for name in option_types
        if (value := getattr(args, name)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slotcast", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master URL; by default that of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, **option_types: type
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        for option, option_type in option_types.items():
            command_parser.add_argument(
                f"--{option.replace('_', '-')}", type=option_type
            )
        return command_parser

    add_command("ingest", _ingest, "files", "table", "quarantine")
    clean_parser = add_command("clean", _clean, "log", "output", **_RULE_OPTIONS)
    clean_parser.add_argument(
        "--quarantine",
        help="where malformed CSV lines go; by default beside the output",
    )
    prepare_parser = add_command("prepare", _prepare, "requests", "zone_map", "grid")
    prepare_parser.add_argument("--seed", type=int, default=ZONE_SEED)
    prepare_parser.add_argument(
        "--spacing-report",
        help="also write how closely 10 to 90 zones would lie, to this path",
    )
    train_parser = add_command(
        "train", _train, "history", "models", **_BOOSTING_OPTIONS
    )
    train_parser.add_argument("--rolling-window", type=int, default=ROLLING_WINDOW)
    forecast_parser = add_command(
        "forecast", _forecast, "requests", "zone_map", "models", "output"
    )
    forecast_parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="the first slot to forecast",
    )
    forecast_parser.add_argument(
        "--every-zone",
        action="store_true",
        help="include zones without recent requests",
    )
    run_parser = add_command(
        "run", _run, "log", "work", **_RULE_OPTIONS, **_BOOSTING_OPTIONS
    )
    add_command(
        "compare",
        _compare,
        "history",
        "output",
        **(_BOOSTING_OPTIONS | _FOREST_OPTIONS),
    )
    add_command("allocate", _allocate, "requests", "zone_map", "models", "output")
    add_command("tune", _tune, "history", "models")
    add_command(
        "retrain",
        _retrain,
        "history",
        "registry",
        "initial_models",
        **_BOOSTING_OPTIONS,
    )
    add_stream_commands(
        subparsers.add_parser(
            "stream", help="Run a streaming job over watched folders."
        )
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=get_builtin_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="store the whole result here instead of showing its first rows"
    )

    for history_parser in (prepare_parser, run_parser):
        history_parser.add_argument(
            "--first-day", type=date.fromisoformat, required=True
        )
        history_parser.add_argument(
            "--last-day", type=date.fromisoformat, required=True
        )
        history_parser.add_argument("--zones", type=int, default=ZONE_COUNT)
    for horizon_parser in (forecast_parser, run_parser):
        horizon_parser.add_argument(
            "--horizon",
            type=int,
            default=HORIZON,
            help="the number of slots to forecast",
        )
    for output_parser in (clean_parser, prepare_parser, query_parser):
        output_parser.add_argument("--format", choices=_WRITERS, default="csv")
    return parser

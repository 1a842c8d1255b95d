"""The ``stream`` CLI subcommands."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotcast.models.registry import load_serving_model
from slotcast.models.zone_map import ZoneMap
from slotcast.schemas import DEMAND_LOADS, ISSUED_FORECASTS, LIVE_REQUESTS, RAW_BOOKINGS
from slotcast.settings import Period
from slotcast.streaming.bookings import BookingBursts, FileIngest, BookingDeduplicator
from slotcast.streaming.demand import ClosedSlots, LiveDemand
from slotcast.streaming.forecasts import ForecastErrors, RollingForecast
from slotcast.streaming.job import StreamJob, read_table_stream


def add_stream_commands(parser: argparse.ArgumentParser) -> None:
    """Register a subcommand for each streaming job."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "state", help="the folder for the job's tables and checkpoints"
        )
        mode_group = subparser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute', instead of catching up",
        )
        mode_group.add_argument(
            "--finish",
            action="store_true",
            help="the input has ended: close whatever is still open",
        )
        return subparser

    add_command("files", _run_file_ingest, "inbox")
    add_command("copies", _run_deduplication, "inbox")
    add_command("bursts", _run_booking_bursts, "inbox")
    add_command("counts", _run_live_demand, "inbox", "zone_map")
    add_command("slots", _run_closed_slots, "inbox", "zone_map")
    add_command("errors", _run_forecast_errors, "forecast_inbox", "demand_inbox")
    forecast_parser = add_command(
        "forecasts", _run_rolling_forecast, "inbox", "zone_map", "models"
    )
    forecast_parser.add_argument(
        "--first-issue", type=datetime.fromisoformat, required=True
    )
    forecast_parser.add_argument(
        "--issues",
        type=int,
        required=True,
        help="how many half-hourly issues to make in all",
    )


def _run_file_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the records of arriving log files to a table."""
    job = FileIngest(spark, args.state, args.inbox)
    _run_job(job, args, job.inbox.watch())


def _run_deduplication(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the latest copy of every raw booking."""
    _run_job(
        BookingDeduplicator(spark, args.state),
        args,
        read_table_stream(spark, args.inbox, RAW_BOOKINGS),
    )


def _run_booking_bursts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Group each rider's attempts into bursts."""
    _run_job(
        BookingBursts(spark, args.state),
        args,
        read_table_stream(spark, args.inbox, RAW_BOOKINGS),
    )


def _run_live_demand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep live request counts per zone and slot."""
    job = LiveDemand(spark, args.state, ZoneMap.load(spark, args.zone_map))
    _run_job(job, args, read_table_stream(spark, args.inbox, LIVE_REQUESTS))


def _run_closed_slots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each slot's demand once, shortly after it ends."""
    job = ClosedSlots(spark, args.state, ZoneMap.load(spark, args.zone_map))
    _run_job(job, args, read_table_stream(spark, args.inbox, LIVE_REQUESTS))


def _run_rolling_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Issue a forecast for every zone each half hour."""
    zones = ZoneMap.load(spark, args.zone_map)
    model = load_serving_model(spark, args.models, "full")
    job = RollingForecast(
        spark, args.state, zones, model, Period(args.first_issue, args.issues)
    )
    _run_job(job, args, read_table_stream(spark, args.inbox, LIVE_REQUESTS))


def _run_forecast_errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match issued forecasts with actual counts, and record each error."""
    forecasts = read_table_stream(spark, args.forecast_inbox, ISSUED_FORECASTS)
    _run_job(
        ForecastErrors(spark, args.state),
        args,
        forecasts,
        read_table_stream(spark, args.demand_inbox, DEMAND_LOADS),
    )


def _run_job(job: StreamJob, args: argparse.Namespace, *streams: DataFrame) -> None:
    if args.every:
        job.run(*streams, processingTime=args.every)
    else:
        job.catch_up(*streams)
    if args.finish:
        job.finish()

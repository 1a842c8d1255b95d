"""Tests for streaming jobs across micro-batches: late data, crashes and restarts."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from slotcast.cli import main
from slotcast.models.tree_ensemble import Node, TreeEnsemble
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.features import FEATURE_SETS
from slotcast.operators.lookup import Lookup
from slotcast.schemas import DEMAND_LOADS, ISSUED_FORECASTS, LIVE_REQUESTS, RAW_BOOKINGS
from slotcast.settings import Period
from slotcast.streaming.bookings import BookingBursts, BookingDeduplicator
from slotcast.streaming.demand import ClosedSlots, LiveDemand
from slotcast.streaming.forecasts import ForecastErrors, RollingForecast
from slotcast.streaming.job import read_table_stream
from tests.rows import HOME, OFFICE, at, booking, write_parquet, values

ONE_ZONE = ZoneMap([(0, *HOME)])


class ParquetStreamSource:
    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, *rows):
        if rows:
            write_parquet(
                rows,
                self.schema,
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            )
        return read_table_stream(self.spark, str(self.folder), self.schema)


def today(time):
    return at(f"2021-03-26 {time}")


def request(arrival_time, event_time, number=1):
    return today(arrival_time), today(event_time), number, *HOME


def crash_after(target, method_name, job, *streams):
    """Run the job and inject a failure after the given method completes, before Spark commits the batch."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise InterruptedError

    with patch.object(target, method_name, call_then_fail), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(*streams)


def test_out_of_order_duplicates_are_counted_exactly_once_after_crash(spark, tmp_path):
    job = BookingDeduplicator(spark, str(tmp_path))
    source = ParquetStreamSource(spark, tmp_path / "inbox", RAW_BOOKINGS)
    job.catch_up(
        source.deliver(booking(5, "08:00:00", "1", OFFICE), booking(6, "09:00:00", "1"))
    )
    crash_after(
        job,
        "process",
        job,
        source.deliver(booking(2, "08:00:00", "1"), booking(3, "08:00:00", "guest")),
    )
    job.catch_up(source.deliver())
    assert values(job.result(), "row_seq", "pick_lat", "copies") == [
        (5, OFFICE[0], 2),
        (6, HOME[0], 1),
    ]
    assert values(job.bookings.read_batch(1), "row_seq") == [(5,)]
    assert values(job.quarantine.read(), "number") == [("guest",)]


def test_dedup_skips_lookup_for_bookings_newer_than_stored_rows(spark, tmp_path):
    job = BookingDeduplicator(spark, str(tmp_path))
    source = ParquetStreamSource(spark, tmp_path / "inbox", RAW_BOOKINGS)
    job.catch_up(source.deliver(booking(1, "08:00:00", "1")))
    lookup_keys, original_join = [], Lookup.join

    def join_spy(lookup, *args):
        lookup_keys.extend(values(lookup.table, "number"))
        return original_join(lookup, *args)

    size_patch = patch(
        "slotcast.operators.lookup._size_in_bytes",
        side_effect=AssertionError("keys computed twice"),
    )
    with patch.object(Lookup, "join", join_spy), size_patch:
        job.catch_up(
            source.deliver(booking(2, "08:00:00", "1"), booking(3, "08:00:01", "2"))
        )
    assert lookup_keys == [("1",)]
    assert values(job.result(), "row_seq", "copies") == [(2, 2), (3, 1)]


def test_deduplicates_across_dirty_batches_without_broadcast_joins(
    spark, tmp_path, no_broadcasts
):
    job = BookingDeduplicator(spark, str(tmp_path))
    source = ParquetStreamSource(spark, tmp_path / "inbox", RAW_BOOKINGS)
    # The null strings and incorrect timestamps are synthetic.
    malformed_rows = [booking(1, None, "1"), booking(2, "08:00:00", None)]
    pre_epoch_row = booking(3, "1969-12-31 23:59:59", "1")
    valid_rows = [booking(4, "08:00:00", "5"), booking(5, "08:00:00", "05")]
    for batch in (
        malformed_rows,
        [pre_epoch_row, pre_epoch_row, *valid_rows],
        malformed_rows,
        [pre_epoch_row],
        valid_rows[:1],
    ):
        job.catch_up(source.deliver(*batch))
    assert values(job.result(), "row_seq", "copies") == [(3, 3), (4, 2), (5, 1)]
    assert values(job.quarantine.read(), "row_seq") == [(1,), (1,), (2,), (2,)]


def test_deduplicates_against_table_created_without_batch_metadata(spark, tmp_path):
    job = BookingDeduplicator(spark, str(tmp_path))
    source = ParquetStreamSource(spark, tmp_path / "inbox", RAW_BOOKINGS)
    original_upsert = job.bookings.upsert
    with patch.object(
        job.bookings,
        "upsert",
        lambda df, batch_id, note=None: original_upsert(df, batch_id),
    ):
        job.catch_up(source.deliver(booking(1, "09:00:00", "1")))
    job.catch_up(source.deliver(booking(2, "08:00:00", "1")))
    job.catch_up(source.deliver(booking(3, "09:00:00", "1")))
    assert values(job.result(), "row_seq", "copies") == [(2, 1), (3, 2)]


def test_late_attempt_merges_two_bursts_across_midnight(spark, tmp_path):
    job = BookingBursts(spark, str(tmp_path))
    source = ParquetStreamSource(spark, tmp_path / "inbox", RAW_BOOKINGS)
    job.catch_up(
        source.deliver(
            booking(1, "2021-03-25 23:56:00", "1"), booking(2, "00:04:00", "01")
        )
    )
    assert values(job.result(), "attempts") == [(1,), (1,)]
    crash_after(job, "process", job, source.deliver(booking(3, "00:01:00", "1")))
    job.catch_up(source.deliver())
    assert values(job.result()) == [(1, at("2021-03-25 23:56"), today("00:04"), 3)]


def test_live_demand_recovers_state_after_crash(spark, tmp_path):
    job = LiveDemand(spark, str(tmp_path), ONE_ZONE)
    source = ParquetStreamSource(spark, tmp_path / "inbox", LIVE_REQUESTS)
    job.catch_up(
        source.deliver(
            request("10:01", "10:00"), request("10:02", "10:01", number=None)
        )
    )
    crash_after(job, "store_counts", job, source.deliver(request("15:00", "10:10")))
    job.catch_up(source.deliver())
    job.catch_up(source.deliver(request("22:00", "10:29")))
    assert values(job.result()) == [(0, today("10:00"), 3)]
    assert values(job.quarantine.read()) == [request("10:02", "10:01", number=None)]


def test_slot_is_published_exactly_once_when_watermark_reaches_close_time(
    spark, tmp_path
):
    job = ClosedSlots(spark, str(tmp_path), ONE_ZONE)
    source = ParquetStreamSource(spark, tmp_path / "inbox", LIVE_REQUESTS)
    future_dated_request = request("10:05", "18:00")
    job.catch_up(source.deliver(future_dated_request, request("10:39:59", "10:00")))
    assert values(job.published.read()) == []

    crash_after(
        job.published,
        "append",
        job,
        source.deliver(request("10:39:59", "10:29"), request("10:40", "10:29")),
    )
    job.catch_up(source.deliver())
    out_of_order_request = request("10:20", "10:15")
    job.catch_up(source.deliver(out_of_order_request))
    assert values(job.published.read()) == [(0, today("10:00"), 2)]
    assert (
        values(job.finish())
        == values(job.finish())
        == [(0, today("10:00"), 2, 2), (0, today("18:00"), 1, 0)]
    )


def test_forecast_is_issued_exactly_once_from_data_received_before_issue_time(
    spark, tmp_path
):
    nodes = (Node(0, 1, "lag_1", 2.0), Node(0, 2, "leaf", 0.0), Node(0, 3, "leaf", 1.0))
    model = TreeEnsemble("full", nodes, FEATURE_SETS["full"])
    schedule = Period(today("10:30"), 3)
    job = RollingForecast(spark, str(tmp_path), ONE_ZONE, model, schedule, steps=1)
    source = ParquetStreamSource(spark, tmp_path / "inbox", LIVE_REQUESTS)

    job.catch_up(source.deliver(request("10:10", "10:09")))
    assert values(job.result()) == []
    crash_after(
        job.arrivals,
        "append",
        job,
        source.deliver(request("10:29:59", "10:20"), request("10:45", "10:44")),
    )
    job.catch_up(source.deliver())
    assert values(job.result(), "issued_at", "predicted_count") == [
        (today("10:30"), 1.0)
    ]
    job.catch_up(source.deliver(request("11:00", "10:59")))
    assert [row[-1] for row in values(job.finish())] == [1.0, 0.0, 0.0]


def test_forecast_errors_update_when_forecasts_or_actuals_are_corrected(
    spark, tmp_path
):
    job = ForecastErrors(spark, str(tmp_path))
    forecasts = ParquetStreamSource(spark, tmp_path / "issued", ISSUED_FORECASTS)
    actuals = ParquetStreamSource(spark, tmp_path / "actual", DEMAND_LOADS)

    def make_forecast(zone, count):
        return zone, today("10:00"), "full", today("09:30"), count

    job.catch_up(
        forecasts.deliver(make_forecast(1, 4.0)),
        actuals.deliver((5, 2, today("10:00"), 7)),
    )
    assert values(job.result()) == []
    crash_after(
        job.actuals,
        "append",
        job,
        forecasts.deliver(make_forecast(2, 5.0)),
        actuals.deliver((6, 1, today("10:00"), 1)),
    )
    job.catch_up(forecasts.deliver(), actuals.deliver())
    assert values(job.result(), "pickup_cluster", "abs_error") == [(1, 3.0), (2, 2.0)]
    job.catch_up(
        forecasts.deliver(make_forecast(2, 6.5), make_forecast(1, 0.0)),
        actuals.deliver((1, 1, today("10:00"), 4)),
    )
    assert values(job.result(), "pickup_cluster", "abs_error") == [(1, 0.0), (2, 0.5)]


def test_forecast_errors_are_computed_without_rereading_written_batch(spark, tmp_path):
    job = ForecastErrors(spark, str(tmp_path))
    forecasts = ParquetStreamSource(spark, tmp_path / "issued", ISSUED_FORECASTS)
    actuals = ParquetStreamSource(spark, tmp_path / "actual", DEMAND_LOADS)
    forecast_row = 1, today("10:00"), "full", today("09:30"), 4.0
    with patch.object(job.errors, "upsert", wraps=job.errors.upsert) as upsert_spy:
        job.catch_up(
            forecasts.deliver(forecast_row), actuals.deliver((1, 1, today("10:00"), 7))
        )
    errors_df, _ = upsert_spy.call_args.args
    assert not [
        file
        for file in errors_df.inputFiles()
        if "/forecasts/" in file or "/actuals/" in file
    ]
    assert values(job.result(), "abs_error") == [(3.0,)]


def test_forecast_errors_drop_incomplete_rows_and_duplicates(
    spark, tmp_path, no_broadcasts
):
    job = ForecastErrors(spark, str(tmp_path))
    forecasts = ParquetStreamSource(spark, tmp_path / "issued", ISSUED_FORECASTS)
    actuals = ParquetStreamSource(spark, tmp_path / "actual", DEMAND_LOADS)
    slot, issued_at = today("10:00"), today("09:30")
    # The missing values are synthetic.
    job.catch_up(
        forecasts.deliver((1, None, "full", issued_at, 1.0)),
        actuals.deliver((1, 1, None, 5)),
    )
    assert values(job.result()) == []

    forecast_rows = [
        (1, slot, name, issued_at, count)
        for name in ("full", None)
        for count in (2.0, 2.0, None, float("nan"))
    ]
    demand_rows = [
        (2, 1, slot, None),
        (3, None, slot, 5),
        (6, 1, slot, 9),
        (6, 1, slot, 9),
    ]
    job.catch_up(
        forecasts.deliver(*forecast_rows, (None, slot, "full", issued_at, 1.0)),
        actuals.deliver(*demand_rows),
    )
    assert values(job.result(), "model_name", "abs_error") == [
        (None, 7.0),
        ("full", 7.0),
    ]
    job.catch_up(
        forecasts.deliver((1, slot, None, issued_at, 3.0)),
        actuals.deliver((5, 1, slot, 4), (7, 1, slot, 0)),
    )
    assert values(job.result(), "model_name", "abs_error") == [
        (None, 1.0),
        ("full", 2.0),
    ]


def test_streaming_job_runs_from_cli(spark, tmp_path):
    source_dir, zone_map_dir, state_dir = (
        str(tmp_path / name) for name in ("inbox", "zones", "state")
    )
    ParquetStreamSource(spark, tmp_path / "inbox", LIVE_REQUESTS).deliver(
        request("10:01", "10:00")
    )
    ONE_ZONE.save(spark, zone_map_dir)
    main(["stream", "slots", source_dir, zone_map_dir, state_dir, "--finish"])
    assert values(ClosedSlots(spark, state_dir, ONE_ZONE).result()) == [
        (0, today("10:00"), 1, 0)
    ]

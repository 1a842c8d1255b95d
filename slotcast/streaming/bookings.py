"""Streaming jobs over the raw booking log."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length, when
from pyspark.sql.streaming import DataStreamWriter

from slotcast.functions.parsing import nan_to_null, parse_booking_time, parse_rider_id
from slotcast.functions.timeslots import epoch_seconds
from slotcast.operators.bursts import (
    BURST_SCHEMA,
    merge_bursts,
    to_single_attempt_bursts,
)
from slotcast.operators.cleaning import has_valid_coordinates, parse_log
from slotcast.operators.dedup import keep_last
from slotcast.operators.fence import fence
from slotcast.operators.lookup import Lookup
from slotcast.schemas import (
    COORDINATES,
    LONG,
    RAW_BOOKINGS,
    COORDINATE_FIELDS,
    TEXT,
    TIME,
    schema_of,
)
from slotcast.settings import DAY_SECONDS, DEFAULT_RULES
from slotcast.sources.batch_tables import AppendTable, KeyedTable, get_day_ranges
from slotcast.sources.booking_files import (
    FILE_RECORDS,
    MALFORMED_LINES,
    parse_booking_records,
)
from slotcast.sources.tables import conform_to_schema
from slotcast.sources.text_files import Inbox
from slotcast.streaming.job import StreamJob, foreach_batch_writer

_LATEST_BOOKINGS = schema_of(
    row_seq=LONG, ts=TEXT, number=TEXT, **COORDINATE_FIELDS, copies=LONG, booked_at=TIME
)

_MIN_BOOKING_SENTINEL = -(2**62)


class FileIngest(StreamJob):
    """Appends records from incoming log files to a table and quarantines malformed lines.

    The input is the stream returned by ``inbox.watch()``.
    """

    def __init__(self, spark: SparkSession, path: str, inbox_path: str) -> None:
        super().__init__(spark, path)
        self.inbox = Inbox(spark, inbox_path, f"{path}/notices")
        self.records = AppendTable(spark, f"{path}/records", FILE_RECORDS)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", MALFORMED_LINES)

    def writers(self, file_names: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ingest": foreach_batch_writer(file_names, self.process)}

    def poll(self) -> None:
        self.inbox.announce_hidden()

    def process(self, file_names: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch of files and append each line to the records or quarantine table."""
        lines = parse_booking_records(self.spark, self.inbox.files(file_names))
        self.records.append(lines.filter("NOT is_malformed"), batch_id)
        self.quarantine.append(lines.filter("is_malformed"), batch_id)

    def result(self) -> DataFrame:
        """Count ``good_records``, ``malformed_records`` and ``valid_records`` (well-formed and valid) per file."""
        parsed = self.records.read().select(
            "file_name", (_is_parseable() & has_valid_coordinates()).alias("is_valid")
        )
        return (
            parsed.unionByName(
                self.quarantine.read().select("file_name"), allowMissingColumns=True
            )
            .groupBy("file_name")
            .agg(
                count("is_valid").alias("good_records"),
                count_if(col("is_valid").isNull()).alias("malformed_records"),
                count_if("is_valid").alias("valid_records"),
            )
        )


class BookingDeduplicator(StreamJob):
    """Deduplicates bookings, keeping the highest ``row_seq`` and counting ``copies``, regardless of arrival order.

    Rows with an unparseable timestamp or rider ID are quarantined.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.bookings = KeyedTable(
            spark,
            f"{path}/bookings",
            _LATEST_BOOKINGS,
            key=["ts", "number"],
            times=["booked_at"],
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", RAW_BOOKINGS)

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        flagged = conform_to_schema(raw, RAW_BOOKINGS).withColumns(
            {"booked_at": parse_booking_time("ts"), "is_readable": _is_parseable()}
        )
        return {"dedup": foreach_batch_writer(flagged, self.process)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch against the stored bookings and upsert the result."""
        self.quarantine.append(batch.filter("NOT is_readable"), batch_id)
        incoming = batch.filter("is_readable").withColumns(
            {"copies": lit(1), **{name: nan_to_null(name) for name in COORDINATES}}
        )
        existing, max_booked_at = self._stored_copies(incoming, batch_id)
        combined = existing.unionByName(incoming.drop("is_readable"))
        self.bookings.upsert(
            keep_last(combined, self.bookings.key, copies=F.sum("copies")),
            batch_id,
            note=max_booked_at,
        )

    def result(self) -> DataFrame:
        return self.bookings.read().drop("booked_at")

    def _stored_copies(
        self, incoming: DataFrame, batch_id: int
    ) -> tuple[DataFrame, int | None]:
        """Return the stored rows matching the incoming bookings, and the updated booking-time high-water mark.

        Each batch saves the high-water mark as its ``note``. A booking above it cannot be stored yet, so only
        the others are looked up. If the table was created without a high-water mark, all are looked up.
        """
        max_booked_at = self.bookings.note() if batch_id else _MIN_BOOKING_SENTINEL
        booked_at = epoch_seconds("booked_at")
        observation = Observation()
        needs_lookup = (
            lit(True) if max_booked_at is None else booked_at <= max_booked_at
        )
        observed = incoming.observe(
            observation,
            F.max(booked_at).alias("newest"),
            count_if(needs_lookup).alias("rows"),
            F.sum(
                when(
                    needs_lookup, octet_length("ts") + octet_length("number")
                ).otherwise(0)
            ).alias("text"),
        )
        day_ranges = get_day_ranges(observed, "booked_at")
        if not day_ranges:
            return self.bookings.read(batch_id, day_ranges), max_booked_at
        metrics = observation.get
        keys = Lookup.of_keys(incoming.filter(needs_lookup), self.bookings.key).at_most(
            metrics["rows"], metrics["text"]
        )
        return self.bookings.read(batch_id, day_ranges, keys), (
            None if max_booked_at is None else max(max_booked_at, metrics["newest"])
        )


class BookingBursts(StreamJob):
    """Sessionizes each rider's valid attempts into bursts. A late-arriving row may extend a burst or merge two."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pause_seconds: int = DEFAULT_RULES.retry_seconds,
    ) -> None:
        super().__init__(spark, path)
        self.pause_seconds = pause_seconds
        self.bursts = KeyedTable(
            spark,
            f"{path}/bursts",
            BURST_SCHEMA,
            key=["number", "first_ts"],
            times=["first_ts", "last_ts"],
        )

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_log(
            conform_to_schema(raw, RAW_BOOKINGS).filter(has_valid_coordinates())
        )
        return {
            "bursts": foreach_batch_writer(
                fence(parsed.select("number", "ts")).dropna(), self.process
            )
        }

    def process(self, attempts: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch with the same riders' stored bursts from the surrounding days."""
        day_ranges = get_day_ranges(
            attempts, margin=math.ceil(self.pause_seconds / DAY_SECONDS)
        )
        existing = self.bursts.read(
            batch_id, day_ranges, Lookup.of_keys(attempts, ["number"])
        )
        merged = merge_bursts(
            existing.unionByName(to_single_attempt_bursts(attempts)), self.pause_seconds
        )
        self.bursts.replace(existing, merged, batch_id)

    def result(self) -> DataFrame:
        return self.bursts.read()


def _is_parseable() -> Column:
    return parse_booking_time("ts").isNotNull() & parse_rider_id("number").isNotNull()

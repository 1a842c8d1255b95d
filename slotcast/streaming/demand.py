"""Streaming jobs that count live requests per zone and slot."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from slotcast.functions.timeslots import epoch_seconds, slot_number, slot_start
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.grid import count_demand, is_valid_request
from slotcast.schemas import (
    DEMAND,
    LIVE_REQUESTS,
    LONG,
    TIME,
    ZONE,
    ZONE_SLOT,
    schema_of,
)
from slotcast.session import session_setting, shuffle_partitions
from slotcast.settings import SLOT_SECONDS
from slotcast.sources.batch_tables import AppendTable, KeyedTable
from slotcast.sources.tables import conform_to_schema
from slotcast.streaming.job import StreamJob, foreach_batch_writer

_SLOT_COUNTS = schema_of(pickup_cluster=LONG, slot=LONG, request_count=LONG)
_PUBLISHED = schema_of(pickup_cluster=LONG, ts=TIME, published_count=LONG)
_LATE_REQUESTS = StructType(
    [*LIVE_REQUESTS, *schema_of(pickup_cluster=LONG, slot=LONG)]
)

_MIN_SLOT_SENTINEL = -(2**62)
_ZONES_PER_STATE_STORE = 16


class LiveDemand(StreamJob):
    """Maintains request counts per zone and slot, updating them when late requests arrive.

    The running counts use Spark's native streaming aggregation, with one small state row per zone and slot.
    Rows without a timestamp, a rider or a valid pickup location are quarantined.
    """

    def __init__(self, spark: SparkSession, path: str, zones: ZoneMap) -> None:
        super().__init__(spark, path)
        self.zones = zones
        self.counts = KeyedTable(
            spark, f"{path}/counts", DEMAND, key=ZONE_SLOT, times=["ts"]
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", LIVE_REQUESTS)

    def start(self, *streams: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start with shuffle partitions sized to the zone count, since Spark commits one state store per partition."""
        num_partitions = min(
            shuffle_partitions(self.spark),
            1 + len(self.zones) // _ZONES_PER_STATE_STORE,
        )
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", str(num_partitions)
        ):
            return super().start(*streams, **trigger)

    def writers(self, requests: DataFrame) -> dict[str, DataStreamWriter]:
        requests = conform_to_schema(requests, LIVE_REQUESTS)
        counts = count_demand(requests.filter(is_valid_request()), self.zones)
        return {
            "counts": counts.writeStream.outputMode("update").foreachBatch(
                self.store_counts
            ),
            "quarantine": requests.filter(~is_valid_request()).writeStream.foreachBatch(
                self.quarantine.append
            ),
        }

    def store_counts(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Upsert the updated counts. A replayed batch must still be evaluated so that Spark commits its state."""
        if self.counts.has_batch(batch_id):
            updated_counts.write.format("noop").mode("append").save()
        self.counts.upsert(updated_counts, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class ClosedSlots(StreamJob):
    """Publishes each slot's counts once, ``grace_seconds`` after it ends, and routes late requests to a side table.

    Progress is tracked by the maximum ``received_at`` so far. An event-time watermark would not work: one phone
    whose clock runs ahead would close slots early. A request for an already published slot is treated as late
    regardless of its ``received_at``, so no data is lost if the input is out of order.
    """

    def __init__(
        self, spark: SparkSession, path: str, zones: ZoneMap, grace_seconds: int = 600
    ) -> None:
        super().__init__(spark, path)
        self.zones = zones
        self.grace_seconds = grace_seconds
        self.on_time = AppendTable(spark, f"{path}/on_time", _SLOT_COUNTS)
        self.late = AppendTable(spark, f"{path}/late", _LATE_REQUESTS)
        self.published = AppendTable(
            spark, f"{path}/published", _PUBLISHED, times=["ts"]
        )

    def writers(self, requests: DataFrame) -> dict[str, DataStreamWriter]:
        with_zones = self.zones.assign(
            conform_to_schema(requests, LIVE_REQUESTS).filter(is_valid_request())
        )
        return {
            "slots": foreach_batch_writer(
                with_zones.withColumn("slot", slot_number("ts")), self.process
            )
        }

    def process(self, requests: DataFrame, batch_id: int) -> None:
        """Split a micro-batch into on-time and late requests, and publish any newly closed slots."""
        first_open_slot = floor(
            (epoch_seconds("received_at") - self.grace_seconds) / SLOT_SECONDS
        )
        is_late = col("slot") < greatest(
            first_open_slot, lit(self._first_unpublished_slot())
        )
        self.late.append(requests.filter(is_late), batch_id)
        counts = (
            requests.filter(~is_late)
            .groupBy(ZONE, "slot")
            .agg(count("*").alias("request_count"))
        )
        self.on_time.append(counts, batch_id)
        self._publish_before(requests.agg(F.max(first_open_slot)).first()[0])

    def finish(self) -> DataFrame:
        """Publish the remaining open slots and return the final result."""
        self._publish_before(self.on_time.read().agg(F.max("slot") + 1).first()[0])
        return self.result()

    def result(self) -> DataFrame:
        """Return ``published_count`` and ``late_count`` per zone and slot."""
        late = self.late.read().select(
            ZONE, slot_start("slot").alias("ts"), lit(1).alias("late_count")
        )
        return (
            self.published.read()
            .unionByName(late, allowMissingColumns=True)
            .groupBy(*ZONE_SLOT)
            .agg(
                *(F.sum(name).alias(name) for name in ("published_count", "late_count"))
            )
            .fillna(0, ["published_count", "late_count"])
        )

    def _first_unpublished_slot(self) -> int:
        next_slot = self.published.note()
        return _MIN_SLOT_SENTINEL if next_slot is None else next_slot

    def _publish_before(self, end_slot: int | None) -> None:
        start_slot = self._first_unpublished_slot()
        if end_slot is None or end_slot <= start_slot:
            return
        closed_counts = (
            self.on_time.read()
            .filter(col("slot").between(start_slot, end_slot - 1))
            .groupBy(ZONE, slot_start("slot").alias("ts"))
            .agg(F.sum("request_count").alias("published_count"))
        )
        self.published.append(
            closed_counts, self.published.batch_count(), note=end_slot
        )

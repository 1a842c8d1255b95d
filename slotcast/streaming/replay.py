"""Replay stored tables through a streaming job to backfill its state or test it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from slotcast.plans.incremental import split_into_loads
from slotcast.sources.storage import create_scratch_dir
from slotcast.streaming.job import StreamJob, read_table_stream


@dataclass(frozen=True)
class Feed:
    """Stored ``rows`` to replay, with a numeric ``arrival`` column that increases in arrival order."""

    rows: DataFrame
    arrival: Column | str


def replay(job: StreamJob, *feeds: Feed, batches: int = 3) -> DataFrame:
    """Replay the feeds through a new job in arrival order, restarting it for each batch, and return its result."""
    inboxes = [create_scratch_dir(job.spark, "inbox") for _ in feeds]
    for loads in zip(
        *(split_into_loads(feed.rows, feed.arrival, batches) for feed in feeds)
    ):
        for load, inbox in zip(loads, inboxes):
            load.write.parquet(inbox, "append")
        job.catch_up(
            *(
                read_table_stream(job.spark, inbox, load.schema)
                for load, inbox in zip(loads, inboxes)
            )
        )
    return job.finish()

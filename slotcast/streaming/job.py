"""Base class and shared helpers for streaming jobs.

On restart from a checkpoint, Spark replays the last micro-batch with the same batch ID, and writes to the tables in
``slotcast.sources.batch_tables`` are idempotent per batch ID. Together these give exactly-once semantics.

Most results must stay correct for arbitrarily late data, so a watermark could never evict state. Such state is
kept in tables rather than in Spark's state store, and each micro-batch reads only the days it affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

_POLL_SECONDS = 5


def read_table_stream(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read a directory of Parquet files as a streaming DataFrame."""
    return spark.readStream.schema(schema).parquet(directory)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def poll(self) -> None:
        """Run auxiliary work for the streams. Called before they start and every few seconds during ``run``."""

    def start(self, *streams: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries or resume from checkpoints. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        trigger = trigger or {"processingTime": "0 seconds"}
        self.poll()
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.path}/checkpoints/{name}"
            )
            for name, writer in self.writers(*streams).items()
        ]

    def run(self, *streams: DataFrame, **trigger: Any) -> None:
        """Call ``start`` and await termination. If any query fails, stop all of them and raise its error."""
        active_queries = self.start(*streams, **trigger)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                self.poll()
        finally:
            for query in active_queries:
                query.stop()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self.run(*streams, availableNow=True)

    def finish(self) -> DataFrame:
        """Signal the end of input and return the final result. Call only after the stream has stopped."""
        return self.result()


def foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch for reuse and passes it to ``process_batch`` with its batch ID."""

    def process_with_cache(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(process_with_cache)

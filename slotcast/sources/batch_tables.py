"""Incremental Parquet tables with atomic, idempotent batch commits.

Each batch is written to its own directory and committed by publishing a small manifest that references it.
Readers never see a partial batch, a replayed batch is detected by its manifest, and write cost scales with
batch size rather than table size. Data is never overwritten or removed. A table supports one writer at a
time, and batch ids are consecutive, starting at 0.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, StructType

from slotcast.functions.timeslots import day_number
from slotcast.operators.dedup import keep_last
from slotcast.operators.lookup import Lookup
from slotcast.schemas import LONG, schema_of
from slotcast.sources.small_tables import create_small_table
from slotcast.sources.storage import Folder

DayRanges = list[tuple[int, int]]

MAX_DAY_RANGES = 16
COMPACTION_THRESHOLD = 16

_METADATA_FILE = "_table.json"
_METADATA_SCHEMA = schema_of(
    _batch=LONG, _deleted=BooleanType(), _first_day=LONG, _last_day=LONG
)


class _Segment(NamedTuple):
    """A data directory and its compaction level (the number of times its rows have been merged)."""

    folder: str
    merges: int


class _Manifest(NamedTuple):
    """The table's segments as of a batch, oldest first, and that batch's commit metadata (``note``)."""

    segments: list[_Segment]
    note: Any


def get_day_ranges(df: DataFrame, ts_col: str = "ts", margin: int = 0) -> DayRanges:
    """Return up to ``MAX_DAY_RANGES`` day-number ranges covering ``df``, padded by ``margin`` days on each side."""
    return _covering_ranges(
        (day for (day,) in df.select(day_number(ts_col)).distinct().dropna().collect()),
        margin,
    )


def day_stats_agg(condition: Column | None = None) -> Column:
    """Build an aggregate of the row count (``rows``) and distinct ``days``, optionally filtered by ``condition``."""
    predicate = lit(True) if condition is None else condition
    return struct(
        count_if(predicate).alias("rows"),
        collect_set(when(predicate, col("day"))).alias("days"),
    )


def _covering_ranges(day_numbers: Iterable[int], margin: int = 0) -> DayRanges:
    days = sorted(day_numbers)
    if not days:
        return []
    indices_by_gap = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    splits = sorted(
        i for i in indices_by_gap[: MAX_DAY_RANGES - 1] if days[i] - days[i - 1] > 1
    )
    return [
        (days[start] - margin, days[end - 1] + margin)
        for start, end in zip([0, *splits], [*splits, len(days)])
    ]


class AppendTable:
    """An append-only table with exactly-once batch writes.

    Once ``merge_every`` segments accumulate at the same compaction level, they are compacted into one, so
    the number of segments to read grows logarithmically with the number of batches.

    Args:
        times: the timestamp columns. Each row stores the day range they span, so ``read(days=...)`` can
            skip most of the table using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        times: Sequence[str] = (),
        merge_every: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key: list[str] = []
        self._times = times
        self._merge_every = merge_every
        self._receipts = Folder(spark, f"{path}/receipts")

    def batch_count(self) -> int:
        """Return the committed batch count (also the next batch id), using binary search to avoid listing manifests."""
        upper_bound = 1
        while self.has_batch(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.has_batch(batch_id)
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return f"{batch_id}.json" in self._receipts

    def note(self) -> Any:
        """Return the commit metadata from the latest manifest."""
        return self._receipt(None).note

    def read(
        self,
        before: int | None = None,
        days: DayRanges | None = None,
        among: Lookup | None = None,
    ) -> DataFrame:
        """Read the table. Both ``days`` and ``among`` filter at the scan to avoid shuffling unneeded rows.

        Args:
            before: read the snapshot preceding this batch instead of the latest one.
            days: keep only rows that overlap these day ranges.
            among: keep only rows that have a match in this lookup table.
        """
        segments = self._receipt(before).segments
        stored_df = self._stored(segments)
        if days is not None:
            overlap_predicates = [
                f"(_first_day <= {last} AND _last_day >= {first})"
                for first, last in days
            ]
            stored_df = stored_df.filter(" OR ".join(overlap_predicates) or "false")
        if among and segments:
            salt_cols = [
                name for name in self.key or self.schema.names if name not in among.key
            ]
            stored_df = among.join(
                stored_df, () if "_first_day" in among.key else salt_cols, "left_semi"
            )
        return (
            self._settled(stored_df).filter("NOT _deleted").select(*self.schema.names)
        )

    def read_days(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        day_stats: Row | None = None,
    ) -> DataFrame:
        """Read rows that match ``keys_df``, joining their start day to its ``day`` and other columns by name.

        Including the day in the join key distributes a hot rider or zone across tasks, so no salting is needed.
        Pass ``day_stats``, the result of ``day_stats_agg`` on ``keys_df``, to avoid an extra scan.
        """
        day_stats = day_stats or keys_df.agg(day_stats_agg()).first()[0]
        keys = keys_df.withColumnRenamed("day", "_first_day")
        return self.read(
            before,
            _covering_ranges(day_stats.days),
            Lookup.of_counted(keys, keys.columns, day_stats.rows),
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        batch_df = self._stored(self._receipt(batch_id + 1).segments[-1:])
        return batch_df.filter("NOT _deleted").select(*self.schema.names)

    def append(self, df: DataFrame, batch_id: int, note: Any = None) -> None:
        """Append ``df`` as the given batch. This is a no-op if the batch is already committed."""
        self._commit(df.withColumn("_deleted", lit(False)), batch_id, note)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by compaction or an interrupted run. Safe to delete while the writer is idle."""
        num_batches = self.batch_count()
        referenced = {
            segment.folder
            for before in (num_batches - 1, num_batches)
            for segment in self._receipt(before).segments
        }
        data_dir = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]

    def _settled(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _description(self) -> dict[str, Any]:
        return {"schema": self.schema.jsonValue(), "times": self._times}

    def _commit(self, changes_df: DataFrame, batch_id: int, note: Any = None) -> None:
        if self.has_batch(batch_id):
            return
        if batch_id == 0:
            Folder(self.spark, self.path).write_json(
                _METADATA_FILE, self._description()
            )
        segments = self._merged(self._receipt(batch_id).segments)
        day_cols = [day_number(name) for name in self._times] or [
            lit(None).cast("long")
        ]
        batch_df = changes_df.to(
            StructType([*self.schema, _METADATA_SCHEMA["_deleted"]])
        ).withColumns(
            {
                "_batch": lit(batch_id).cast("long"),
                "_first_day": day_cols[0],
                "_last_day": day_cols[-1],
            }
        )
        segments.append(self._write(batch_df, merges=0))
        self._receipts.publish_json(
            f"{batch_id}.json", _Manifest(segments, note)._asdict()
        )

    def _merged(self, segments: list[_Segment]) -> list[_Segment]:
        threshold = self._merge_every
        while (
            len(segments) >= threshold
            and segments[-threshold].merges == segments[-1].merges
        ):
            retained = segments[:-threshold]
            to_compact = segments[-threshold:]
            segments = [
                *retained,
                self._write(
                    self._settled(self._stored(to_compact)), to_compact[0].merges + 1
                ),
            ]
        return segments

    def _write(self, df: DataFrame, merges: int) -> _Segment:
        segment = _Segment(uuid.uuid4().hex, merges)
        output_df = df.sortWithinPartitions("_first_day") if self._times else df
        output_df.write.parquet(f"{self.path}/data/{segment.folder}")
        return segment

    def _stored(self, segments: list[_Segment]) -> DataFrame:
        file_schema = StructType([*self.schema, *_METADATA_SCHEMA])
        if not segments:
            return create_small_table(self.spark, [], file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *(f"{self.path}/data/{segment.folder}" for segment in segments)
        )

    def _receipt(self, before: int | None) -> _Manifest:
        batch_id = (self.batch_count() if before is None else before) - 1
        if batch_id < 0:
            return _Manifest([], None)
        if not self.has_batch(batch_id):
            raise ValueError(
                f"batch {before} comes too early: {self.path} has no batch {batch_id}"
            )
        manifest = self._receipts.read_json(f"{batch_id}.json")
        return _Manifest(
            [_Segment(*segment) for segment in manifest["segments"]], manifest["note"]
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Each batch stores only its inserts, updates and deletes.

    ``read`` applies its filters before selecting the latest version of each row, so ``among`` must join on key
    columns and an update must not shrink a row's day range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        times: Sequence[str] = (),
        merge_every: int = COMPACTION_THRESHOLD,
    ) -> None:
        super().__init__(spark, path, schema, times, merge_every)
        self.key = list(key)

    def upsert(self, df: DataFrame, batch_id: int, note: Any = None) -> None:
        """Insert or update rows by key. Keys must be unique within ``df``."""
        self.append(df, batch_id, note)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        value_cols = [name for name in self.schema.names if name not in self.key]
        old, new = col("old"), col("new")
        changes_df = (
            old_df.select(*self.key, struct(*value_cols).alias("old"))
            .join(
                new_df.select(*self.key, struct(*value_cols).alias("new")),
                self.key,
                "full",
            )
            .filter(~old.eqNullSafe(new))
            .select(
                *self.key,
                coalesce(new, old).alias("row"),
                new.isNull().alias("_deleted"),
            )
        )
        self._commit(changes_df.select(*self.key, "row.*", "_deleted"), batch_id)

    def _settled(self, stored_df: DataFrame) -> DataFrame:
        return keep_last(stored_df, self.key, "_batch")

    def _description(self) -> dict[str, Any]:
        return super()._description() | {"key": self.key}


def open_batch_table(spark: SparkSession, path: str) -> AppendTable | None:
    """Open the batch table at ``path``, or return None if the path is not a batch table."""
    if _METADATA_FILE not in (folder := Folder(spark, path)):
        return None
    metadata = folder.read_json(_METADATA_FILE)
    schema = StructType.fromJson(metadata.pop("schema"))
    return (KeyedTable if "key" in metadata else AppendTable)(
        spark, path, schema, **metadata
    )

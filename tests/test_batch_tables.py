"""Tests for tables written incrementally in batches."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from slotcast.schemas import DEMAND, ZONE_SLOT
from slotcast.settings import EPOCH
from slotcast.sources.batch_tables import (
    MAX_DAY_RANGES,
    AppendTable,
    KeyedTable,
    get_day_ranges,
)
from slotcast.sources.small_tables import create_small_table
from tests.rows import values


def on_day(day, count=0, zone=0):
    return zone, EPOCH + timedelta(days=day), count


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), DEMAND)
    assert (values(table.read()), table.batch_count(), table.note()) == ([], 0, None)
    for batch_id in (0, 1, 1, 0):
        table.append(
            create_small_table(spark, [on_day(batch_id)], DEMAND),
            batch_id,
            note=batch_id,
        )
    assert (values(table.read()), table.batch_count(), table.note()) == (
        [on_day(0), on_day(1)],
        2,
        1,
    )
    assert (values(table.read(before=1)), values(table.read_batch(1))) == (
        [on_day(0)],
        [on_day(1)],
    )


def test_append_rejects_out_of_order_batch(spark, tmp_path):
    with pytest.raises(ValueError, match="too early"):
        AppendTable(spark, str(tmp_path), DEMAND).append(
            create_small_table(spark, [], DEMAND), 1
        )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DEMAND, ZONE_SLOT)
    df = create_small_table(spark, [on_day(0, 5)], DEMAND)
    table.upsert(df, 0)
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.upsert(
            df.repartition(1).withColumn(
                "request_count", raise_error("disk full").cast("long")
            ),
            1,
        )
    assert values(table.read()) == [on_day(0, 5)]
    table.upsert(df.withColumn("request_count", lit(6)), 1)
    assert values(table.read()) == [on_day(0, 6)]


def test_compaction_preserves_inserts_updates_and_deletes(spark, tmp_path):
    rng = random.Random(2)
    table = KeyedTable(
        spark, str(tmp_path), DEMAND, ZONE_SLOT, times=["ts"], merge_every=2
    )
    stored_rows = []
    for batch_id in range(9):
        expected_rows = [
            on_day(day, rng.choice([None, 1, 2]))
            for day in sorted(rng.sample(range(8), 5))
        ]
        table.replace(
            table.read(), create_small_table(spark, expected_rows, DEMAND), batch_id
        )
        assert values(table.read()) == expected_rows
        assert values(table.read_batch(batch_id)) == [
            row for row in expected_rows if row not in stored_rows
        ]
        stored_rows = expected_rows

    assert values(table.read(days=[(2, 4)])) == [
        row for row in stored_rows if 2 <= (row[1] - EPOCH).days <= 4
    ]
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_folders) == 2
    assert table.unused_folders()
    assert not active_folders & {Path(folder).name for folder in table.unused_folders()}


def test_day_ranges_cover_sparse_days_within_range_limit(spark):
    days = [-5, *range(0, 300, 3), 18_000, 18_001]
    ranges = get_day_ranges(create_small_table(spark, map(on_day, days), DEMAND))
    assert len(ranges) == MAX_DAY_RANGES
    assert (ranges[0], ranges[-1]) == ((-5, -5), (18_000, 18_001))
    assert all(any(first <= day <= last for first, last in ranges) for day in days)

"""Anchored time frames and bursts, checked against a sequential reference implementation."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from slotcast.operators.bursts import merge_bursts, to_single_attempt_bursts
from slotcast.operators.time_frames import deduplicate_by_time_frame
from slotcast.schemas import LONG, TIME, schema_of
from slotcast.sources.small_tables import create_small_table
from tests.rows import at, numbered, values

SCHEMA = schema_of(row_seq=LONG, number=LONG, ts=TIME)


@pytest.fixture(scope="module")
def attempts():
    """Shuffled booking attempts: rider 0 books for four days across the Unix epoch, the others around midnight."""
    rng, start = random.Random(1), at("1969-12-30")
    offsets = [(0, rng.randrange(4 * 86_400)) for _ in range(5_000)]
    for rider in range(1, 80):
        offsets += [
            (rider, 86_400 * rng.randrange(5) + 60 * rng.randint(-70, 70))
            for _ in range(rider)
        ]
    rng.shuffle(offsets)
    return numbered(
        (rider, start + timedelta(seconds=offset)) for rider, offset in offsets
    )


def reference_sessionize(attempts, seconds, measured_from):
    sorted_attempts = sorted(attempts, key=lambda row: (row[1], row[2], row[0]))
    for _, rows in groupby(sorted_attempts, key=lambda row: row[1]):
        session = []
        for row in rows:
            if (
                session
                and (row[2] - session[measured_from][2]).total_seconds() >= seconds
            ):
                yield session
                session = []
            session.append(row)
        yield session


@pytest.mark.parametrize("seconds", [480, 3_600, 86_400])
@pytest.mark.parametrize(("keep", "place"), [("first", 0), ("last", -1)])
def test_day_partitioned_deduplication_matches_sequential_reference(
    spark, attempts, seconds, keep, place
):
    deduplicated_df = deduplicate_by_time_frame(
        create_small_table(spark, attempts, SCHEMA), ["number"], seconds, keep
    )
    assert values(deduplicated_df) == sorted(
        frame[place]
        for frame in reference_sessionize(attempts, seconds, measured_from=0)
    )


def test_continuous_bookings_are_deduplicated_to_one_per_hour(spark):
    ts_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2021-03-01') AS ts"
    bookings_df = spark.range(100, 3 * 86_400).selectExpr(
        "id AS row_seq", "7 AS number", ts_expr
    )
    deduplicated_df = deduplicate_by_time_frame(bookings_df, ["number"], 3_600, "first")
    assert values(deduplicated_df, "row_seq") == [
        (100 + 3_600 * hour,) for hour in range(72)
    ]


def test_rejects_frames_longer_than_one_day(spark):
    with pytest.raises(ValueError, match="one day"):
        deduplicate_by_time_frame(
            create_small_table(spark, [], SCHEMA), ["number"], 86_401, "first"
        )


def test_merged_partial_bursts_match_sequential_reference(spark, attempts):
    partial_bursts = [
        merge_bursts(
            to_single_attempt_bursts(
                create_small_table(spark, attempts[offset::2], SCHEMA)
            ),
            480,
        )
        for offset in (0, 1)
    ]
    expected = [
        (burst[0][1], burst[0][2], burst[-1][2], len(burst))
        for burst in reference_sessionize(attempts, 480, measured_from=-1)
    ]
    assert (
        values(merge_bursts(partial_bursts[0].union(partial_bursts[1]), 480))
        == expected
    )

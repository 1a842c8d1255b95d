"""Deduplicate bookings within time frames anchored at each frame's first booking.

A group's first row starts a frame, which contains all rows less than a given duration after it. The first row
outside that frame starts the next one, so each frame depends on all earlier frames. To still partition skewed
keys by day, deduplication runs in three steps:

1. For each day, compute the end time of its last frame for every row that could start its first frame.
2. Fold over each group's small daily summaries to find how far the previous frame extends into each day.
3. Compute each day's frame boundaries independently, starting from that point.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, floor, sort_array, struct

from slotcast.functions.timeslots import epoch_seconds
from slotcast.operators.fence import fence
from slotcast.operators.lookup import Lookup
from slotcast.schemas import PICKUP
from slotcast.settings import DAY_SECONDS
from slotcast.sources.storage import materialize

_MIN_TIMESTAMP_SQL = "-9223372036854775807L"


def drop_repeat_bookings(
    bookings: DataFrame, pickup_seconds: int = 3_600, rider_seconds: int = 480
) -> DataFrame:
    """Keep the first booking per rider and pickup within an hour, then the last per rider within eight minutes."""
    first_bookings = deduplicate_by_time_frame(
        bookings, ["number", *PICKUP], pickup_seconds, "first"
    )
    return deduplicate_by_time_frame(first_bookings, ["number"], rider_seconds, "last")


def deduplicate_by_time_frame(
    df: DataFrame,
    key_cols: Sequence[str],
    frame_seconds: int,
    keep: Literal["first", "last"],
) -> DataFrame:
    """Return the first or last row per key and time frame, ordered by ``ts`` and then ``row_seq``."""
    if not 0 < frame_seconds <= DAY_SECONDS:
        raise ValueError(
            f"a frame lasts from one second to one day, got {frame_seconds} seconds"
        )
    value_cols = [name for name in df.columns if name not in (*key_cols, "row_seq")]
    daily_groups = materialize(
        df.withColumn("second", epoch_seconds("ts"))
        .groupBy(
            *key_cols,
            (floor(col("second") / DAY_SECONDS) * DAY_SECONDS).alias("midnight"),
        )
        .agg(
            sort_array(collect_list(struct("second", "row_seq", *value_cols))).alias(
                "members"
            )
        ),
        "frame-days",
    )
    frames_sql = f"""aggregate(
        members.second,
        struct(nvl(covered_until, {_MIN_TIMESTAMP_SQL}) AS until, 0 AS place, CAST(array() AS array<int>) AS openers),
        (so_far, second) -> if(
            second < so_far.until,
            struct(so_far.until AS until, so_far.place + 1 AS place, so_far.openers AS openers),
            struct(second + {frame_seconds} AS until, so_far.place + 1 AS place,
                   array_append(so_far.openers, so_far.place) AS openers)))"""
    last_indices_sql = """concat(transform(array_remove(frames.openers, 0), opener -> opener - 1),
                        if(next_second < frames.until, array(), array(frames.place - 1)))"""
    keep_indices_sql = "frames.openers" if keep == "first" else last_indices_sql
    cross_day_frames = materialize(
        _find_cross_day_frames(daily_groups, key_cols, frame_seconds), "frame-links"
    )
    return (
        Lookup(cross_day_frames, [*key_cols, "midnight"])
        .join(daily_groups, how="left")
        .withColumn("frames", expr(frames_sql))
        .selectExpr(
            *key_cols, f"inline(transform({keep_indices_sql}, place -> members[place]))"
        )
        .select(*df.columns)
    )


def _find_cross_day_frames(
    daily_groups: DataFrame, key_cols: Sequence[str], frame_seconds: int
) -> DataFrame:
    """Return the carried-over frame's end and the next day's first timestamp for days that share a frame.

    Sorting frame ends together with the timestamps gives the next frame start for each timestamp. Following
    these pointers takes one step per frame, so the total number of steps across all candidate starts is bounded
    by the number of seconds in a day.
    """
    events_sql = f"sort_array(concat(transform(times, at -> 2 * at + 1), transform(times, at -> 2 * (at + {frame_seconds}))))"
    end_indices_sql = f"filter(transform({events_sql}, (mark, place) -> if(mark % 2 = 0, place, -1)), place -> place >= 0)"
    next_start_indices_sql = f"transform({end_indices_sql}, (place, own) -> if(place - own < size(times), place - own, own))"
    steps_sql = (
        f"sequence(1, least(size(next_openers), {DAY_SECONDS // frame_seconds}))"
    )
    last_frame_ends_sql = f"""transform(
        slice(times, 1, size(filter(times, second -> second < midnight + {frame_seconds})) + 1),
        (opening, place) -> struct(
            opening, times[aggregate({steps_sql}, place, (opener, hop) -> next_openers[opener])] + {frame_seconds} AS until))"""
    running_ends_sql = f"""aggregate(
        summaries, array({_MIN_TIMESTAMP_SQL}),
        (reach, summary) -> array_append(reach, nvl(
            get(filter(summary.endings, ending -> ending.opening >= element_at(reach, -1)), 0).until,
            element_at(reach, -1))))"""
    day_boundaries_sql = """transform(summaries, (summary, place) -> struct(
        summary.midnight AS midnight,
        summary.endings[0].opening AS first_second,
        reaches[place] AS covered_until,
        reaches[place + 1] AS covers_until,
        get(summaries, place + 1).endings[0].opening AS next_second))"""
    return (
        daily_groups.selectExpr(
            *key_cols, "midnight", "array_distinct(members.second) AS times"
        )
        .filter(
            f"times[0] < midnight + {frame_seconds} OR element_at(times, -1) > midnight + {DAY_SECONDS - frame_seconds}"
        )
        .withColumn("next_openers", expr(next_start_indices_sql))
        .transform(fence, "next_openers")
        .groupBy(*key_cols)
        .agg(
            expr(
                f"sort_array(collect_list(struct(midnight, {last_frame_ends_sql} AS endings))) AS summaries"
            )
        )
        .withColumn("reaches", expr(running_ends_sql))
        .selectExpr(*key_cols, f"inline({day_boundaries_sql})")
        .filter("first_second < covered_until OR next_second < covers_until")
        .drop("first_second", "covers_until")
    )

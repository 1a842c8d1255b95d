"""Tests for cleaning rule boundary conditions and the jobs that apply the rules."""

import json
from dataclasses import replace

import pytest

from slotcast.operators.cleaning import clean_log, label_raw_rows
from slotcast.plans import cleaning
from slotcast.plans.results import REPORT_FILE
from slotcast.schemas import CLEAN_BOOKINGS, RAW_BOOKINGS, TYPED_BOOKINGS
from slotcast.settings import COUNTRY, DEFAULT_RULES
from slotcast.sources.small_tables import create_small_table
from slotcast.sources.tables import SchemaMismatch, read_table
from tests.comparison import assert_same_table
from tests.rows import (
    HOME,
    MARKET,
    OFFICE,
    STATION,
    booking,
    read_gzip_lines,
    interrupt_after_stage,
    write_parquet,
    values,
)

EXPECTED_REJECTION_REASONS = {
    booking(1, "08:00:00", "1"): "duplicate",
    booking(2, "08:00:00", "1", OFFICE): None,
    booking(3, "08:00:00", "abc"): "bad_number",
    # The rebooking rule applies to gaps strictly shorter than two hours.
    booking(4, "08:00:00", "2"): None,
    booking(5, "09:59:59", "2"): "rebooking",
    booking(6, "11:59:59", "2"): None,
    # A dropped retry still suppresses the next attempt.
    booking(7, "08:00:00", "3"): None,
    booking(8, "08:07:59", "3", OFFICE): "retry",
    booking(9, "08:15:58", "3", STATION): "retry",
    booking(10, "08:23:58", "3", MARKET): None,
    # A pickup location counts as repeated even if its next occurrence is months later.
    booking(11, "08:00:00", "4"): None,
    booking(12, "08:30:00", "4", OFFICE): "rebooking",
    booking(13, "2021-09-01 20:00:00", "4", OFFICE): None,
    # Differently formatted IDs are not deduplicated, but parse to the same rider.
    booking(14, "08:00:00", "5"): None,
    booking(15, "08:00:00", "05", OFFICE): "retry",
    # If the last duplicate is invalid, every row for that key is rejected.
    booking(16, "08:00:00", "6"): "duplicate",
    booking(17, "08:00:00", "6", (None, 77.5)): "bad_point",
    booking(18, "25:00:00", "7"): "bad_time",
    booking(19, "08:00:00", "8", HOME, (12.97048, 77.59)): "short_trip",
    booking(20, "08:00:00", "9", HOME, (12.97052, 77.59)): None,
    booking(21, "08:00:00", "10", HOME, (13.0827, 80.2707)): None,
    booking(22, "08:00:00", "11", HOME, (17.91, 77.52)): None,
    booking(23, "08:00:00", "12", HOME, (28.6139, 77.209)): "suspect_long",
    booking(24, "08:00:00", "13", HOME, (1.3521, 103.8198)): "outside_country",
    booking(25, "08:00:00", "14", HOME, (COUNTRY.min_lat, 77.0)): "outside_country",
    booking(26, "08:00:00", "15", HOME, (-12.97, -102.41)): "outside_country",
}


@pytest.fixture
def raw(spark):
    return create_small_table(spark, EXPECTED_REJECTION_REASONS, RAW_BOOKINGS)


@pytest.fixture
def log_path(tmp_path):
    return write_parquet(
        EXPECTED_REJECTION_REASONS, RAW_BOOKINGS, tmp_path / "log.parquet"
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_rows_are_labelled_with_first_rejection_reason(raw, partitions):
    labelled_df = label_raw_rows(raw.repartition(partitions))
    assert values(labelled_df, "row_seq", "reason") == [
        (row[0], reason) for row, reason in EXPECTED_REJECTION_REASONS.items()
    ]


def test_thresholds_are_configurable(raw):
    lenient_rules = replace(DEFAULT_RULES, retry_seconds=240)
    assert clean_log(raw, lenient_rules).filter("number = 3").count() == 4


def test_clean_job_overwrites_gzip_csv_and_reports_row_counts(
    spark, raw, log_path, tmp_path
):
    output_dir = tmp_path / "clean"
    cleaning.clean_bookings(
        spark, log_path, str(output_dir), replace(DEFAULT_RULES, retry_seconds=1)
    )
    report = cleaning.clean_bookings(spark, log_path, str(output_dir)).report

    reasons = list(EXPECTED_REJECTION_REASONS.values())
    assert report["removed"] == {
        reason: reasons.count(reason) for reason in reasons if reason
    }
    assert (
        report["raw_rows"],
        report["after_basic_cleanup"],
        report["after_rules"],
    ) == (26, 21, reasons.count(None))
    assert json.loads((output_dir / REPORT_FILE).read_text()) == report
    assert {read_gzip_lines(part)[0] for part in output_dir.glob("*.csv.gz")} == {
        ",".join(CLEAN_BOOKINGS.names)
    }
    assert_same_table(
        read_table(spark, str(output_dir), CLEAN_BOOKINGS), clean_log(raw)
    )


def test_basic_cleanup_reports_row_counts(spark, log_path, tmp_path):
    assert cleaning.basic_cleanup(spark, log_path, str(tmp_path / "typed")).report == {
        "raw_rows": 26,
        "removed": {"duplicate": 2, "bad_number": 1, "bad_time": 1, "bad_point": 1},
        "after_basic_cleanup": 21,
    }


def test_rejects_log_with_mismatched_schema(spark, tmp_path):
    typed_log_path = write_parquet([], TYPED_BOOKINGS, tmp_path / "typed.parquet")
    with pytest.raises(
        SchemaMismatch, match="ts should be string but is timestamp_ntz"
    ):
        cleaning.clean_bookings(spark, typed_log_path, str(tmp_path / "clean"))


def test_quarantine_stores_full_rows_partitioned_by_reason(spark, log_path, tmp_path):
    result = cleaning.quarantine_rejected(spark, log_path, str(tmp_path / "rejected"))
    assert values(result.table) == [
        (*row, reason) for row, reason in EXPECTED_REJECTION_REASONS.items() if reason
    ]
    assert (tmp_path / "rejected" / "reason=retry").is_dir()
    assert result.report == {"raw_rows": 26, "kept": 11, "rejected": 15}


def test_export_is_globally_sorted_across_part_files(
    spark, small_dir, tmp_path, fixed_partitions
):
    cleaning.export_sorted(spark, f"{small_dir}/raw_bookings.parquet", str(tmp_path))
    part_files = sorted(tmp_path.glob("*.csv.gz"))
    rows = [
        line.split(",") for part in part_files for line in read_gzip_lines(part)[1:]
    ]
    sort_keys = [(int(number), ts, int(row_seq)) for _, row_seq, ts, number, *_ in rows]
    assert len(part_files) > 1
    assert sort_keys == sorted(sort_keys)
    assert [int(row[0]) for row in rows] == list(range(1, len(rows) + 1))


def test_staged_cleaning_reuses_only_up_to_date_stages(spark, raw, log_path, tmp_path):
    work_dir = tmp_path / "stages"

    def run_and_get_reuse_flags(**options):
        return list(
            cleaning.clean_in_stages(spark, log_path, str(work_dir), **options)
            .report["reused"]
            .values()
        )

    with pytest.raises(InterruptedError):
        run_and_get_reuse_flags(check=interrupt_after_stage("trips"))
    assert (work_dir / "trips" / "_SUCCESS").exists()
    assert run_and_get_reuse_flags() == [True, True, False, False]
    assert_same_table(spark.read.parquet(str(work_dir / "clean")), clean_log(raw))
    assert run_and_get_reuse_flags() == [True] * 4
    assert run_and_get_reuse_flags(rules=replace(DEFAULT_RULES, retry_seconds=60)) == [
        True,
        False,
        False,
        False,
    ]

    write_parquet(
        list(EXPECTED_REJECTION_REASONS)[:5], RAW_BOOKINGS, tmp_path / "log.parquet"
    )
    assert run_and_get_reuse_flags() == [False] * 4

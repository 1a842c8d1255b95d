"""Jobs that ingest and clean the booking log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from slotcast.operators import cleaning
from slotcast.operators.ordering import with_sort_position
from slotcast.operators.rider_history import with_rider_history
from slotcast.plans.results import JobResult, finalize_job
from slotcast.plans.stages import StageCheck, StageRunner
from slotcast.schemas import RAW_BOOKINGS
from slotcast.settings import DEFAULT_RULES, CleaningRules
from slotcast.sources.booking_files import (
    FILE_RECORDS,
    MALFORMED_LINES,
    to_raw_bookings,
    read_booking_files,
)
from slotcast.sources.storage import materialize
from slotcast.sources.tables import (
    Writer,
    conform_to_schema,
    read_table,
    write_csv,
    write_table,
)

RIDER_ORDER = ("number", "ts", "row_seq")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw log from a table with a ``row_seq`` column, or from a table of ingested file records."""
    combined_schema = StructType([RAW_BOOKINGS["row_seq"], *FILE_RECORDS])
    log_df = read_table(
        spark, path, combined_schema, optional=["row_seq", "file_name", "record_no"]
    )
    is_ingested = "row_seq" not in log_df.columns and "file_name" in log_df.columns
    return (
        to_raw_bookings(conform_to_schema(log_df, FILE_RECORDS))
        if is_ingested
        else conform_to_schema(log_df, RAW_BOOKINGS)
    )


def ingest_files(
    spark: SparkSession, files_path: str, table_path: str, quarantine_path: str
) -> JobResult:
    """Ingest a directory of log files, writing well-formed records to a table and quarantining malformed lines.

    The result contains both sets of rows, distinguished by ``is_malformed``.
    """
    records, malformed_df = _quarantine_malformed(spark, files_path, quarantine_path)
    output_df = write_table(records, table_path)
    combined_df = output_df.withColumn("is_malformed", lit(False)).unionByName(
        malformed_df.withColumn("is_malformed", lit(True)), allowMissingColumns=True
    )
    return finalize_job(
        combined_df,
        table_path,
        {"records": output_df.count(), "malformed_lines": malformed_df.count()},
    )


def basic_cleanup(spark: SparkSession, log_path: str, output_path: str) -> JobResult:
    """Write the log as typed bookings with calendar fields, dropping duplicate and invalid rows."""

    def write_valid_bookings(df: DataFrame) -> DataFrame:
        return write_table(
            cleaning.with_booking_calendar(cleaning.filter_valid_bookings(df)),
            output_path,
        )

    deduplicated_df = cleaning.deduplicate_bookings(
        cleaning.parse_log(read_log(spark, log_path))
    )
    output_df, report = _write_with_removal_counts(
        deduplicated_df, write_valid_bookings, business_rules=()
    )
    return finalize_job(output_df, output_path, report)


def clean_bookings(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    write: Writer = write_csv,
) -> JobResult:
    """Clean the raw log table and write the valid ride requests."""
    output_df, report = _clean_and_write(
        read_log(spark, log_path), output_path, rules, write
    )
    return finalize_job(output_df, output_path, report)


def clean_files(
    spark: SparkSession,
    files_path: str,
    output_path: str,
    quarantine_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    write: Writer = write_csv,
) -> JobResult:
    """Build the clean table from a directory of log files, keeping the last duplicate by file name and line."""
    records, malformed_df = _quarantine_malformed(spark, files_path, quarantine_path)
    output_df, report = _clean_and_write(
        to_raw_bookings(records), output_path, rules, write
    )
    return finalize_job(
        output_df, output_path, {"malformed_lines": malformed_df.count(), **report}
    )


def quarantine_rejected(
    spark: SparkSession,
    log_path: str,
    quarantine_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> JobResult:
    """Write all rejected log rows in full, partitioned by ``reason``, and reconcile row counts with the input."""
    raw_df = read_log(spark, log_path)
    observation = Observation()
    labelled_df = cleaning.label_raw_rows(raw_df, rules).observe(
        observation, expr("count_if(reason IS NULL) AS kept")
    )
    rejected_df = write_table(
        labelled_df.filter("reason IS NOT NULL"),
        quarantine_path,
        partition_by=["reason"],
    )
    report = {
        "raw_rows": raw_df.count(),
        "kept": observation.get["kept"],
        "rejected": rejected_df.count(),
    }
    if report["kept"] + report["rejected"] != report["raw_rows"]:
        raise RuntimeError(
            f"kept and rejected rows do not add up to the log; is row_seq unique? {report}"
        )
    return finalize_job(rejected_df, quarantine_path, report)


def export_sorted(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Write typed bookings as gzip CSV files, globally sorted by rider and time when read in file name order."""
    bookings = cleaning.to_typed_bookings(read_log(spark, log_path))
    return write_csv(with_sort_position(bookings, RIDER_ORDER), output_path)


def clean_in_stages(
    spark: SparkSession,
    log_path: str,
    work_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    check: StageCheck | None = None,
) -> JobResult:
    """Clean the log in four checkpointed stages, reusing any completed by an earlier run.

    The last stage writes the clean table to ``<work_path>/clean``. The result has one summary row per stage.
    """
    runner = StageRunner(spark, work_path, log_path, check)
    rule_conditions = cleaning.build_rule_conditions(rules)

    def filter_by_rules(df: DataFrame, *rule_names: str) -> DataFrame:
        return df.filter(cleaning.passes_rules(rule_conditions, rule_names))

    bookings = runner.store(
        "basic", cleaning.to_typed_bookings(read_log(spark, log_path))
    )
    without_rebookings = runner.store(
        "rebookings", filter_by_rules(with_rider_history(bookings), "rebooking"), rules
    )
    trips = cleaning.with_trip_length(filter_by_rules(without_rebookings, "retry"))
    without_short_trips = runner.store("trips", filter_by_rules(trips, "short_trip"))
    clean_df = runner.store(
        "clean",
        cleaning.to_clean_table(
            filter_by_rules(without_short_trips, "outside_country", "suspect_long")
        ),
    )

    summaries = [
        stage_df.selectExpr(
            f"{stage_no} AS stage_no",
            f"'{name}' AS stage_name",
            "count(*) AS row_count",
            "count(DISTINCT number) AS riders",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            f"{runner.reused[name]} AS reused",
        )
        for stage_no, (name, stage_df) in enumerate(
            zip(
                runner.reused,
                (bookings, without_rebookings, without_short_trips, clean_df),
            ),
            start=1,
        )
    ]
    return finalize_job(
        reduce(DataFrame.unionByName, summaries), work_path, {"reused": runner.reused}
    )


def _quarantine_malformed(
    spark: SparkSession, files_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine malformed lines and return ``(well-formed, malformed)``, scanning the compressed files once."""
    lines = materialize(read_booking_files(spark, files_path), "log-lines")
    malformed_df = write_table(
        lines.filter("is_malformed").select(*MALFORMED_LINES.names), quarantine_path
    )
    return lines.filter("NOT is_malformed").select(*FILE_RECORDS.names), malformed_df


def _clean_and_write(
    raw_df: DataFrame, output_path: str, rules: CleaningRules, write: Writer
) -> tuple[DataFrame, dict]:
    return _write_with_removal_counts(
        cleaning.validate_log(raw_df, rules),
        lambda labelled_df: write(cleaning.select_accepted(labelled_df), output_path),
        business_rules=(*cleaning.REPEAT_RULES, *cleaning.TRIP_RULES),
    )


def _write_with_removal_counts(
    labelled_df: DataFrame,
    write_output: Callable[[DataFrame], DataFrame],
    business_rules: Sequence[str],
) -> tuple[DataFrame, dict]:
    """Write the labelled rows, collecting per-step removal counts with an observation to avoid a second pass."""
    observation = Observation()
    output_df = write_output(
        labelled_df.observe(observation, *cleaning.removal_count_aggregates())
    )
    counts = observation.get
    basic_reasons = (cleaning.DUPLICATE, *cleaning.INVALID_REASONS)
    report = {
        "raw_rows": counts["raw_rows"],
        "removed": {
            reason: counts[reason] for reason in (*basic_reasons, *business_rules)
        },
        "after_basic_cleanup": counts["raw_rows"]
        - sum(counts[reason] for reason in basic_reasons),
    }
    if business_rules:
        report["after_rules"] = report["after_basic_cleanup"] - sum(
            counts[reason] for reason in business_rules
        )
    return output_df, report

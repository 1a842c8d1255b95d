"""Strict CSV reader for booking logs that preserves file order and flags malformed lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, nullif, split, when
from pyspark.sql.types import StructField

from slotcast.functions.parsing import DECIMAL_NUMERAL, nan_to_null
from slotcast.operators.lookup import Lookup
from slotcast.operators.ordering import with_sort_position
from slotcast.schemas import BOOKING_RECORD, DOUBLE, LONG, TEXT, schema_of
from slotcast.sources.text_files import CsvFile, list_csv_files, read_lines

HEADER = ",".join(BOOKING_RECORD.names)

FILE_RECORDS = schema_of(
    file_name=TEXT,
    record_no=LONG,
    **{field.name: field.dataType for field in BOOKING_RECORD},
)
MALFORMED_LINES = schema_of(file_name=TEXT, record_no=LONG, line_text=TEXT)

# Number of low bits of ``row_seq`` that hold the record's position in its file. The high bits hold the file's rank.
_POSITION_BITS = 36

_NUMBER = rf"(?:NaN| *+{DECIMAL_NUMERAL} *+)?"
_FIELD_PATTERNS = {TEXT: r'(?:"[^"]*+"|[^",]*+)', DOUBLE: rf'(?:"{_NUMBER}"|{_NUMBER})'}
_VALID_RECORD_PATTERN = (
    r"\A"
    + ",".join(_FIELD_PATTERNS[field.dataType] for field in BOOKING_RECORD)
    + r"\z"
)
_UNQUOTED_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'


def read_booking_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all booking log files in a directory; see ``parse_booking_records``."""
    return parse_booking_records(spark, list_csv_files(spark, path))


def parse_booking_records(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Parse the log files into one row per line, skipping empty lines and headers.

    A line is flagged ``is_malformed`` unless it has exactly the declared fields, quotes only around whole
    fields, and coordinates that are empty, NaN or numeric. Malformed lines keep their ``line_text`` and have
    null fields; valid lines have a null ``line_text``. Spark's CSV parser is not used because it repairs stray
    quotes and accepts ``Infinity`` or ``1d`` as numbers.
    """
    line = col("line_text")
    is_malformed = col("is_malformed")
    fields = when(line.contains('"'), split(line, _UNQUOTED_COMMA)).otherwise(
        split(line, ",")
    )
    return (
        read_lines(spark, files, skip=[HEADER])
        .withColumn("is_malformed", ~line.rlike(_VALID_RECORD_PATTERN))
        .withColumn("fields", when(~is_malformed, fields))
        .select(
            "file_name",
            "record_no",
            "is_malformed",
            *(
                _parse_field(col("fields")[i], field)
                for i, field in enumerate(BOOKING_RECORD)
            ),
            when(is_malformed, line).alias("line_text"),
        )
    )


def to_raw_bookings(records: DataFrame) -> DataFrame:
    """Convert well-formed records to raw bookings, with ``row_seq`` ordered by file name and then position."""
    ranked_files = with_sort_position(
        records.select("file_name").distinct(), ["file_name"]
    )
    row_seq = col("sort_position") * (1 << _POSITION_BITS) + col("record_no")
    return (
        Lookup(ranked_files, ["file_name"])
        .join(records, spread_by=["record_no"])
        .select(row_seq.alias("row_seq"), *BOOKING_RECORD.names)
    )


def _parse_field(raw_value: Column, field: StructField) -> Column:
    unquoted = nullif(btrim(raw_value, lit('"')), lit(""))
    return (
        unquoted
        if field.dataType == TEXT
        else nan_to_null(unquoted.cast(field.dataType))
    ).alias(field.name)

"""Readers and writers for Parquet tables and gzip CSV tables with headers. Reads always enforce a schema."""

from __future__ import annotations

import csv
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, FloatType, IntegralType, StructField, StructType

from slotcast.schemas import DOUBLE, TEXT
from slotcast.sources.batch_tables import open_batch_table
from slotcast.sources.storage import CSV_SUFFIXES, Folder
from slotcast.sources.text_files import read_first_line, list_csv_files, build_reader

# ``write_table`` or ``write_csv``.
Writer = Callable[[DataFrame, str], DataFrame]

_CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_CSV_DIALECT = {"timestampNTZFormat": _CSV_TIMESTAMP_FORMAT, "escape": '"'}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or a column's type is incompatible with the declared schema."""


def conform_to_schema(
    rows: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Validate, select and cast the columns declared in ``schema``. Columns in ``optional`` may be absent."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    expected_fields = [
        field
        for field in schema
        if field.name in actual_types or field.name not in optional
    ]
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        + (
            actual_types[field.name].simpleString()
            if field.name in actual_types
            else "missing"
        )
        for field in expected_fields
        if not _is_compatible_type(actual_types.get(field.name), field.dataType)
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return rows.to(StructType(expected_fields))


def read_table(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read a Parquet, batch or CSV table and validate it against ``schema``. Any CSV file may be gzip-compressed."""
    if batch_table := open_batch_table(spark, path):
        df = batch_table.read()
    elif is_csv_path(spark, path):
        df = _read_csv(spark, path, schema)
    else:
        df = spark.read.parquet(path)
    return conform_to_schema(df, schema, optional)


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory of CSV files."""
    return (Folder(spark, path).any_file() or "").endswith(CSV_SUFFIXES)


def write_table(
    rows: DataFrame, path: str, partition_by: Collection[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a gzip CSV table, with headers and second-precision timestamps, and read it back."""
    options = {
        **_CSV_DIALECT,
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    rows.write.options(**options).csv(path, "overwrite", compression="gzip")
    return rows.sparkSession.read.options(**options).csv(
        path, rows.schema, mode="FAILFAST"
    )


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    return actual == expected or (expected == DOUBLE and isinstance(actual, FloatType))


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, matching columns by header name and failing on values that do not parse as their type."""
    files = list_csv_files(spark, path)
    header = next(filter(None, (read_first_line(spark, file) for file in files)), "")
    int_fields = {
        field.name: field
        for field in schema
        if isinstance(field.dataType, IntegralType)
    }
    non_int_types = {
        field.name: field.dataType for field in schema if field.name not in int_fields
    }
    file_schema = StructType(
        [
            StructField(name, non_int_types.get(name, TEXT))
            for name in next(csv.reader([header]))
        ]
    )

    options = {
        **_CSV_DIALECT,
        "timestampNTZFormat": f"{_CSV_TIMESTAMP_FORMAT}[.SSSSSS]",
        "mode": "FAILFAST",
    }
    reader, paths = build_reader(spark, files)
    df = reader.options(**options).csv(
        paths, file_schema, header=True, enforceSchema=False
    )
    return df.withColumns(
        {
            name: _parse_integer(field)
            for name, field in int_fields.items()
            if name in file_schema.names
        }
    )


def _parse_integer(field: StructField) -> Column:
    """Parse an integer column, accepting values like ``7.0`` that other tools write but Spark's CSV reader rejects."""
    text = col(field.name)
    return coalesce(
        when(text.contains("."), regexp_replace(text, r"\.0*$", ""))
        .otherwise(text)
        .try_cast(field.dataType),
        when(
            text.isNotNull(),
            raise_error(concat(lit(f"{field.name} is not a whole number: "), text)),
        ),
    )

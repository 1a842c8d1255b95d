"""Basic column profiling for any DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from slotcast.functions.parsing import nan_to_null


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type`` and its ``filled`` and ``missing`` (null or NaN) counts, in one pass."""
    report_rows = []
    for name, data_type in df.dtypes:
        filled_count = count(
            nan_to_null(name) if data_type in ("float", "double") else name
        )
        report_rows.append(
            struct(
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                filled_count.alias("filled"),
                (count("*") - filled_count).alias("missing"),
            )
        )
    return df.agg(array(*report_rows).alias("lines")).select(inline("lines"))

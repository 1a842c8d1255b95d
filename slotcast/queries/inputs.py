"""Data profiling for the standard input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotcast.operators.profile import profile_columns
from slotcast.queries.standard import TABLE_SCHEMAS, Tables


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input column's data type and counts of populated and missing values, to check incoming data."""
    tables = Tables(spark, data_dir)
    profiles = [
        profile_columns(tables.read(name)).select(lit(name).alias("table_name"), "*")
        for name in TABLE_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, profiles)

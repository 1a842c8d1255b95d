"""Aggregate error metrics. Rows without a prediction are ignored; a metric is null if there are no predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, var_pop, when


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error))


def r2(error: Column, actual: Column) -> Column:
    """Compute the coefficient of determination. May be negative; null if the actual values have zero variance."""
    return 1 - try_divide(avg(error * error), var_pop(when(error.isNotNull(), actual)))


def error_summary(error: Column) -> list[Column]:
    """Return the aggregate columns ``forecasts`` (prediction count), ``rmse`` and ``mae``."""
    return [
        count(error).alias("forecasts"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
    ]

"""Training and evaluation data for demand models."""

from __future__ import annotations

import math
from copy import copy
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, sqrt, var_pop, when

from slotcast.functions.metrics import r2, rmse
from slotcast.functions.timeslots import is_train_day
from slotcast.models.binning import BinEdges, pack_bin_keys, with_bins
from slotcast.operators.features import (
    FEATURE_SETS,
    LABEL,
    LAGS,
    ROLLING_WINDOW,
    has_all_features,
    with_features,
)
from slotcast.sources.storage import materialize

# Each tree level takes one Spark job, so partitions should be neither tiny nor too large to cache.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000
# A random forest caches about 500 bytes per row. Even smaller partitions would mean more histograms to shuffle.
_MAX_VECTORS_PER_TASK = 600_000


@dataclass(frozen=True)
class Scores:
    """Train and test metrics for a model. ``baseline_rmse`` is the test RMSE of always predicting the training mean."""

    train_rows: int
    test_rows: int
    baseline_rmse: float | None
    train_rmse: float | None
    test_rmse: float | None
    train_r2: float | None


class TrainingData:
    """Finalized demand and its features, materialized once to shared storage for reuse across fits."""

    def __init__(self, demand: DataFrame, rolling_window: int = ROLLING_WINDOW) -> None:
        self.spark = demand.sparkSession
        self.rolling_window = rolling_window
        self.table = materialize(with_features(demand, rolling_window), "features")
        self.row_count = self.table.count()

    def with_shorter_window(self, rolling_window: int) -> TrainingData:
        """Return a copy whose rolling mean uses only ``rolling_window`` lags, with the same rows and warm-up period."""
        if not 1 <= rolling_window <= len(LAGS):
            raise ValueError(
                f"the stored lags give rolling means of 1 to {len(LAGS)} slots, not {rolling_window}"
            )
        rolling_mean = expr(f"({' + '.join(LAGS[:rolling_window])}) / {rolling_window}")
        result = copy(self)
        result.table = self.table.withColumn(
            "rolling_mean", when(has_all_features(), rolling_mean)
        )
        result.rolling_window = rolling_window
        return result

    def rows(self, feature_set: str) -> DataFrame:
        """Return the rows with complete features: all for ``calendar``, otherwise those after each zone's warm-up."""
        return (
            self.table
            if feature_set == "calendar"
            else self.table.filter(has_all_features())
        )

    def examples(self, feature_set: str, condition: Column) -> DataFrame:
        """Return the rows matching ``condition`` as MLlib ``features`` and ``label`` columns."""
        num_partitions = self._partitions(_MAX_VECTORS_PER_TASK)
        repartitioned_df = (
            self.rows(feature_set)
            .filter(condition)
            .repartition(num_partitions, "ts", *FEATURE_SETS[feature_set])
        )
        return repartitioned_df.select(
            feature_vector(feature_set), col(LABEL).cast("double").alias("label")
        )

    def weighted_examples(
        self,
        feature_set: str,
        edges: BinEdges,
        is_train: Column,
        is_held_out: Column,
        by_label: bool = False,
    ) -> DataFrame:
        """Group training and held-out rows separately by packed bin key, with a mean ``label`` and a count ``weight``.

        Under squared error loss this leaves splits and leaf values unchanged, and it reduces the row count
        severalfold for calendar features and low-demand zones. ``spread`` is the irreducible squared error within
        each group. If ``by_label`` is set, the label is also part of the grouping key.
        """
        weight = count("*").cast("double")
        filtered_df = (
            self.rows(feature_set)
            .filter(is_train | is_held_out)
            .withColumn("is_train", is_train)
        )
        binned_df = with_bins(filtered_df, edges).select(
            *pack_bin_keys(edges), "is_train", LABEL
        )
        group_cols = binned_df.columns if by_label else binned_df.columns[:-1]
        return (
            binned_df.repartition(self._partitions(_MAX_ROWS_PER_TASK), *group_cols)
            .groupBy(*group_cols)
            .agg(
                avg(LABEL).alias("label"),
                weight.alias("weight"),
                (weight * var_pop(LABEL)).alias("spread"),
            )
        )

    def _partitions(self, max_rows_per_task: int) -> int:
        """Choose a partition count, preferring a multiple of the core count so that no core idles during a pass."""
        num_cores = self.spark.sparkContext.defaultParallelism
        target_partitions = num_cores * math.ceil(
            self.row_count / (num_cores * max_rows_per_task)
        )
        return max(1, min(target_partitions, self.row_count // _MIN_ROWS_PER_TASK))


def feature_vector(feature_set: str) -> Column:
    """Assemble the feature set into the MLlib vector column ``features``, replacing nulls with NaN."""
    values_sql = ", ".join(
        f"nvl(double({name}), double('NaN'))" for name in FEATURE_SETS[feature_set]
    )
    return array_to_vector(expr(f"array({values_sql})")).alias("features")


def score(df: DataFrame, prediction: Column) -> Scores:
    """Evaluate a prediction on the training and test days in a single pass."""
    error = col("predicted") - col(LABEL)
    actual = col(LABEL)
    is_train = is_train_day()
    test_actual = when(~is_train, actual)
    baseline_bias = avg(test_actual) - avg(when(is_train, actual))
    metrics_df = df.withColumn("predicted", prediction).agg(
        count_if(is_train),
        count_if(~is_train),
        sqrt(var_pop(test_actual) + baseline_bias * baseline_bias),
        rmse(when(is_train, error)),
        rmse(when(~is_train, error)),
        r2(when(is_train, error), actual),
    )
    return Scores(*metrics_df.first())

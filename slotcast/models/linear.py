"""Linear demand models, used as baselines for the tree models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    row_number,
    when,
)

from slotcast.functions.metrics import rmse
from slotcast.functions.timeslots import is_train_day
from slotcast.models.least_squares import fit_least_squares, linear_prediction
from slotcast.operators.features import FEATURE_SETS, LABEL, LAGS, zone_time_window
from slotcast.schemas import ZONE


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature, on the original feature scale."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, feature_set: str = "calendar") -> LinearModel | None:
        """Fit a single model across all zones on the training days. Return None if there are no training rows."""
        features = FEATURE_SETS[feature_set]
        fit = fit_least_squares(df.filter(is_train_day()), features, LABEL).first()
        return fit and cls(fit.intercept, dict(zip(features, fit.weights)))

    def prediction(self) -> Column:
        """Return the prediction expression over the model's feature columns."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_per_zone_models(lagged_df: DataFrame) -> DataFrame:
    """Regress demand on its lags for each zone. The coefficients and test RMSE are null if the fit is not unique."""
    is_train = is_train_day()
    fits_df = _nullify_non_unique_fits(
        fit_least_squares(lagged_df.filter(is_train), LAGS, LABEL, [ZONE])
    )
    return (
        lagged_df.join(fits_df, ZONE, "left")
        .groupBy(ZONE)
        .agg(
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
            F.max("intercept").alias("intercept"),
            *(
                F.max(col("weights")[i]).alias(f"weight_{i + 1}")
                for i in range(len(LAGS))
            ),
            rmse(when(~is_train, _lag_error())).alias("test_rmse"),
        )
    )


def cross_validate(lagged_df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Cross-validate a lag regression pooled across zones and return the held-out RMSE per zone and fold.

    Each zone's series is split into ``num_folds`` contiguous folds. Each fold's model is trained on the other folds.
    """
    row_index = row_number().over(zone_time_window()) - 1
    row_count = count("*").over(Window.partitionBy(ZONE))
    folds_df = lagged_df.withColumn(
        "fold_no", floor(row_index * num_folds / row_count).cast("int")
    )
    train_df = folds_df.withColumn(
        "fold_no", expr(f"explode(array_remove(sequence(0, {num_folds - 1}), fold_no))")
    )
    fits_df = _nullify_non_unique_fits(
        fit_least_squares(train_df, LAGS, LABEL, ["fold_no"])
    )
    return (
        folds_df.join(broadcast(fits_df), "fold_no", "left")
        .groupBy(ZONE, "fold_no")
        .agg(count("*").alias("held_out_rows"), rmse(_lag_error()).alias("rmse"))
    )


def _nullify_non_unique_fits(fits_df: DataFrame) -> DataFrame:
    return fits_df.withColumns(
        {name: when(col("is_unique"), col(name)) for name in ("intercept", "weights")}
    )


def _lag_error() -> Column:
    return linear_prediction(LAGS) - col(LABEL)

"""Ordinary least squares regression, fitted globally or per group.

Spark computes the means and covariances in a single aggregation, so the size of each group's normal equations is
independent of its row count.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr

from slotcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A feature is treated as collinear if earlier features leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit each non-empty group and return its ``intercept``, feature ``weights`` and ``is_unique`` flag.

    A feature that is constant, or a linear combination of earlier features, gets weight 0.
    """
    columns = [*features, label]
    upper_triangle = [
        f"covar_pop({a}, {b})" for i, a in enumerate(features) for b in columns[i:]
    ]
    moments_df = df.groupBy(*group_cols).agg(
        count("*").alias("fitted_rows"),
        expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS means"),
        expr(f"array({', '.join(upper_triangle)}) AS covariances"),
    )

    @arrow_udf("intercept double, weights array<double>, is_unique boolean")
    def solve_equations(means: pa.Array, covariances: pa.Array) -> pa.Array:
        return _solve_normal_equations(
            _as_matrix(means, len(columns)),
            _as_matrix(covariances, len(upper_triangle)),
        )

    fits_df = moments_df.filter("fitted_rows > 0").withColumn(
        "fit", solve_equations("means", "covariances")
    )
    return fits_df.select(*group_cols, "fit.*")


def linear_prediction(features: Sequence[str]) -> Column:
    """Return the prediction expression for rows already joined to their fitted coefficients."""
    return sum(
        (col("weights")[i] * col(name) for i, name in enumerate(features)),
        col("intercept"),
    )


def _as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _solve_normal_equations(
    means: np.ndarray, covariances: np.ndarray
) -> pa.StructArray:
    """Solve all groups with vectorized Gauss-Jordan elimination in feature order, skipping collinear features."""
    num_groups = len(means)
    num_features = means.shape[1] - 1
    system = np.zeros((num_groups, num_features + 1, num_features + 1))
    row, column = np.triu_indices(num_features, m=num_features + 1)
    system[:, row, column] = system[:, column, row] = covariances
    variances = system.diagonal(axis1=1, axis2=2).copy()
    is_independent = np.zeros((num_groups, num_features), bool)

    for feature in range(num_features):
        has_pivot = is_independent[:, feature] = (
            system[:, feature, feature]
            > _COLLINEARITY_TOLERANCE * variances[:, feature]
        )
        pivot_row = (
            system[has_pivot, feature] / system[has_pivot, feature, feature, None]
        )
        system[has_pivot] -= system[has_pivot, :, feature, None] * pivot_row[:, None, :]
        system[has_pivot, feature] = pivot_row

    weights = np.where(is_independent, system[:, :num_features, num_features], 0.0)
    intercept = means[:, num_features] - (weights * means[:, :num_features]).sum(axis=1)
    fields = [
        intercept,
        pa.array(weights.tolist(), pa.list_(pa.float64())),
        is_independent.all(axis=1),
    ]
    return pa.StructArray.from_arrays(fields, ["intercept", "weights", "is_unique"])

"""Tests for autocorrelation and least squares, checked against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from slotcast.models.least_squares import fit_least_squares
from slotcast.operators.correlation import autocorrelation
from slotcast.queries import demand
from slotcast.queries.demand_sql import LAG_FEATURES
from slotcast.queries.shared_sql import DEMAND_CTE as SETTLED
from slotcast.queries.shared_sql import FEATURE_FIELDS
from slotcast.schemas import DEMAND, LONG, ZONE, schema_of
from slotcast.sources.small_tables import create_small_table
from tests.comparison import run_sql
from tests.rows import demand_series, values


def history(data_dir):
    return run_sql(
        f"WITH {SETTLED} SELECT *, {FEATURE_FIELDS} FROM demand ORDER BY ts", data_dir
    ).to_pandas()


def lagged_history(data_dir):
    return run_sql(f"{LAG_FEATURES} ORDER BY ts", data_dir).to_pandas()


def split(pdf):
    return pdf[pdf["ts"].dt.day <= 23], pdf[pdf["ts"].dt.day > 23]


def reference_autocorrelations(pdf):
    """Return the ACF and PACF, solving the Yule-Walker equations directly for each PACF order."""
    centred = [
        zone_pdf["request_count"].to_numpy() - pdf["request_count"].mean()
        for _, zone_pdf in pdf.groupby(ZONE)
    ]
    lag_product_sums = np.array(
        [sum(z[lag:] @ z[: max(len(z) - lag, 0)] for z in centred) for lag in range(11)]
    )
    if lag_product_sums[0] == 0:
        return [None] * 11, [None] * 11
    acf = lag_product_sums / lag_product_sums[0]
    toeplitz = acf[np.abs(np.subtract.outer(range(10), range(10)))]
    return list(acf), [1] + [
        np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1] for k in range(1, 11)
    ]


def least_squares(pdf, features):
    """Return the least-squares intercept and weights, or None if the solution is not unique."""
    inputs = pdf[list(features)].to_numpy(float)
    labels = pdf["request_count"].to_numpy(float)
    if len(pdf) <= len(features) or np.linalg.matrix_rank(inputs - inputs[0]) < len(
        features
    ):
        return None
    weights = np.linalg.lstsq(inputs - inputs.mean(axis=0), labels - labels.mean())[0]
    return [labels.mean() - inputs.mean(axis=0) @ weights, *weights]


def compute_rmse(coefs, pdf, features):
    if coefs is None or pdf.empty:
        return None
    return np.sqrt(
        np.mean(
            (
                coefs[0]
                + pdf[list(features)].to_numpy(float) @ coefs[1:]
                - pdf["request_count"]
            )
            ** 2
        )
    )


def assert_rows_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(x, 1e-6, 1e-9) if isinstance(x, float) else x
            for x in expected_row
        )


def test_autocorrelation_of_known_series(spark):
    actual = values(
        autocorrelation(
            create_small_table(
                spark, demand_series(0, "2021-03-01", [2, 4, 6, 8, 6, 4, 2, 0]), DEMAND
            )
        )
    )
    assert_rows_close(
        actual[:4],
        [
            (0, 8, 1, 1),
            (1, 7, 0.5, 0.5),
            (2, 6, -1 / 12, -4 / 9),
            (3, 5, -0.5, -47 / 130),
        ],
    )
    assert actual[10][:3] == (10, 0, 0)


def test_pooled_partial_autocorrelation(spark, small_dir):
    _, pacf = reference_autocorrelations(split(history(small_dir))[0])
    assert_rows_close(
        values(demand.demand_pacf(spark, small_dir)), list(enumerate(pacf))
    )


def test_partial_autocorrelations_are_null_for_empty_input(spark, empty_dir):
    assert values(demand.demand_pacf(spark, empty_dir)) == [
        (lag, None) for lag in range(11)
    ]


def test_autocorrelation_per_zone(spark, odd_dir):
    expected = [
        (zone, *lag_stats)
        for zone, zone_pdf in split(history(odd_dir))[0].groupby(ZONE)
        for lag_stats in zip(range(11), *reference_autocorrelations(zone_pdf))
    ]
    assert_rows_close(values(demand.zone_autocorrelation(spark, odd_dir)), expected)


def test_constant_and_collinear_features_get_zero_weight(spark):
    rows = [
        (a, 7, b, 2 * a - b + 1, 3 + a + 4 * b) for a in range(5) for b in range(a, 9)
    ]
    df = create_small_table(
        spark, rows, schema_of(a=LONG, constant=LONG, b=LONG, mix=LONG, label=LONG)
    )
    fit = fit_least_squares(df, ["a", "constant", "b", "mix"], "label").first()
    assert (fit.intercept, *fit.weights, fit.is_unique) == pytest.approx(
        (3, 1, 0, 4, 0, False)
    )

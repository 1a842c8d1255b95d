"""Jobs for model comparison and feature importance."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from slotcast.functions.timeslots import is_train_day
from slotcast.models.boosting import BOOSTING_DEFAULTS, BoostingSettings, fit_boosted
from slotcast.models.forest import FOREST_DEFAULTS, Forest, ForestSettings
from slotcast.models.linear import LinearModel
from slotcast.models.training_data import Scores, TrainingData, score
from slotcast.operators.features import LABEL, ROLLING_WINDOW, with_features
from slotcast.plans.preparation import read_demand
from slotcast.plans.results import JobResult, finalize_job
from slotcast.schemas import DOUBLE, INT, LONG, TEXT, ZONE_SLOT, schema_of
from slotcast.session import map_concurrently
from slotcast.sources.small_tables import create_small_table
from slotcast.sources.tables import write_table

_COEFFICIENTS_SCHEMA = schema_of(
    term=TEXT, coefficient=DOUBLE, train_rmse=DOUBLE, test_rmse=DOUBLE
)
_MODEL_COMPARISON_SCHEMA = schema_of(
    model_kind=TEXT,
    feature_set=TEXT,
    train_rows=LONG,
    test_rows=LONG,
    baseline_rmse=DOUBLE,
    train_rmse=DOUBLE,
    test_rmse=DOUBLE,
)
_WINDOW_COMPARISON_SCHEMA = schema_of(
    rolling_window=INT,
    train_rows=LONG,
    test_rows=LONG,
    max_rounds=INT,
    patience=INT,
    best_round=INT,
    naive_rmse=DOUBLE,
    train_rmse=DOUBLE,
    test_rmse=DOUBLE,
    scoring_rmse=DOUBLE,
)


def fit_linear_baseline(spark: SparkSession, history_path: str) -> DataFrame:
    """Fit least squares on calendar features and return the ``coefficient`` per ``term``, with train and test RMSE."""
    features_df = with_features(read_demand(spark, history_path))
    if (model := LinearModel.fit(features_df)) is None:
        return create_small_table(spark, [], _COEFFICIENTS_SCHEMA)
    scores = score(features_df, model.prediction())
    coefficients = {"intercept": model.intercept, **model.weights}
    return create_small_table(
        spark,
        [(*term, scores.train_rmse, scores.test_rmse) for term in coefficients.items()],
        _COEFFICIENTS_SCHEMA,
    )


def compare_models(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    forest_settings: Mapping[str, ForestSettings] = FOREST_DEFAULTS,
    boosting_settings: Mapping[str, BoostingSettings] = BOOSTING_DEFAULTS,
) -> JobResult:
    """Fit the linear baseline and each configured forest and boosted model, and write their error metrics."""
    data = TrainingData(read_demand(spark, history_path))

    def fit_and_score(kind: str, feature_set: str) -> Scores:
        if kind == "forest":
            return Forest.fit(data, feature_set, forest_settings[feature_set]).score(
                data
            )
        if kind == "boosted":
            return fit_boosted(data, feature_set, boosting_settings[feature_set]).scores
        features_df = data.rows(feature_set)
        model = LinearModel.fit(features_df, feature_set)
        if model is None:
            raise ValueError("there are no rows to train on")
        return score(features_df, model.prediction())

    settings = {("linear", "calendar"): {}}
    settings |= {
        ("forest", name): asdict(params) for name, params in forest_settings.items()
    }
    settings |= {
        ("boosted", name): asdict(params) for name, params in boosting_settings.items()
    }
    runs = [
        {
            "model_kind": kind,
            "feature_set": name,
            **asdict(scores),
            "settings": settings[kind, name],
        }
        for (kind, name), scores in zip(
            settings,
            map_concurrently(spark, lambda run_key: fit_and_score(*run_key), settings),
        )
    ]
    metrics_df = create_small_table(
        spark,
        [[run[name] for name in _MODEL_COMPARISON_SCHEMA.names] for run in runs],
        _MODEL_COMPARISON_SCHEMA,
    )
    return finalize_job(
        write_table(metrics_df.coalesce(1), output_path), output_path, {"runs": runs}
    )


def compare_rolling_windows(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    settings: BoostingSettings = BOOSTING_DEFAULTS["full"],
    long_window: int = 6,
) -> JobResult:
    """Fit the boosted lag model on the same rows with the default and a longer rolling window, and write the metrics.

    ``naive_rmse`` is the test RMSE of using the rolling mean as the prediction. ``scoring_rmse`` is the model's
    test RMSE when scored with the default window, regardless of the window it was trained with. No models are
    fitted if the train or test split is empty.
    """
    if long_window <= ROLLING_WINDOW or settings.patience >= settings.max_rounds:
        raise ValueError(
            f"long_window must be above {ROLLING_WINDOW}, and patience below max_rounds"
        )
    long_window_data = TrainingData(read_demand(spark, history_path), long_window)
    default_window_data = long_window_data.with_shorter_window(ROLLING_WINDOW)

    def fit_and_score(data: TrainingData) -> dict:
        fit = fit_boosted(data, "full", settings)
        model = fit.model
        scores = fit.scores
        features_df = data.rows("full")
        serving_scores = (
            scores
            if data is default_window_data
            else score(
                default_window_data.rows("full").filter(~is_train_day()),
                model.prediction(),
            )
        )
        return {
            "rolling_window": data.rolling_window,
            **asdict(settings),
            **asdict(scores),
            "best_round": model.details["best_round"],
            "naive_rmse": score(features_df, col("rolling_mean")).test_rmse,
            "scoring_rmse": serving_scores.test_rmse,
        }

    has_both_splits = (
        long_window_data.rows("full").select(is_train_day()).distinct().count() == 2
    )
    runs = (
        map_concurrently(spark, fit_and_score, (default_window_data, long_window_data))
        if has_both_splits
        else []
    )
    metrics_df = create_small_table(
        spark,
        [[run[name] for name in _WINDOW_COMPARISON_SCHEMA.names] for run in runs],
        _WINDOW_COMPARISON_SCHEMA,
    )
    return finalize_job(
        write_table(metrics_df.coalesce(1), output_path), output_path, {"fits": runs}
    )


def write_forest_predictions(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    settings: Mapping[str, ForestSettings] = FOREST_DEFAULTS,
) -> JobResult:
    """Fit a forest per feature set and write the test split with a ``<feature set>_prediction`` column for each."""
    data = TrainingData(read_demand(spark, history_path))
    forests = _fit_forests(data, settings)
    predictions = data.table.filter(~is_train_day())
    prediction_cols = [f"{name}_prediction" for name in settings]
    for forest, col_name in zip(forests, prediction_cols):
        predictions = forest.predict(predictions, col_name)
    report = {
        forest.feature_set: {"settings": asdict(forest.settings), **asdict(scores)}
        for forest, scores in zip(
            forests, map_concurrently(spark, lambda forest: forest.score(data), forests)
        )
    }
    return finalize_job(
        write_table(
            predictions.select(*ZONE_SLOT, LABEL, *prediction_cols), output_path
        ),
        output_path,
        report,
    )


def forest_importance(
    spark: SparkSession,
    history_path: str,
    settings: Mapping[str, ForestSettings] = FOREST_DEFAULTS,
) -> DataFrame:
    """Fit a forest per feature set and rank its features by their share of the squared error reduction."""
    forests = _fit_forests(TrainingData(read_demand(spark, history_path)), settings)
    return _rank_features(
        spark,
        {forest.feature_set: forest.importances(spark) for forest in forests},
        "importance",
        DOUBLE,
    )


def boosted_importance(
    spark: SparkSession,
    history_path: str,
    settings: Mapping[str, BoostingSettings] = BOOSTING_DEFAULTS,
) -> DataFrame:
    """Fit a boosted model per feature set and rank its features by split count."""
    data = TrainingData(read_demand(spark, history_path))
    models = map_concurrently(
        spark, lambda name: fit_boosted(data, name, settings[name]).model, settings
    )
    return _rank_features(
        spark, {model.name: model.split_counts() for model in models}, "splits", LONG
    )


def _fit_forests(
    data: TrainingData, settings: Mapping[str, ForestSettings]
) -> list[Forest]:
    return map_concurrently(
        data.spark, lambda name: Forest.fit(data, name, settings[name]), settings
    )


def _rank_features(
    spark: SparkSession,
    importances: dict[str, dict[str, float]],
    metric_col: str,
    data_type: DataType,
) -> DataFrame:
    rows = [
        (feature_set, feature, values[feature], rank)
        for feature_set, values in importances.items()
        for rank, feature in enumerate(
            sorted(sorted(values), key=values.get, reverse=True), start=1
        )
    ]
    return create_small_table(
        spark,
        rows,
        schema_of(
            feature_set=TEXT,
            feature=TEXT,
            **{metric_col: data_type},
            importance_rank=INT,
        ),
    )

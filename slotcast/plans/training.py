"""Jobs that train the demand models used for serving."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import BooleanType

from slotcast.functions.timeslots import is_train_day, split_name
from slotcast.models.boosting import (
    BOOSTING_DEFAULTS,
    BoostingSettings,
    fit_boosted,
    fit_candidates,
)
from slotcast.models.registry import ModelRegistry
from slotcast.models.training_data import TrainingData, score
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.operators.features import (
    FEATURE_SETS,
    LABEL,
    ROLLING_WINDOW,
    to_feature_table,
    build_complete_features,
)
from slotcast.operators.forecast_quality import with_predictions
from slotcast.plans.preparation import read_demand
from slotcast.plans.results import JobResult, finalize_job
from slotcast.schemas import DOUBLE, INT, LONG, schema_of
from slotcast.session import map_concurrently
from slotcast.sources.small_tables import create_small_table
from slotcast.sources.tables import write_table

SERVED_MODELS = ("calendar", "full")

# Tuning trains on days up to this day of the month and validates on the remaining training days.
LAST_TUNING_DAY = 18

TUNING_CANDIDATES = tuple(
    BoostingSettings(rate, depth) for rate in (0.01, 0.05, 0.2) for depth in (4, 6, 8)
)

_LEARNING_CURVE_SCHEMA = schema_of(
    round_no=INT, test_rmse=DOUBLE, is_best=BooleanType(), max_rounds=INT
)
_TRIALS_SCHEMA = schema_of(
    rate=DOUBLE,
    depth=INT,
    max_rounds=INT,
    best_round=INT,
    validation_rmse=DOUBLE,
    is_best=BooleanType(),
    test_rmse=DOUBLE,
)
_PROMOTION_SCHEMA = schema_of(
    train_rows=LONG,
    test_rows=LONG,
    saved_rmse=DOUBLE,
    new_rmse=DOUBLE,
    promoted=BooleanType(),
)


def write_training_sets(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    rolling_window: int = ROLLING_WINDOW,
) -> JobResult:
    """Write the feature table partitioned by split, with a report listing the features, label and rolling window."""
    feature_table = to_feature_table(
        build_complete_features(read_demand(spark, history_path), rolling_window)
    )
    stored = write_table(
        feature_table.withColumn("split_name", split_name()),
        output_path,
        partition_by=["split_name"],
    )
    report = {
        "features": FEATURE_SETS["full"],
        "label": LABEL,
        "rolling_window": rolling_window,
    }
    return finalize_job(stored, output_path, report)


def train_models(
    spark: SparkSession,
    history_path: str,
    models_path: str,
    settings: Mapping[str, BoostingSettings] = BOOSTING_DEFAULTS,
    rolling_window: int = ROLLING_WINDOW,
) -> JobResult:
    """Fit, evaluate and save the calendar model and the lag model.

    The result contains the test set with predictions from both models, reloaded after saving.
    """
    data = TrainingData(read_demand(spark, history_path), rolling_window)

    def train(name: str) -> TreeEnsemble:
        fit = fit_boosted(data, name, settings[name])
        return replace(fit.model, details=fit.model.details | asdict(fit.scores)).save(
            spark, models_path
        )

    models = map_concurrently(spark, train, SERVED_MODELS)
    predictions = with_predictions(data.table.filter(~is_train_day()), models)
    return finalize_job(
        predictions, models_path, {model.name: model.details for model in models}
    )


def trace_early_stopping(
    spark: SparkSession,
    history_path: str,
    models_path: str,
    settings: BoostingSettings = BOOSTING_DEFAULTS["full"],
) -> JobResult:
    """Train the lag model and save it at its best boosting round. The result contains the test RMSE per round."""
    fit = fit_boosted(TrainingData(read_demand(spark, history_path)), "full", settings)
    fit.model.save(spark, models_path)
    curve = [
        (round_no, rmse, round_no == fit.best_round, settings.max_rounds)
        for round_no, rmse in enumerate(fit.curve, start=1)
    ]
    return finalize_job(
        create_small_table(spark, curve, _LEARNING_CURVE_SCHEMA),
        models_path,
        fit.model.details,
    )


def tune_lag_model(
    spark: SparkSession,
    history_path: str,
    models_path: str,
    candidates: Sequence[BoostingSettings] = TUNING_CANDIDATES,
    last_tuning_day: int = LAST_TUNING_DAY,
) -> JobResult:
    """Evaluate candidate hyperparameters on the validation set, then refit the best on all training days and save it.

    The test set is not used to choose the learning rate, depth or number of trees, so the best candidate's
    ``test_rmse`` is an unbiased estimate. The result has one row per candidate.
    """
    data = TrainingData(read_demand(spark, history_path))
    is_tuning_day = is_train_day(last_train_day=last_tuning_day)
    is_validation_day = is_train_day() & ~is_tuning_day
    if data.rows("full").filter(is_validation_day).isEmpty():
        raise ValueError(
            f"the history has no train days after day {last_tuning_day} to validate on"
        )

    fits = fit_candidates(data, "full", candidates, is_tuning_day, is_validation_day)
    best_index = min(range(len(fits)), key=lambda index: min(fits[index].curve))
    best_settings = replace(
        candidates[best_index], max_rounds=fits[best_index].best_round
    )
    refit = fit_boosted(data, "full", best_settings, stop_early=False)
    model = _with_scores(refit.model, data).save(spark, models_path)

    trials = [
        (trial.rate, trial.depth, trial.max_rounds, fit.best_round, min(fit.curve))
        + ((True, model.details["test_rmse"]) if index == best_index else (False, None))
        for index, (trial, fit) in enumerate(zip(candidates, fits))
    ]
    return finalize_job(
        create_small_table(spark, trials, _TRIALS_SCHEMA), models_path, model.details
    )


def retrain_and_promote(
    spark: SparkSession,
    history_path: str,
    registry: ModelRegistry,
    settings: BoostingSettings = BOOSTING_DEFAULTS["full"],
) -> JobResult:
    """Train and register a new lag model version, and promote it if its test RMSE is lower than the serving model's."""
    champion = registry.in_service("full")
    data = TrainingData(read_demand(spark, history_path), champion.rolling_window)
    champion_scores = score(data.rows("full"), champion.prediction())
    challenger = _with_scores(fit_boosted(data, "full", settings).model, data)

    version = registry.add_version(challenger)
    new_rmse = challenger.details["test_rmse"]
    promoted = champion_scores.test_rows > 0 and new_rmse < champion_scores.test_rmse
    if promoted:
        registry.promote("full", version)
    comparison = (
        champion_scores.train_rows,
        champion_scores.test_rows,
        champion_scores.test_rmse,
        new_rmse,
        promoted,
    )
    report = {"version": version, **dict(zip(_PROMOTION_SCHEMA.names, comparison))}
    return finalize_job(
        create_small_table(spark, [comparison], _PROMOTION_SCHEMA),
        registry.path,
        report,
    )


def _with_scores(model: TreeEnsemble, data: TrainingData) -> TreeEnsemble:
    return replace(
        model,
        details=model.details
        | asdict(score(data.rows(model.name), model.prediction())),
    )

"""Tree models: persistence, accuracy on held-out days, and the training, tuning and promotion jobs."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import lit

from slotcast.functions.timeslots import is_train_day
from slotcast.models.binning import bin_edges
from slotcast.models.boosting import (
    BoostingSettings,
    fit_boosted,
    rounds_until_early_stop,
)
from slotcast.models.forest import Forest, ForestSettings
from slotcast.models.registry import ModelRegistry, load_serving_model
from slotcast.models.training_data import TrainingData, feature_vector, score
from slotcast.models.tree_ensemble import Node, TreeEnsemble
from slotcast.operators.features import FEATURE_SETS
from slotcast.plans import experiments, training
from slotcast.queries.standard import QUICK_BOOSTING, QUICK_FORESTS, Tables
from slotcast.schemas import DEMAND, DOUBLE, schema_of
from slotcast.sources.small_tables import create_small_table
from slotcast.sources.storage import Folder
from tests.rows import demand_series, write_parquet, values

TINY_SETTINGS = BoostingSettings(rate=0.5, depth=2, max_rounds=2)

# Zone 1's history starts in the test split, so its first three rows have no lags.
TWO_ZONES = demand_series(
    0, "2021-03-23", [slot % 7 for slot in range(60)]
) + demand_series(1, "2021-03-24", [3, 1, 4, 1, 5])


def constant_model(value):
    return TreeEnsemble("full", (Node(0, 1, "leaf", value),), FEATURE_SETS["full"])


@pytest.fixture(scope="module")
def held_out(spark, medium_dir):
    """Row count of the test split and the baseline error from predicting the training mean."""
    return score(Tables(spark, medium_dir).demand(), lit(0.0))


def compute_rmse(df, prediction_col):
    return np.sqrt(((df[prediction_col] - df["request_count"]) ** 2).mean())


def test_split_routes_left_only_below_threshold(spark):
    nodes = (
        Node(0, 1, "leaf", 100.0),
        Node(1, 1, "x", 2.0),
        Node(1, 2, "leaf", -1.0),
        Node(1, 3, "y", 0.0),
    )
    model = TreeEnsemble(
        "toy", (*nodes, Node(1, 6, "leaf", 2.0), Node(1, 7, "leaf", 3.0)), ("x", "y")
    )
    df = create_small_table(
        spark,
        [(1.9, 5.0), (2.0, -1.0), (2.0, 0.0), (None, 0.0)],
        schema_of(x=DOUBLE, y=DOUBLE),
    )
    assert [value for (value,) in df.select(model.prediction()).collect()] == [
        99,
        102,
        103,
        None,
    ]


def test_rejects_malformed_or_missing_model(spark, small_dir):
    with pytest.raises(ValueError, match="lacks a node"):
        TreeEnsemble(
            "toy", (Node(0, 1, "x", 1.0), Node(0, 2, "leaf", 1.0)), ("x",)
        ).predictor()
    with pytest.raises(ValueError, match="no model named 'lags'"):
        Tables(spark, small_dir).model("lags")


@pytest.mark.parametrize(
    ("errors", "left"),
    [([], 3), ([3, 2, 1], 2), ([3, 2, 2.5, 2], 0), ([1, 2, 3], 0), ([3, 4, 2, 5], 1)],
)
def test_early_stopping_patience_counts_from_first_best_round(errors, left):
    assert rounds_until_early_stop(errors, patience=2) == left


@pytest.mark.parametrize("patience", [2, 20], ids=["four stages", "one stage"])
def test_learning_rate_applies_to_every_tree_across_stages(spark, patience):
    rows = demand_series(0, "2021-03-23", [0] * 96) + demand_series(
        1, "2021-03-23", [10] * 96
    )
    settings = BoostingSettings(rate=0.1, max_rounds=8, patience=patience)
    fit = fit_boosted(
        TrainingData(create_small_table(spark, rows, DEMAND)), "calendar", settings
    )
    assert fit.curve == pytest.approx(
        [5 * 0.9**tree_count for tree_count in range(1, 9)]
    )


def test_boosting_stops_early_and_keeps_best_model(spark, medium_dir):
    data = TrainingData(Tables(spark, medium_dir).demand())
    fit = fit_boosted(
        data, "full", BoostingSettings(rate=0.5, depth=6, max_rounds=1_000, patience=2)
    )
    assert len(fit.curve) == fit.best_round + 2 > 4
    assert {node.tree_no for node in fit.model.nodes} == set(range(fit.best_round))
    assert score(data.rows("full"), fit.model.prediction()).test_rmse == pytest.approx(
        min(fit.curve)
    )


def make_noisy_data(spark):
    counts = np.random.default_rng(0).integers(0, 40, (3, 400)).tolist()
    rows = [
        row
        for zone, zone_counts in enumerate(counts)
        for row in demand_series(zone, "2021-03-17", zone_counts)
    ]
    return TrainingData(create_small_table(spark, rows, DEMAND))


@pytest.mark.parametrize("max_bins", [8, 128])
def test_single_boosted_tree_matches_mllib_on_training_rows(spark, max_bins):
    data = make_noisy_data(spark)
    with patch("slotcast.models.boosting._NODES_PER_PASS", 3):
        model = fit_boosted(
            data,
            "full",
            BoostingSettings(rate=1, depth=5, max_rounds=1, max_bins=max_bins),
        ).model
    mllib_tree = DecisionTreeRegressor(maxDepth=5, maxBins=max_bins).fit(
        data.examples("full", is_train_day())
    )
    train_df = (
        data.rows("full")
        .filter(is_train_day())
        .select(feature_vector("full"), model.prediction().alias("own"))
    )
    actual, expected = zip(
        *mllib_tree.transform(train_df).select("own", "prediction").collect()
    )
    assert actual == pytest.approx(expected)


def test_rows_in_same_bins_aggregate_into_one_weighted_example_across_zones(spark):
    data = TrainingData(
        create_small_table(
            spark,
            [demand_series(zone, "2021-03-01", [zone])[0] for zone in range(100)],
            DEMAND,
        )
    )
    edges = bin_edges(data.table, FEATURE_SETS["calendar"], max_bins=4)
    examples = data.weighted_examples(
        "calendar", edges, is_train_day(), ~is_train_day()
    )
    assert values(examples, "label", "weight") == [
        (12, 25),
        (37, 25),
        (62, 25),
        (87, 25),
    ]


def test_materializing_residuals_preserves_model_and_leaks_no_cached_rdds(spark):
    data = make_noisy_data(spark)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with patch("slotcast.models.residuals._TREES_PER_STORE", 2):
        fit = fit_boosted(
            data, "full", BoostingSettings(0.5, 2, 6, patience=1), held_out=lit(False)
        )
    assert (
        fit.model
        == fit_boosted(
            data, "full", BoostingSettings(0.5, 2, 6), stop_early=False
        ).model
    )
    assert fit.best_round == 6 and set(get_cached_rdds()) <= cached_before


def test_interrupted_save_preserves_previous_model(spark, tmp_path):
    old = constant_model(1.0).save(spark, str(tmp_path))
    new = replace(constant_model(2.0), rolling_window=6)
    with patch.object(
        Folder, "publish_json", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        new.save(spark, str(tmp_path))
    assert TreeEnsemble.load(spark, str(tmp_path), "full") == old
    assert (
        new.save(spark, str(tmp_path))
        == TreeEnsemble.load(spark, str(tmp_path), "full")
        == new
    )


def test_forest_importance_is_normalized_total_impurity_decrease(spark):
    data = TrainingData(create_small_table(spark, TWO_ZONES, DEMAND))
    forest = Forest.fit(data, "lags", ForestSettings(trees=27, seed=1, depth=3))
    gains, nodes = np.zeros(9), [
        tree.rootNode()
        for subforest in forest.groves
        for tree in subforest._java_obj.trees()
    ]
    assert len(nodes) == 27

    def squared_error(node):
        return node.impurity() * node.impurityStats().count()

    for node in (node for node in nodes if node.numDescendants()):
        children = [node.leftChild(), node.rightChild()]
        gains[node.split().featureIndex()] += squared_error(node) - sum(
            map(squared_error, children)
        )
        nodes += children
    assert list(forest.importances(spark).values()) == pytest.approx(
        gains / gains.sum(), abs=1e-9
    )


@pytest.mark.parametrize("row_count", [20_000_000, 120_000_000])
def test_forest_partition_size_stays_bounded_as_history_grows(spark, row_count):
    demand_df = create_small_table(spark, TWO_ZONES, DEMAND)
    with patch.object(type(demand_df), "count", return_value=row_count):
        data = TrainingData(demand_df)
    assert (
        row_count / data.examples("lags", is_train_day()).rdd.getNumPartitions()
        <= 600_000
    )


def test_models_are_saved_with_settings_and_metrics(spark, tmp_path):
    history_path = write_parquet(TWO_ZONES, DEMAND, tmp_path / "grid.parquet")
    model_dir = str(tmp_path / "models")
    result = training.train_models(
        spark,
        history_path,
        model_dir,
        dict.fromkeys(QUICK_BOOSTING, TINY_SETTINGS),
        rolling_window=4,
    )
    saved = TreeEnsemble.load(spark, model_dir, "full")
    assert (saved.features, saved.rolling_window, saved.details) == (
        FEATURE_SETS["full"],
        4,
        result.report["full"],
    )
    assert {"settings", "train_r2", "train_rmse", "test_rmse"} <= saved.details.keys()
    assert result.table.filter("calendar_prediction IS NULL").isEmpty()
    assert (
        values(result.table.filter("full_prediction IS NULL"), *DEMAND.names)
        == TWO_ZONES[-5:-1]
    )


def test_forests_predict_within_training_range_and_skip_rows_without_lags(
    spark, tmp_path
):
    history_path = write_parquet(TWO_ZONES, DEMAND, tmp_path / "grid.parquet")
    result = experiments.write_forest_predictions(
        spark, history_path, str(tmp_path / "forests"), QUICK_FORESTS
    )
    assert (
        values(result.table.filter("lags_prediction IS NULL"), *DEMAND.names)
        == TWO_ZONES[-5:-2]
    )
    assert result.table.filter(
        "NOT (calendar_prediction BETWEEN 0 AND 6 AND lags_prediction BETWEEN 0 AND 6)"
    ).isEmpty()
    assert result.report["lags"]["settings"]["trees"] == QUICK_FORESTS["lags"].trees


def assert_ranked(importances, metric_col):
    for feature_set, group in importances.groupby("feature_set"):
        sorted_group = group.sort_values(
            [metric_col, "feature"], ascending=[False, True]
        )
        assert sorted_group["importance_rank"].tolist() == list(
            range(1, len(group) + 1)
        )
        assert set(group["feature"]) == set(FEATURE_SETS[feature_set])


def test_tuning_does_not_leak_test_data(spark, tmp_path):
    def run_trials(name, test_demand):
        rows = demand_series(
            0, "2021-03-18", [slot % 7 for slot in range(96)]
        ) + demand_series(0, "2021-03-24", [test_demand] * 9)
        history_path = write_parquet(rows, DEMAND, tmp_path / f"{name}.parquet")
        result = training.tune_lag_model(
            spark,
            history_path,
            str(tmp_path / name),
            [TINY_SETTINGS, replace(TINY_SETTINGS, depth=3)],
        )
        return values(result.table.drop("test_rmse"))

    assert run_trials("quiet", 0) == run_trials("busy", 1_000)


def test_model_is_promoted_only_when_rmse_improves(spark, tmp_path):
    history_path = write_parquet(TWO_ZONES, DEMAND, tmp_path / "grid.parquet")
    baseline_model = constant_model(100.0)
    baseline_model.save(spark, str(tmp_path / "initial"))
    registry = ModelRegistry(
        spark, str(tmp_path / "registry"), str(tmp_path / "initial")
    )

    with patch.object(registry, "promote", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        training.retrain_and_promote(spark, history_path, registry, TINY_SETTINGS)
    assert load_serving_model(spark, registry.path, "full") == baseline_model

    improved_report = training.retrain_and_promote(
        spark, history_path, registry, TINY_SETTINGS
    ).report
    tied_report = training.retrain_and_promote(
        spark, history_path, registry, TINY_SETTINGS
    ).report
    assert (
        improved_report["promoted"],
        tied_report["promoted"],
        tied_report["saved_rmse"],
    ) == (True, False, improved_report["new_rmse"])
    assert (
        registry.version("full", tied_report["version"]).details["test_rmse"]
        == tied_report["new_rmse"]
    )
    assert load_serving_model(spark, registry.path, "full") == registry.version(
        "full", improved_report["version"]
    )


def test_model_is_not_promoted_without_test_data(spark, tmp_path):
    history_path = write_parquet(TWO_ZONES[:48], DEMAND, tmp_path / "grid.parquet")
    constant_model(100.0).save(spark, str(tmp_path / "initial"))
    registry = ModelRegistry(
        spark, str(tmp_path / "registry"), str(tmp_path / "initial")
    )
    assert values(
        training.retrain_and_promote(spark, history_path, registry, TINY_SETTINGS).table
    ) == [(45, 0, None, None, False)]

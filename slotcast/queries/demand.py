"""Queries for demand history validation, analysis, updates and feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.timeslots import is_train_day
from slotcast.operators import correlation, demand_patterns, demand_reports
from slotcast.operators.features import to_feature_table, build_complete_features
from slotcast.plans.demand_updates import DemandHistory, DemandSeries
from slotcast.plans.incremental import FeatureTable, split_into_loads
from slotcast.plans.preparation import repair_grid
from slotcast.plans.training import write_training_sets
from slotcast.queries.standard import LAST_DAY, NEXT_SLOTS, Tables
from slotcast.schemas import ZONE
from slotcast.settings import Period
from slotcast.sources.storage import create_scratch_dir


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing slots and duplicate rows in each zone's demand history."""
    return demand_reports.grid_completeness(Tables(spark, data_dir).read("zone_demand"))


def repair_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and gap-fill the history to one row per zone and slot, and return the stored table."""
    return repair_grid(
        spark,
        Tables(spark, data_dir).path("zone_demand"),
        create_scratch_dir(spark, "grid"),
    ).table


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag model's feature table: calendar features, three lags and their rolling mean."""
    return to_feature_table(build_complete_features(Tables(spark, data_dir).demand()))


def training_sets(
    spark: SparkSession, data_dir: str, rolling_window: int = 6
) -> DataFrame:
    """Write and return the train and test feature tables, using a six-slot rolling mean by default."""
    history_path = Tables(spark, data_dir).path("zone_demand")
    return write_training_sets(
        spark, history_path, create_scratch_dir(spark, "training-sets"), rolling_window
    ).table


def refresh_lag_features(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Build the feature table from incremental loads of the demand history."""
    feature_table = FeatureTable(spark, create_scratch_dir(spark, "feature-table"))
    for load_no, load_df in enumerate(
        split_into_loads(Tables(spark, data_dir).read("zone_demand"), "row_seq", loads)
    ):
        feature_table.apply(load_df, load_no)
    return feature_table.read()


def merge_recent_demand(
    spark: SparkSession, data_dir: str, period: Period = LAST_DAY
) -> DataFrame:
    """Upsert the counts for ``period`` into the stored history and return it with each row's merge action."""
    tables = Tables(spark, data_dir)
    history = DemandHistory(spark, create_scratch_dir(spark, "demand-history"))
    history.start_from(tables.demand())
    return history.merge(
        tables.read("recent_requests"), tables.zone_map(), period
    ).table


def apply_predictions(
    spark: SparkSession, data_dir: str, forecast_period: Period = NEXT_SLOTS
) -> DataFrame:
    """Extend actual demand with the latest published predictions and return the stored time series."""
    tables = Tables(spark, data_dir)
    series = DemandSeries(spark, create_scratch_dir(spark, "demand-series"))
    series.record_actuals(tables.demand(), forecast_period)
    series.apply_predictions(tables.read("issued_forecasts"), forecast_period)
    return series.table.read()


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's row count and mean demand between the train and test splits."""
    return demand_reports.split_coverage(Tables(spark, data_dir).demand())


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's typical demand for every half hour of the week, for shift planning."""
    return demand_reports.weekly_profile(Tables(spark, data_dir).demand())


def monthly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly demand, share of the total and month-over-month growth."""
    return demand_reports.monthly_trend(Tables(spark, data_dir).demand())


def peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest half-hour slots for each zone."""
    return demand_reports.peak_slots(Tables(spark, data_dir).demand())


def demand_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into trend, daily seasonality, weekly seasonality and residual components."""
    return demand_patterns.decompose(Tables(spark, data_dir).demand())


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a zone's demand far exceeds its trailing four-week baseline, for alerts and pricing."""
    return demand_patterns.detect_surges(Tables(spark, data_dir).demand())


def demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each zone's weekly drift from its earlier history, to identify where models need retraining."""
    return demand_patterns.weekly_drift(Tables(spark, data_dir).demand())


def demand_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand autocorrelation on the train split, pooled across zones, for lag feature selection."""
    return correlation.autocorrelation(_read_train_demand(spark, data_dir)).drop("pacf")


def demand_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial autocorrelation on the train split, pooled across zones, to identify informative lags."""
    return correlation.autocorrelation(_read_train_demand(spark, data_dir)).drop(
        "pairs", "acf"
    )


def zone_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute autocorrelation and partial autocorrelation per zone on the train split."""
    return correlation.autocorrelation(
        _read_train_demand(spark, data_dir), by=[ZONE]
    ).drop("pairs")


def zone_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand correlation and distance for each pair of zones in the zone map."""
    tables = Tables(spark, data_dir)
    return correlation.zone_correlation(tables.demand(), tables.zone_map())


def _read_train_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).demand().filter(is_train_day())

"""Standard tables, periods and model settings used by the built-in queries."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotcast import schemas
from slotcast.models.boosting import BOOSTING_DEFAULTS, BoostingSettings
from slotcast.models.forest import FOREST_DEFAULTS, ForestSettings
from slotcast.models.tree_ensemble import TreeEnsemble
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.forecasts import HORIZON
from slotcast.plans.preparation import read_demand
from slotcast.settings import Period
from slotcast.sources.tables import read_table

# Model hyperparameters keyed by feature set name.
BoostingByFeatureSet = Mapping[str, BoostingSettings]
ForestsByFeatureSet = Mapping[str, ForestSettings]

SERVICE_YEAR = Period.of_days(date(2020, 3, 26), date(2021, 3, 26))
LAST_DAY = Period.of_days(date(2021, 3, 26), date(2021, 3, 26))
NEXT_SLOTS = SERVICE_YEAR.following(HORIZON)

# Query defaults that finish within a minute; the jobs default to the full settings. Boosting uses a 30x learning
# rate, so early stopping triggers after dozens of trees rather than hundreds. Random forests use a tenth of the trees.
QUICK_BOOSTING = {
    name: replace(base, rate=0.3, max_rounds=200)
    for name, base in BOOSTING_DEFAULTS.items()
}
QUICK_FORESTS = {
    name: replace(base, trees=base.trees // 10, depth=9, histogram_mb=32)
    for name, base in FOREST_DEFAULTS.items()
}
QUICK_CANDIDATES = tuple(
    replace(QUICK_BOOSTING["full"], rate=rate, depth=depth)
    for rate in (0.3, 0.5)
    for depth in (4, 6)
)

TABLE_SCHEMAS = {
    "raw_bookings": schemas.RAW_BOOKINGS,
    "ride_requests": schemas.TYPED_BOOKINGS,
    "recent_requests": schemas.LIVE_REQUESTS,
    "zone_demand": schemas.DEMAND_LOADS,
    "issued_forecasts": schemas.ISSUED_FORECASTS,
    "zone_centres": schemas.ZONE_CENTRES,
    "service_areas": schemas.SERVICE_AREAS,
    "model_nodes": schemas.MODEL_NODES,
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory that stores each table in ``TABLE_SCHEMAS`` as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table and validate it against its schema."""
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def demand(self) -> DataFrame:
        """Read the demand history, deduplicated to one row per zone and slot."""
        return read_demand(self.spark, self.path("zone_demand"))

    def zone_map(self) -> ZoneMap:
        """Load the saved zone map."""
        return ZoneMap.load(self.spark, self.path("zone_centres"))

    def model(self, name: str) -> TreeEnsemble:
        """Load the saved ``calendar`` or ``full`` model."""
        return TreeEnsemble.load(self.spark, self.path("model_nodes"), name)

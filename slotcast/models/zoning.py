"""K-means clustering of pickup points into zones, using unprojected coordinates in degrees."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, desc, expr, floor, when

from slotcast.functions.geodesy import is_valid_point
from slotcast.models.zone_map import ZoneMap
from slotcast.operators.fence import fence
from slotcast.schemas import PICKUP, ZONE
from slotcast.session import map_concurrently
from slotcast.sources.storage import materialize

ZONE_COUNT, ZONE_SEED = 50, 5
SWEEP_ZONE_COUNTS = range(10, 100, 10)
SWEEP_SEED = 0

# A fit has converged once another iteration would reduce the total squared distance by at most this fraction.
CONVERGENCE_TOLERANCE = 0.01

# The many early iterations run on grid cells of about 100 m. Splitting dense cells adds up to this many rows in total.
_CELLS_PER_DEGREE = 1_000
_EXTRA_ROWS = 20_000

# MLlib's default two initialization steps mostly sample outlying towns, leaving the city with too few centroids.
_COARSE_FIT_PARAMS = {"initSteps": 5, "maxIter": 8}


@dataclass(frozen=True)
class LloydStep:
    """One Lloyd iteration: the updated map (``moved``), the prior squared-distance ``cost`` and its reduction."""

    moved: ZoneMap
    cost: float
    gain: float


class WeightedPickups:
    """Distinct pickup points, each weighted by its number of ``requests``.

    Every fit scans the points many times. Locations such as saved places and station gates are heavily duplicated,
    so they are aggregated once and materialized to shared storage. Weighting is equivalent to using every request.

    At any data volume, MLlib first fits approximate centroids on grid cells, whose count scales with the service area
    rather than the requests. Lloyd iterations over all the exact points then run to convergence, usually in one or two.
    """

    def __init__(self, requests: DataFrame) -> None:
        point_counts = (
            requests.filter(is_valid_point(PICKUP))
            .groupBy(*PICKUP)
            .agg(count("*").alias("requests"))
        )
        self.spark = requests.sparkSession
        self.points = materialize(point_counts, "pickups")
        self.distinct_points = self.points.count()

    def fit(self, zone_count: int = ZONE_COUNT, seed: int = ZONE_SEED) -> ZoneMap:
        """Fit k-means to convergence. With at most ``zone_count`` distinct points, each becomes a centroid."""
        return self.sweep([zone_count], seed)[zone_count]

    def sweep(
        self, zone_counts: Iterable[int] = SWEEP_ZONE_COUNTS, seed: int = SWEEP_SEED
    ) -> dict[int, ZoneMap]:
        """Fit a zone map for each zone count."""
        k_values, cells = list(zone_counts), self._cells()
        return dict(
            zip(
                k_values,
                map_concurrently(
                    self.spark, lambda k: self._fit(cells, k, seed), k_values
                ),
            )
        )

    def refine(self, zone_map: ZoneMap, iterations: int = 10) -> ZoneMap:
        """Run a fixed number of Lloyd iterations, preserving zone ids."""
        for _ in range(iterations):
            zone_map = self.recentre(zone_map).moved
        return zone_map

    def recentre(self, zone_map: ZoneMap) -> LloydStep:
        """Move each centroid to the mean of its pickups, leaving empty zones unchanged. Collects one row per zone."""
        summaries = {row[ZONE]: row for row in self._zone_summaries(zone_map).collect()}
        new_centres, gain = [], 0.0
        for zone, lat, lng in zone_map.centres:
            summary = summaries.get(zone)
            new_centres.append(
                (zone, summary.mean_lat, summary.mean_lng)
                if summary
                else (zone, lat, lng)
            )
            if summary:
                gain += summary.requests * (
                    (summary.mean_lat - lat) ** 2 + (summary.mean_lng - lng) ** 2
                )
        return LloydStep(
            ZoneMap(new_centres),
            sum(summary.sq_distance for summary in summaries.values()),
            gain,
        )

    def load_per_zone(self, zone_map: ZoneMap) -> DataFrame:
        """Return each centroid with its ``requests`` and their sum of squared distances to it, ``sq_distance``."""
        zone_totals = self._zone_summaries(zone_map).select(
            ZONE, "requests", "sq_distance"
        )
        return zone_map.to_table(self.spark).join(zone_totals, ZONE, "left").fillna(0)

    def reassignments(self, old_map: ZoneMap, new_map: ZoneMap) -> DataFrame:
        """Return each centroid of ``new_map`` with its ``requests`` and the number ``gained`` from other zones."""
        assignments = self.points.withColumns(
            {
                ZONE: new_map.zone_of_in_batches(PICKUP),
                "was": old_map.zone_of_in_batches(PICKUP),
            }
        )
        zone_totals = assignments.groupBy(ZONE).agg(
            F.sum("requests").alias("requests"),
            F.sum(when(col(ZONE) != col("was"), col("requests"))).alias("gained"),
        )
        return new_map.to_table(self.spark).join(zone_totals, ZONE, "left").fillna(0)

    def _cells(self) -> DataFrame:
        """Return weighted cell centroids. MLlib's initialization ignores weights, so dense cells get multiple rows."""
        cells = self.points.groupBy(
            *(floor(col(name) * _CELLS_PER_DEGREE) for name in PICKUP)
        ).agg(*_centroid_aggregates())
        total_requests = self.points.agg(F.sum("requests")).scalar()
        split_cells = cells.withColumn(
            "pieces", ceil(col("requests") / total_requests * _EXTRA_ROWS)
        ).selectExpr(
            "mean_lat AS pick_lat",
            "mean_lng AS pick_lng",
            "explode(array_repeat(requests / pieces, int(pieces))) AS requests",
        )
        return materialize(split_cells, "pickup-cells")

    def _fit(self, cells: DataFrame, zone_count: int, seed: int) -> ZoneMap:
        if self.distinct_points <= zone_count:
            return ZoneMap.numbered(self.points.select(*PICKUP).collect())
        zone_map = self._first_centres(cells, zone_count, seed)
        while True:
            zone_map = self._topped_up(zone_map, zone_count)
            step = self.recentre(zone_map)
            if step.gain <= CONVERGENCE_TOLERANCE * step.cost:
                return zone_map
            zone_map = ZoneMap.numbered(
                (centre.lat, centre.lng) for centre in step.moved.centres
            )

    def _first_centres(self, cells: DataFrame, zone_count: int, seed: int) -> ZoneMap:
        if zone_count == 1:
            return ZoneMap.numbered(self.points.select(*PICKUP).take(1))
        vectors = VectorAssembler(
            inputCols=list(PICKUP), outputCol="features"
        ).transform(cells)
        model = KMeans(
            k=zone_count, seed=seed, weightCol="requests", **_COARSE_FIT_PARAMS
        ).fit(vectors)
        return ZoneMap.numbered(model.clusterCenters())

    def _topped_up(self, zone_map: ZoneMap, zone_count: int) -> ZoneMap:
        """Add the farthest points as centroids to reach ``zone_count``, as MLlib may return fewer than requested."""
        if len(zone_map) == zone_count:
            return zone_map
        farthest_points = (
            self._with_distance(zone_map)
            .orderBy(desc("distance"), *PICKUP)
            .select(*PICKUP)
        )
        existing_centres = [(centre.lat, centre.lng) for centre in zone_map.centres]
        return ZoneMap.numbered(
            existing_centres + farthest_points.take(zone_count - len(zone_map))
        )

    def _with_distance(self, zone_map: ZoneMap) -> DataFrame:
        d_lat = col("pick_lat") - col("lat")
        d_lng = col("pick_lng") - col("lng")
        return (
            fence(
                self.points.withColumn(ZONE, zone_map.zone_of_in_batches(PICKUP)), ZONE
            )
            .join(broadcast(zone_map.to_table(self.spark)), ZONE)
            .withColumn("distance", d_lat * d_lat + d_lng * d_lng)
        )

    def _zone_summaries(self, zone_map: ZoneMap) -> DataFrame:
        return (
            self._with_distance(zone_map)
            .groupBy(ZONE)
            .agg(
                *_centroid_aggregates(), expr("sum(requests * distance) AS sq_distance")
            )
        )


def _centroid_aggregates() -> list[Column]:
    return [
        expr("sum(requests) AS requests"),
        expr("sum(requests * pick_lat) / sum(requests) AS mean_lat"),
        expr("sum(requests * pick_lng) / sum(requests) AS mean_lng"),
    ]

"""The zone map: one centroid per zone, with points assigned to the nearest centroid."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit

from slotcast.functions.evaluation import with_split_codegen
from slotcast.functions.geodesy import Point
from slotcast.schemas import PICKUP, ZONE, ZONE_CENTRES
from slotcast.sources.small_tables import collect_at_most, create_small_table
from slotcast.sources.tables import conform_to_schema, read_table, write_table

# The map is serialized with every task, so its size is capped: this many centroids take 2.4 MB.
MAX_ZONES = 100_000
MAX_COMPILED_ZONES = 128


class Centre(NamedTuple):
    """A zone id and the coordinates of its centroid, in degrees."""

    zone: int
    lat: float
    lng: float


class ZoneMap:
    """Assigns each point to the nearest centroid by squared distance in degrees. Ties go to the lowest zone id."""

    def __init__(self, centres: Iterable[tuple[int, float, float]]) -> None:
        self.centres = tuple(
            sorted(Centre(zone, float(lat), float(lng)) for zone, lat, lng in centres)
        )
        if len(self) > MAX_ZONES:
            raise ValueError(
                f"a zone map has at most {MAX_ZONES:,} zones, got {len(self):,}"
            )
        if len(set(self.zones)) < len(self):
            raise ValueError("a zone map has one centre per zone")

    def __len__(self) -> int:
        return len(self.centres)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, ZoneMap) and self.centres == other.centres

    @property
    def zones(self) -> list[int]:
        """The zone ids in ascending order."""
        return [centre.zone for centre in self.centres]

    @classmethod
    def numbered(cls, points: Iterable[tuple[float, float]]) -> ZoneMap:
        """Build a map from the distinct points, with stable ids from 0 ordered by latitude and then longitude."""
        return cls(
            (zone, lat, lng)
            for zone, (lat, lng) in enumerate(
                sorted({(lat, lng) for lat, lng in points})
            )
        )

    @classmethod
    def from_table(cls, centres_df: DataFrame) -> ZoneMap:
        """Build a map from a DataFrame of zone centroids."""
        return cls(
            collect_at_most(
                conform_to_schema(centres_df, ZONE_CENTRES), MAX_ZONES, "the zone map"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ZoneMap:
        """Read a saved map."""
        return cls.from_table(read_table(spark, path, ZONE_CENTRES))

    def save(self, spark: SparkSession, path: str) -> ZoneMap:
        """Overwrite the saved map, verify that it round-trips exactly, and return the reloaded map."""
        reloaded = ZoneMap.from_table(
            write_table(self.to_table(spark).coalesce(1), path)
        )
        if reloaded != self:
            raise RuntimeError(
                f"the zone map read back from {path} differs from the one saved"
            )
        return reloaded

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a DataFrame with columns ``pickup_cluster``, ``lat`` and ``lng``."""
        return create_small_table(spark, self.centres, ZONE_CENTRES)

    def assign(
        self, rides: DataFrame, point: Point = PICKUP, output_col: str = ZONE
    ) -> DataFrame:
        """Add a column with the zone of each ride's ``point``. Requires no join or shuffle."""
        return rides.withColumn(output_col, self.zone_of(point))

    def zone_of(self, point: Point) -> Column:
        """Return the zone id for a valid point. Maps of up to ``MAX_COMPILED_ZONES`` are inlined as SQL."""
        if not self.centres:
            return lit(None).cast("long")
        if len(self) > MAX_COMPILED_ZONES:
            return self.zone_of_in_batches(point)
        lat, lng = point
        offsets = [
            (f"({lat} - {centre.lat!r}D)", f"({lng} - {centre.lng!r}D)")
            for centre in self.centres
        ]
        distances = f"array({', '.join(f'{d_lat} * {d_lat} + {d_lng} * {d_lng}' for d_lat, d_lng in offsets)})"
        ids = f"array({', '.join(f'{zone}L' for zone in self.zones)})"
        return with_split_codegen(
            expr(
                f"get({ids}, int(array_position({distances}, array_min({distances}))) - 1)"
            )
        )

    def zone_of_in_batches(self, point: Point) -> Column:
        """Compute ``zone_of`` with an Arrow UDF. Avoids code generation, which suits large or single-use maps."""
        centres = [tuple(centre) for centre in self.centres]

        @arrow_udf("long")
        def nearest_zone(lat: pa.Array, lng: pa.Array) -> pa.Array:
            lats = lat.to_numpy(zero_copy_only=False)
            lngs = lng.to_numpy(zero_copy_only=False)
            zone_ids = np.zeros(len(lats), np.int64)
            min_distance = np.full(len(lats), np.inf)
            for zone, centre_lat, centre_lng in centres:
                distance = (lats - centre_lat) ** 2 + (lngs - centre_lng) ** 2
                zone_ids[distance < min_distance] = zone
                np.minimum(min_distance, distance, out=min_distance)
            return pa.array(zone_ids, mask=np.isnan(min_distance))

        return nearest_zone(*point)

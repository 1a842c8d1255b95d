"""Connected components of demand on a grid of 0.01-degree cells.

Components are labelled within each tile, then merged across the borders of progressively larger tiles. A task
processes the cells of one small tile, or only the border cells of a larger tile's subtiles, so its input is bounded
by geography. Three passes cover the globe, regardless of a component's size or shape.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, floor

from slotcast.functions.geodesy import is_outside
from slotcast.operators.lookup import Lookup
from slotcast.schemas import PICKUP
from slotcast.session import register_pickle_by_value
from slotcast.settings import BoundingBox
from slotcast.sources.storage import materialize

register_pickle_by_value(__name__)

CELLS_PER_DEGREE = 100

# Row and column indices start at latitude -90, longitude -180. The largest tile covers the whole grid.
_TILE_SIZES = (64, 2_048, 65_536)
_ROW_OFFSET = 90 * CELLS_PER_DEGREE
_COLUMN_OFFSET = 180 * CELLS_PER_DEGREE
_ROW_LENGTH = _TILE_SIZES[-1]
_EARLIER_NEIGHBOURS = ((-1, -1), (-1, 0), (-1, 1), (0, -1))


def find_expansion_areas(requests: DataFrame, service_area: BoundingBox) -> DataFrame:
    """Return demand per connected area of pickups outside ``service_area``, identified by its lowest-index cell."""
    rider_cell_counts = (
        requests.filter(is_outside(PICKUP, service_area))
        .groupBy(
            (floor(col("pick_lat") * CELLS_PER_DEGREE) + _ROW_OFFSET).alias("row"),
            (floor(col("pick_lng") * CELLS_PER_DEGREE) + _COLUMN_OFFSET).alias(
                "column"
            ),
            "number",
        )
        .agg(count("*").alias("requests"))
    )
    cells = materialize(
        _label_connected_components(
            rider_cell_counts.select("row", "column").distinct()
        ),
        "areas",
    )
    area_demand = (
        Lookup(cells, ["row", "column"])
        .join(rider_cell_counts, spread_by=["number"])
        .groupBy("area")
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("number").alias("riders"),
        )
    )
    area_sizes = cells.groupBy("area").agg(count("*").alias("cells"))
    return area_sizes.join(area_demand, "area").selectExpr(
        f"int(area DIV {_ROW_LENGTH} - {_ROW_OFFSET}) AS cell_lat",
        f"int(area % {_ROW_LENGTH} - {_COLUMN_OFFSET}) AS cell_lng",
        "cells",
        "requests",
        "riders",
    )


def _label_connected_components(cells: DataFrame) -> DataFrame:
    """Add ``area``: the minimum row-major index in each cell's 8-connected component."""
    singletons = cells.withColumn("area", col("row") * _ROW_LENGTH + col("column"))
    labels = border_cells = materialize(
        _merge_within_tiles(singletons, _TILE_SIZES[0]).drop("was"), "cells"
    )
    for prev_size, tile_size in pairwise(_TILE_SIZES):
        is_border = f"row % {prev_size} IN (0, {prev_size - 1}) OR column % {prev_size} IN (0, {prev_size - 1})"
        border_cells = _merge_within_tiles(border_cells.filter(is_border), tile_size)
        label_updates = (
            border_cells.filter("was != area")
            .selectExpr("was AS area", "area AS merged")
            .distinct()
        )
        labels = labels.join(label_updates, "area", "left").selectExpr(
            "row", "column", "nvl(merged, area) AS area"
        )
    return labels


def _merge_within_tiles(cells: DataFrame, size: int) -> DataFrame:
    tiled_df = cells.withColumns(
        {"tile_row": expr(f"row DIV {size}"), "tile_column": expr(f"column DIV {size}")}
    )
    return tiled_df.groupBy("tile_row", "tile_column").applyInArrow(
        _merge_adjacent_areas, "row bigint, column bigint, was bigint, area bigint"
    )


def _merge_adjacent_areas(tile: pa.Table) -> pa.Table:
    """Merge adjacent areas within one tile using union-find. Merged areas take the minimum label."""
    areas = tile["area"].to_pylist()
    area_by_cell = dict(
        zip(zip(tile["row"].to_pylist(), tile["column"].to_pylist()), areas)
    )
    parent = {area: area for area in areas}

    def find(area: int) -> int:
        while parent[area] != area:
            parent[area] = parent[parent[area]]
            area = parent[area]
        return area

    for (row, column), area in area_by_cell.items():
        for d_row, d_column in _EARLIER_NEIGHBOURS:
            min_root, max_root = sorted(
                (
                    find(area),
                    find(area_by_cell.get((row + d_row, column + d_column), area)),
                )
            )
            parent[max_root] = min_root
    merged_areas = [find(area) for area in areas]
    return pa.table(
        {
            "row": tile["row"],
            "column": tile["column"],
            "was": tile["area"],
            "area": merged_areas,
        }
    )

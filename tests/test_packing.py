"""Tests for column packing and the memory and work it saves when scanning cached training examples."""

from contextlib import closing

import numpy as np
import pytest

from slotcast.models.packing import LazyUnpackedColumns, pack_columns
from slotcast.models.residuals import Residuals
from slotcast.models.routing import Router

RANGES = [
    (0, 0),
    (7, 7),
    (0, 1),
    (3, 9),
    (120, 255),
    (250, 260),
    (0, 300),
    (70_000, 70_003),
    (1, 2**40),
]


@pytest.mark.parametrize(
    "places",
    [None, np.array([4, 0, 49]), np.array([], int)],
    ids=["all", "some", "none"],
)
def test_packing_round_trips_any_value_range(places):
    rng = np.random.default_rng(0)
    columns = [
        np.append(rng.integers(low, high + 1, 48), [low, high]) for low, high in RANGES
    ]
    expected = [
        (column if places is None else column[places]).tolist() for column in columns
    ]
    assert [
        column.tolist()
        for column in LazyUnpackedColumns(*pack_columns(columns), 50, places)
    ] == expected


@pytest.mark.parametrize("depth", [3, 14])
def test_router_selects_only_rows_in_requested_leaves(depth):
    splits = {2 ** (level + 1) - 1: (0, level) for level in range(depth)}
    row_indices, leaf_indices = Router([np.arange(depth + 2)]).reaching(
        splits, [2 ** (depth + 1) - 1, 6]
    )
    assert (row_indices.tolist(), leaf_indices.tolist()) == (
        [1, depth, depth + 1],
        [1, 0, 0],
    )


def test_narrow_features_are_packed_into_one_byte_in_cache(spark):
    bin_exprs = "int(id % 2) AS a", "int(100 + id % 7) AS b", "int(id % 12) AS c"
    examples_df = spark.range(0, 1_000, 1, 1).selectExpr(
        *bin_exprs, "1D AS weight", "sin(id) AS label"
    )
    with closing(Residuals(examples_df, "abc", 1_000)) as residuals:
        (block,) = residuals._blocks.collect()
    assert [len(word) for word in block[2]] == [1_000]

"""Tests for boosting passes over training examples, checked against row-by-row reference sums."""

from contextlib import closing
from unittest.mock import patch

import numpy as np
import pytest

from slotcast.models.residuals import Residuals
from slotcast.models.routing import Router
from slotcast.session import session_setting

FEATURES = ("a", "b", "c")
BOUNDS = np.array([0, 300, 302, 309])


def find_leaf(splits, row):
    node = 1
    while node in splits:
        node = 2 * node + int(row[splits[node][0]] > splits[node][1])
    return node


def examples(spark):
    bin_exprs = "int(id % 300) AS a", "int(id % 2) AS b", "int(id % 7) AS c"
    return spark.range(0, 900, 1, 3).selectExpr(
        *bin_exprs, "double(1 + id % 400) AS weight", "sin(id) AS label"
    )


def three_task_residuals(examples_df):
    with patch("slotcast.models.residuals._LEAST_EXAMPLES_PER_TASK", 300):
        with patch("slotcast.models.residuals._MOST_EXAMPLES_PER_TASK", 300):
            return closing(Residuals(examples_df, FEATURES, 900))


@pytest.mark.parametrize("depth", [0, 1, 8, 9, 40])
def test_rows_are_routed_to_correct_leaves_at_any_depth(depth):
    splits = {2 ** (level + 1) - 1: (0, level) for level in range(depth)}
    column = np.arange(45)
    expected = [find_leaf(splits, [value]) for value in column]
    assert (
        Router([column]).values(splits, {leaf: leaf for leaf in expected}).tolist()
        == expected
    )


@pytest.mark.parametrize("sums_per_merge", [2, 64])
def test_histograms_aggregate_all_examples_per_node(spark, sums_per_merge):
    df = examples(spark)
    splits = {1: (0, 270), 2: (2, 3), 3: (0, 299)}
    nodes = [5, 7, 6]
    expected = np.zeros((len(nodes), 2, BOUNDS[-1]))
    for row in df.collect():
        if (leaf := find_leaf(splits, row)) in nodes:
            for bin_index in BOUNDS[:-1] + row[:3]:
                expected[nodes.index(leaf), :, bin_index] += (
                    row.weight,
                    row.weight * row.label,
                )
    with patch(
        "slotcast.models.residuals._SUMS_PER_MERGE", sums_per_merge
    ), three_task_residuals(df) as residuals:
        assert residuals.histograms(splits, nodes, BOUNDS) == pytest.approx(expected)


def test_checkpointed_residuals_keep_partitioning_regardless_of_file_splits(spark):
    min_partitions_conf = session_setting(spark, "spark.sql.files.minPartitionNum", "1")
    with min_partitions_conf, three_task_residuals(examples(spark)) as residuals:
        with patch("slotcast.models.residuals._TREES_PER_STORE", 1):
            residuals.subtract(({}, {1: 0.5}))
        assert residuals._blocks.glom().map(len).collect() == [1, 1, 1]

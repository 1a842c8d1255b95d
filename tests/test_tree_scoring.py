"""Tree ensemble predictions are identical regardless of batch size."""

import numpy as np
from pyspark.sql.functions import count

from slotcast.models import tree_ensemble
from slotcast.models.tree_ensemble import LEAF, Node, TreeEnsemble


def test_large_batch_predictions_match_single_row_predictions(spark):
    rng = np.random.default_rng(0)
    row_count = 4 * tree_ensemble._MIN_ROUTED_ROWS
    nodes = [Node(0, 1, LEAF, 100.0)]
    for tree_no in (1, 2, 3):
        nodes += [
            Node(tree_no, node_no, "xy"[node_no % 2], float(rng.integers(11)))
            for node_no in range(1, 12)
        ]
        nodes += [
            Node(tree_no, node_no, LEAF, rng.normal()) for node_no in range(12, 24)
        ]
    model = TreeEnsemble("toy", tuple(nodes), ("x", "y"))
    df = spark.range(0, row_count, 1, 1).selectExpr(
        "nullif(id % 13, 12) AS x", "double(id % 11) AS y"
    )
    scored = (
        df.withColumn("predicted", model.prediction())
        .groupBy("x", "y", "predicted")
        .agg(count("*"))
        .collect()
    )
    assert len(scored) == 13 * 11 and sum(row[-1] for row in scored) == row_count
    predict = model.predictor()
    for x, y, predicted, _ in scored:
        assert predicted == (None if x is None else predict(np.array([[x], [y]]))[0])

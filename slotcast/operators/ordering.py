"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from slotcast.sources.storage import get_checkpoint_dir

# ``monotonically_increasing_id`` stores the row offset in this many low bits and the partition id in the rest.
_ROW_OFFSET_BITS = 33


def with_sort_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally by ``order_by`` and add a consecutive ``sort_position`` starting at 1.

    Each range partition numbers its own rows, and only one count per partition is collected to compute offsets.
    The checkpoint pins the partitioning, whose sampled range bounds could otherwise differ between the two passes.
    """
    get_checkpoint_dir(df.sparkSession)
    indexed = (
        df.orderBy(*order_by)
        .withColumn("place", monotonically_increasing_id())
        .checkpoint()
    )
    partition_id = shiftright("place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = expr(f"array({', '.join(f'{position}L' for position in offsets)})")[
        partition_id
    ]
    return indexed.select(
        (offset + col("place") % (1 << _ROW_OFFSET_BITS)).alias("sort_position"),
        *df.columns,
    )


def get_top_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` with their ``sort_position``. Each task keeps only its top ``n``."""
    sort_struct = struct(
        *order_by, *(name for name in df.columns if name not in order_by)
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(sort_struct)).alias("rows"))
        .select(posexplode("rows").alias("place", "row"))
        .select(
            (col("place") + 1).cast("long").alias("sort_position"),
            *(f"row.{name}" for name in df.columns),
        )
    )

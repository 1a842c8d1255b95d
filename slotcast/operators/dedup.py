"""Deduplication by key.

Uses an aggregation rather than a ranking window, so duplicates are combined before the shuffle and a
skewed key cannot overload a task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from slotcast.operators.lookup import Lookup
from slotcast.sources.storage import materialize


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_seq", **aggs: Column
) -> DataFrame:
    """Keep the last row per key by ``order_by`` (must be unique within a key), plus ``aggs`` over the key's rows."""
    return _deduplicate(df, keys, order_by, max_by, aggs)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_seq", **aggs: Column
) -> DataFrame:
    """Keep the first row per key by ``order_by`` (must be unique within a key), plus ``aggs`` over the key's rows."""
    return _deduplicate(df, keys, order_by, min_by, aggs)


def find_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_seq"
) -> DataFrame:
    """Return every row whose key is duplicated, with the number of ``copies`` and an ``is_last`` flag."""
    dup_keys = (
        df.groupBy(*keys)
        .agg(count("*").alias("copies"), F.max(order_by).alias("last"))
        .filter("copies > 1")
    )
    duplicates = Lookup(materialize(dup_keys, "repeated-keys"), keys).join(
        df, spread_by=[order_by]
    )
    return duplicates.select(
        *df.columns, "copies", (col(order_by) == col("last")).alias("is_last")
    )


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_fn: Callable[[str, str], Column],
    aggs: dict[str, Column],
) -> DataFrame:
    agg_exprs = {
        name: agg_fn(name, order_by) for name in df.columns if name not in keys
    } | aggs
    return df.groupBy(*keys).agg(
        *(column.alias(name) for name, column in agg_exprs.items())
    )

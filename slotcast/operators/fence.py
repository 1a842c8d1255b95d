"""An optimizer barrier for the few places where pushdown causes redundant computation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def fence(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, blocking predicate pushdown and pruning of the given columns (all by default).

    Pushing down a filter inlines every expression it references, so an expensive column would be
    recomputed for each predicate on it. Branches that push different operations into a common input also
    lose shuffle reuse. The optimizer pushes nothing through a generator, so the columns are passed through
    one that yields exactly one row.
    """
    barrier_cols = columns or rows.columns
    passthrough_cols = [name for name in rows.columns if name not in barrier_cols]
    return rows.select(*passthrough_cols, inline(array(struct(*barrier_cols))))

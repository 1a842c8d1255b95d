"""Helpers that control how an expression is evaluated without changing its value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, transform


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often the body references it.

    Spark interprets the body instead of generating code for it, so this is best used in rarely taken branches.
    """
    return transform(array(value), body)[0]


def with_split_codegen(expr: Column) -> Column:
    """Force Spark to split the generated code for a large expression into small methods.

    Whole-stage codegen puts a projection into a single Java method, and HotSpot does not JIT-compile methods
    larger than 8,000 bytes. A few dozen distance expressions are enough to cause a slowdown of over 10x.
    Projections that contain a lambda are excluded from whole-stage codegen and split up, so this adds a
    no-op lambda.
    """
    return coalesce(
        expr, F.expr("aggregate(array(), NULL, (nothing, item) -> nothing)")
    )

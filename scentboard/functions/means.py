"""Compute mean points from partial aggregates, for multi-stage aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide


def points_partial_aggregates() -> tuple[Column, Column]:
    """Return the count (``scored``) and the sum (``points``) of non-null ``poang`` values.

    The sum is a double, as in Spark's built-in mean, so a huge misparsed score cannot overflow it.
    """
    return count("poang").alias("scored"), F.sum(col("poang").cast("double")).alias(
        "points"
    )


def mean_from_partial_aggregates() -> Column:
    """Merge partial aggregates into the mean points; null if there are no scores."""
    return try_divide(F.sum("points"), F.sum("scored"))

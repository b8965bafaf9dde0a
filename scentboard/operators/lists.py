"""Explode arrays into numbered rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer


def unnest(
    df: DataFrame,
    keep: Sequence[Column | str],
    array_col: Column | str,
    position_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per array element with ``keep``, a 1-based ``position_col`` and ``item``.

    With ``keep_empty``, a null or empty array yields one row with a null position and item.
    """
    # Use an outer explode: Spark adds an emptiness check to an inner one, which re-parses the array.
    exploded = df.select(*keep, posexplode_outer(array_col).alias(position_col, "item"))
    if not keep_empty:
        exploded = exploded.filter(col(position_col).isNotNull())
    return exploded.withColumn(position_col, col(position_col) + 1)

"""Separate the few duplicate candidates from the unique rows without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl, xxhash64

from scentboard.operators.picking import ROW_POSITION_COLUMNS, split, with_row_positions
from scentboard.operators.skew import skew_safe_join


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], key: str
) -> list[DataFrame]:
    """Split ``df`` into possible duplicates on ``columns`` and rows guaranteed to be unique.

    Only each row's hash and position are shuffled. Hashes can collide, so the candidates still
    need an exact comparison. ``key`` is an integer column, as for ``with_row_positions``; it may
    contain duplicates or nulls.
    """
    positioned = with_row_positions(
        df.withColumn("place_key", nvl(key, lit(0))), "place_key"
    )
    positioned = positioned.select(*df.columns, *ROW_POSITION_COLUMNS)
    hashes = positioned.select(
        xxhash64(*columns).alias("row_hash"), *ROW_POSITION_COLUMNS
    )
    duplicate_hashes = hashes.groupBy("row_hash").count().filter(col("count") > 1)
    return split(
        positioned,
        skew_safe_join(hashes, duplicate_hashes, "row_hash", how="left_semi"),
    )

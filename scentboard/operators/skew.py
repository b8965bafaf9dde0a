"""Helpers for handling data skew in shuffles and bounding task size as tables grow."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64


def skew_safe_join(
    skewed_df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to a lookup table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join
    itself and nothing downstream reuses that shuffle. ``lookup_df`` usually comes straight from an
    aggregation on the same keys, which prevents this. Adding a hash of the keys as an extra join
    key forces a dedicated shuffle. There is no broadcast hint: Spark broadcasts a side only if it
    estimates it to be small enough.
    """
    key_hash = xxhash64(*_cast_join_keys(skewed_df, lookup_df, keys))
    left, right = (df.withColumn("key_hash", key_hash) for df in (skewed_df, lookup_df))
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def estimate_num_tasks(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Estimate the task count needed to use all cores with at most about ``rows_per_task`` per task.

    Spark sizes tasks by compressed input bytes and caps their number at the session's shuffle
    partition count. Neither limit bounds the memory use of a step that multiplies its rows.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )


def _cast_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast join keys to their common type, since equal values of different types hash differently."""
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        return [col(key) for key in keys]
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return [col(key).cast(common_schema[key].dataType) for key in keys]

"""Skew-safe running aggregates over ordered groups of any size.

A window function processes each group in a single task, so groups are counted first and only small
ones use a plain window. Large groups are range-partitioned into evenly sized slices. The window
runs within each slice, and the state of each slice's last row is carried over to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import materialize, materialize_with_metrics

# Maximum group size, in rows, to process in a single task.
WINDOW_ROWS = 50_000


@dataclass(frozen=True)
class Scan:
    """Expressions that define a prefix scan and carry its state across a group's slices.

    ``running`` builds the running columns over a window of ordered rows. ``carried`` accumulates
    their values over a window of the last rows of a group's slices. ``continued`` adjusts the
    running columns using the carried ones, which are null in a group's first slice.
    """

    running: Callable[[WindowSpec], dict[str, Column]]
    carried: Callable[[WindowSpec], dict[str, Column]]
    continued: dict[str, Column]


def scan_in_order(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], scan: Scan
) -> DataFrame:
    """Add the scan's running columns per group. If ``group_cols`` is empty, all rows form one group.

    ``group_cols`` and ``order_cols`` must be non-null and together form a unique key.
    """
    group_sizes_df = df.groupBy(*group_cols).agg(count("*").alias("size"))
    large_groups_df, metrics = materialize_with_metrics(
        group_sizes_df.filter(col("size") > WINDOW_ROWS),
        "large-groups",
        groups=count("*"),
    )
    running_cols = scan.running(Window.partitionBy(*group_cols).orderBy(*order_cols))
    if not metrics["groups"]:
        return df.withColumns(running_cols)
    if not group_cols:
        return _scan_in_slices(df, group_cols, order_cols, scan)
    unskewed_df, skewed_df = (
        skew_safe_join(df, large_groups_df, *group_cols, how=how)
        for how in ("left_anti", "left_semi")
    )
    return unskewed_df.withColumns(running_cols).unionByName(
        _scan_in_slices(skewed_df, group_cols, order_cols, scan)
    )


def _scan_in_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], scan: Scan
) -> DataFrame:
    running_cols = scan.running(
        Window.partitionBy("slice_no", *group_cols).orderBy(*order_cols)
    )
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "slice_no", spark_partition_id()
    )
    # Range partition boundaries are sampled, so materialize to keep them stable across both reads.
    scanned_df = materialize(partitioned_df.withColumns(running_cols), "slices")

    # The carry-over state has one row per slice, so at most one per shuffle partition.
    last_row = max_by(
        struct(*group_cols, *running_cols), struct(*group_cols, *order_cols)
    ).alias("last_row")
    last_rows_df = (
        scanned_df.groupBy("slice_no").agg(last_row).select("slice_no", "last_row.*")
    )
    carry_cols = scan.carried(Window.partitionBy(*group_cols).orderBy("slice_no"))
    next_slice = lead("slice_no").over(Window.orderBy("slice_no"))
    carry_df = last_rows_df.withColumns(carry_cols).select(
        next_slice.alias("slice_no"), *group_cols, *carry_cols
    )
    return (
        scanned_df.join(broadcast(carry_df), ["slice_no", *group_cols], "left")
        .withColumns(scan.continued)
        .drop("slice_no", *carry_cols)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: Column | str,
    name: str,
) -> DataFrame:
    """Add column ``name``: the cumulative sum of ``value_col`` per group, including the current row."""
    return scan_in_order(
        materialize(df, "amounts"),
        group_cols,
        order_cols,
        _build_sum_scan(value_col, name),
    )


def with_sliced_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: Column | str,
    name: str,
) -> DataFrame:
    """Like ``with_running_total``, but skip the size check for groups known to be large."""
    return _scan_in_slices(df, group_cols, order_cols, _build_sum_scan(value_col, name))


def with_previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name``: the per-group lag of ``value_col``, which must not contain nulls."""
    scan = Scan(
        running=lambda window: {
            name: lag(value_col).over(window),
            value_col: col(value_col),
        },
        carried=lambda _: {"carried_value": col(value_col)},
        continued={name: coalesce(name, "carried_value")},
    )
    return scan_in_order(df, group_cols, order_cols, scan)


def _build_sum_scan(value_col: Column | str, name: str) -> Scan:
    return Scan(
        running=lambda window: {name: F.sum(value_col).over(window)},
        carried=lambda window: {"carried_total": F.sum(name).over(window)},
        continued={name: col(name) + coalesce("carried_total", lit(0))},
    )

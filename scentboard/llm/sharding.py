"""Shard a corpus with a k-d tree over its metadata, using only built-in Spark functions.

Shards are balanced by byte size, and each covers a small bounding box of the metadata, so a reader
filtering on one language or source can skip most of them. The tree is built level by level on a
narrow table without the text column. Medians are exact: they come from running totals over range
partitions, so even the root, or a source with a third of all rows, is distributed across all tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    element_at,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from scentboard.llm.rows import packed, unpack_row_with_results, to_utf8_bytes
from scentboard.operators.ordered import with_sliced_running_total
from scentboard.operators.skew import skew_safe_join
from scentboard.sources import filesystem
from scentboard.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    materialize_tidily,
)

# Node ids use binary heap numbering and must fit in a signed 64-bit integer.
MAX_DEPTH = 62

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def document_size(text_column: str = "text") -> Column:
    """Return the text's UTF-8 byte length (zero for null), plus one byte for its separator."""
    return coalesce(octet_length(text_column), lit(0)).cast("long") + 1


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int,
    *,
    max_depth: int = MAX_DEPTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a manifest of id, ``size``, ``text_crc32``, ``row_hash``, ``shard`` and ``slot``.

    A node larger than ``target_bytes`` is split at the size-weighted median of the dimension with
    the largest extent relative to the whole corpus, unless it has one row or is at ``max_depth``.
    The extent of a numeric or temporal dimension is its range. Other types are ordered by hash, and
    their extent is the approximate distinct count minus one. Shards, and the slots within each, are
    numbered consecutively from 0; slots are ordered by id.

    Null and non-finite coordinates sort first and do not affect extents. Ties are broken by the
    other dimensions, then by id; duplicate rows each get a slot, and null ids sort first. A null
    text is treated as empty, and a text larger than the target gets its own shard. Other columns
    only affect the row hash, and an empty input produces an empty manifest.
    """
    if not dimensions or not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"give at least one dimension, and a max_depth from 0 to {MAX_DEPTH}"
        )
    spark = docs.sparkSession
    fields = docs.select(*dimensions).schema
    axes = {f"axis_{index}": field.dataType for index, field in enumerate(fields)}
    points = docs.select(
        _row_key(docs, id_column).alias("key"),
        monotonically_increasing_id().alias("row_no"),
        document_size(text_column).alias("size"),
        crc32(to_utf8_bytes(text_column)).alias("text_crc32"),
        lit(1).cast("long").alias("node"),
        *(
            _to_coordinate(col(name), axes[axis]).alias(axis)
            for name, axis in zip(dimensions, axes)
        ),
    )

    def compute() -> DataFrame:
        rows = materialize(points, "points")
        root_extents = None
        needs_split = (col("bytes") > target_bytes) & (col("rows") > 1)
        max_extents = {axis: F.max(axis) for axis in axes}
        for depth in range(max_depth + 1):
            nodes, metrics = materialize_with_metrics(
                _compute_node_stats(rows, axes),
                "nodes",
                open=count_if(needs_split),
                **max_extents,
            )
            if not metrics["open"] or depth == max_depth:
                break
            root_extents = root_extents or {axis: metrics[axis] or 1.0 for axis in axes}
            rows, previous_rows = (
                _split_nodes(rows, nodes.filter(needs_split), root_extents),
                rows,
            )
            discard(previous_rows)
        return _assign_shards_and_slots(rows, nodes)

    manifest = materialize_tidily(spark, "shards", compute)
    return manifest.select(
        col("key.id").alias(id_column),
        "size",
        "text_crc32",
        "key.row_hash",
        "shard",
        "slot",
    )


def write_shards(
    docs: DataFrame, manifest: DataFrame, output_dir: str, *, id_column: str = "doc_id"
) -> str:
    """Publish the rows listed in a manifest as one Parquet file per shard, sorted by slot.

    Returns the directory containing the shards (see ``filesystem.publish``). Exactly the input rows
    are written, including duplicates, with ``shard`` and ``slot`` added. An empty input produces a
    committed directory with no shards. The write fails if a manifest row is missing from ``docs``.
    """
    key = struct(col(id_column).alias("id"), "row_hash").alias("key")
    rows = packed(docs, key=_row_key(docs, id_column)).dropDuplicates(["key"])
    joined = skew_safe_join(
        manifest.select(key, "shard", "slot"), rows, "key", how="left"
    )
    row = coalesce(
        "row", raise_error("the manifest was planned for other rows or columns")
    )
    shards = unpack_row_with_results(
        joined.withColumn("row", row), shard=col("shard"), slot=col("slot")
    )
    sorted_shards = shards.repartition("shard").sortWithinPartitions("shard", "slot")
    writer = sorted_shards.write.format("parquet").partitionBy("shard")
    return filesystem.publish(docs.sparkSession, writer, output_dir)


def _row_key(docs: DataFrame, id_column: str) -> Column:
    """Build a key from the row's id and a null-aware hash of all its columns."""
    hash_inputs = []
    for field in docs.schema:
        value = struct("*")[field.name]
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        # Maps are unhashable. String casts lose item boundaries and JSON rounds times, so use both.
        encodings = [value.cast("string"), to_json(value)] if is_nested else [value]
        hash_inputs += [value.isNull(), *encodings]
    return struct(col(id_column).alias("id"), xxhash64(*hash_inputs).alias("row_hash"))


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _TIME_TYPES):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = when(value.isNotNull(), xxhash64(value))
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _axis_extent(axis: str, data_type: DataType) -> Column:
    if isinstance(data_type, (NumericType, *_TIME_TYPES)):
        # Use half the range to avoid overflow.
        return F.max(axis) / 2 - F.min(axis) / 2
    return greatest(approx_count_distinct(axis) - 1.0, lit(0.0))


def _compute_node_stats(rows: DataFrame, axes: dict[str, DataType]) -> DataFrame:
    """Compute each node's byte size, row count and extent along each axis."""
    extents = [
        _axis_extent(axis, data_type).alias(axis) for axis, data_type in axes.items()
    ]
    totals = F.sum("size").alias("bytes"), count("*").alias("rows")
    return rows.groupBy("node").agg(*totals, *extents)


def _split_nodes(
    rows: DataFrame, nodes_to_split: DataFrame, extents: dict[str, float]
) -> DataFrame:
    """Reassign the rows of each node in ``nodes_to_split`` to its two children."""
    widths = array(
        *(nvl(col(axis) / extent, lit(0.0)) for axis, extent in extents.items())
    )
    split_axis = array_position(widths, array_max(widths)).cast("int").alias("widest")

    def compute() -> DataFrame:
        joined = skew_safe_join(
            rows, nodes_to_split.select("node", "bytes", split_axis), "node", how="left"
        )
        to_split = joined.filter(col("widest").isNotNull())
        to_split = to_split.withColumn(
            "along", element_at(array(*extents), col("widest"))
        )
        sort_keys = ["along", *extents, "key", "row_no"]
        running_totals = with_sliced_running_total(
            to_split, ["node"], sort_keys, "size", "running"
        )
        # Assign each row by its byte midpoint, so the first row goes left and the last goes right.
        is_right = 2 * col("running") - col("size") > col("bytes")
        reassigned = running_totals.withColumn(
            "node", 2 * col("node") + is_right.cast("long")
        )
        unchanged = joined.filter(col("widest").isNull())
        return reassigned.select(*rows.columns).union(unchanged.select(*rows.columns))

    return materialize_tidily(rows.sparkSession, "points", compute)


def _assign_shards_and_slots(rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """Assign shard numbers to leaves from left to right, and slot numbers to the rows of each."""
    paths = leaves.select("node", F.bin("node").alias("path"))
    shards = with_sliced_running_total(paths, [], ["path"], lit(1), "shard")
    slots = with_sliced_running_total(rows, ["node"], ["key", "row_no"], lit(1), "slot")
    zero_based = {"shard": (col("shard") - 1).cast("int"), "slot": col("slot") - 1}
    assigned = skew_safe_join(slots, shards, "node").withColumns(zero_based)
    return assigned.select("key", "size", "text_crc32", "shard", "slot")

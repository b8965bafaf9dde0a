"""Filter a large table by row position at scan time, so unselected rows aren't parsed or shuffled.

A row's *position* is its file and its row index in that file. Selected positions are encoded as a
bitmap, 64 rows per word, which is broadcast to the scan. Files without selected rows are pruned.
The rest are processed in batches with bounded bitmap sizes, so each file is read once regardless of
how many rows are selected, and the filter is always exact.
"""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    lit,
    shiftright,
    xxhash64,
)

from scentboard.sources.scratch import materialize, materialize_with_metrics

ROW_POSITION_COLUMNS = ("place_part", "place_row")

# Maximum bitmap words per broadcast (about 40 MB), unless a single file needs more.
BATCH_WORDS = 1 << 19
# For key-based positions, keys that differ only in this many low-order bits share a part id.
_PART_BITS = 20


def with_row_positions(df: DataFrame, key: str) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` from Parquet scan metadata, falling back to an integer ``key``."""
    try:
        metadata = df.metadataColumn("_metadata")
        position = xxhash64(metadata["file_path"]), metadata["row_index"]
        return df.withColumns(dict(zip(ROW_POSITION_COLUMNS, position)))
    except AnalysisException:
        numeric_key = col(key).cast("bigint")
        return df.withColumns(
            dict(
                zip(
                    ROW_POSITION_COLUMNS,
                    [shiftright(numeric_key, _PART_BITS), numeric_key],
                )
            )
        )


def pick(indexed_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Filter ``with_row_positions`` output to ``positions_df`` and drop the position columns."""
    return _split_by_position(indexed_df, positions_df, "left_semi")[0]


def split(indexed_df: DataFrame, positions_df: DataFrame) -> list[DataFrame]:
    """Return the rows selected by ``pick`` and the remaining rows, without shuffling either."""
    return _split_by_position(indexed_df, positions_df, "left_semi", "left_anti")


def _split_by_position(
    indexed_df: DataFrame, positions_df: DataFrame, *join_types: str
) -> list[DataFrame]:
    """Join the rows against the selected positions and return one DataFrame per join type."""
    part_id, row_index = map(col, ROW_POSITION_COLUMNS)
    word_index = shiftright(row_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), row_index.bitwiseAND(63).cast("int")
    )
    grouped_by_word = positions_df.groupBy(
        part_id.alias("word_part"), word_index.alias("word_no")
    )
    words, metrics = materialize_with_metrics(
        grouped_by_word.agg(bit_or(bit_mask).alias("word")),
        "chosen-rows",
        words=count("*"),
        parts=collect_set("word_part"),
    )
    matches_word = (part_id == col("word_part")) & (word_index == col("word_no"))
    is_selected = matches_word & (col("word").bitwiseAND(bit_mask) != 0)

    def format_sql_list(part_ids: list[int]) -> str:
        return f"({', '.join(map(str, part_ids))})"

    def join_batch(part_ids: list[int], how: str) -> DataFrame:
        bitmap_df = broadcast(words.filter(f"word_part IN {format_sql_list(part_ids)}"))
        batch_df = indexed_df.filter(f"place_part IN {format_sql_list(part_ids)}")
        return batch_df.join(bitmap_df, is_selected, how).drop(*ROW_POSITION_COLUMNS)

    def join_all_batches(how: str) -> DataFrame:
        if not metrics["words"]:
            return (
                indexed_df.drop(*ROW_POSITION_COLUMNS).limit(0)
                if how == "left_semi"
                else indexed_df.drop(*ROW_POSITION_COLUMNS)
            )
        if metrics["words"] <= BATCH_WORDS:
            result_dfs = [join_batch(metrics["parts"], how)]
        else:
            # Materialize batches sequentially so that only one bitmap is in use at a time.
            result_dfs = [
                materialize(join_batch(part_ids, how), "picked-rows")
                for part_ids in _batch_parts(words)
            ]
        if how == "left_anti":
            unmatched_parts_df = indexed_df.filter(
                f"(place_part IN {format_sql_list(metrics['parts'])}) IS NOT TRUE"
            )
            result_dfs.append(unmatched_parts_df.drop(*ROW_POSITION_COLUMNS))
        return reduce(DataFrame.union, result_dfs)

    return [join_all_batches(how) for how in join_types]


def _batch_parts(words: DataFrame) -> list[list[int]]:
    """Group part ids into batches by bitmap size.

    The collect is safe: there is at most one part per file, and the driver already lists the files.
    """
    batches, remaining_capacity = [], 0
    for part_id, word_count in sorted(words.groupBy("word_part").count().collect()):
        if word_count > remaining_capacity:
            batches.append([])
            remaining_capacity = BATCH_WORDS
        batches[-1].append(part_id)
        remaining_capacity -= word_count
    return batches

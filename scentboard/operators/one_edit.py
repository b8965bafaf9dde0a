"""Find all string pairs at edit distance 1 without an all-pairs comparison.

Two distinct strings differ by one substitution if and only if deleting the same position from both
gives the same string, and by one insertion if and only if deleting a character from one gives the
other. Equi-joins on these deletion variants therefore find all such pairs and no others.

A string's hash is the XOR of its (character, position) hashes. The hashes of all its deletion
variants can be derived from one cumulative XOR, so the cost is linear in its length. Joins use only
the hashes, and each candidate pair is verified against the original strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_xor,
    col,
    concat,
    greatest,
    lag,
    least,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, text_col: str, within: Sequence[str] = (), spanning: bool = False
) -> DataFrame:
    """Return row pairs that match on ``within`` and differ in ``text_col`` by one code point edit.

    ``df`` must be unique on ``within`` and ``text_col``. Each pair is returned as structs ``a`` and
    ``b``, where the text of ``a`` sorts first by code point. With ``spanning``, strings that differ
    at the same position are paired with a single representative, which keeps them all connected.
    """
    hashed_df = df.select(
        monotonically_increasing_id().alias("item"),
        _hash(text_col, within, first_position=0).alias("whole"),
        _hash(text_col, within, first_position=-1).alias("moved_up"),
        struct(text_col, *[name for name in df.columns if name != text_col]).alias(
            "row"
        ),
    )
    texts_df = materialize(hashed_df, "texts")
    deletions_df = _generate_deletion_hashes(texts_df, col("row")[text_col])
    candidates_df = _find_substitution_pairs(deletions_df, spanning).unionByName(
        _find_insertion_pairs(deletions_df, texts_df)
    )

    lookup_df = texts_df.select("item", "row")
    matches_df = skew_safe_join(
        skew_safe_join(candidates_df, lookup_df.toDF("partner", "other"), "partner"),
        lookup_df,
        "item",
    )
    row, other = col("row"), col("other")
    expected_text = when(
        col("replaced"), _delete_char_at_position(other[text_col])
    ).otherwise(other[text_col])
    verified_df = matches_df.filter(
        _delete_char_at_position(row[text_col]) == expected_text
    )
    for name in within:
        verified_df = verified_df.filter(row[name] == other[name])
    return verified_df.select(
        least(row, other).alias("a"), greatest(row, other).alias("b")
    )


def _split_characters(text_col: Column | str) -> Column:
    return array_remove(split(text_col, ""), "")


def _hash(text_col: str, within: Sequence[str], first_position: int) -> Column:
    char_hashes = transform(
        _split_characters(text_col),
        lambda char, index: xxhash64(char, index + first_position),
    )
    return aggregate(
        char_hashes, xxhash64(lit(0), *within), lambda acc, x: acc.bitwiseXOR(x)
    )


def _delete_char_at_position(text_col: Column) -> Column:
    return concat(left(text_col, "position"), substr(text_col, col("position") + 2))


def _generate_deletion_hashes(texts_df: DataFrame, text_col: Column) -> DataFrame:
    """Return the deletion variant's hash (``rest``) for each string and zero-based ``position``.

    Strings are repartitioned before the explode, so the per-string window needs no further shuffle.
    """
    characters_df = texts_df.repartition("item").select(
        "item",
        "moved_up",
        posexplode(_split_characters(text_col)).alias("position", "character"),
    )
    char_hash = xxhash64("character", "position")
    shift_delta = char_hash.bitwiseXOR(xxhash64("character", col("position") - 1))
    position_window = Window.partitionBy("item").orderBy("position")
    prefix_delta = bit_xor(shift_delta).over(
        position_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return characters_df.select(
        "item",
        "position",
        col("moved_up").bitwiseXOR(prefix_delta).bitwiseXOR(char_hash).alias("rest"),
        lag("character")
        .over(position_window)
        .eqNullSafe(col("character"))
        .alias("doubled"),
    )


def _find_insertion_pairs(deletions_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Match deletion variants to full strings, using one variant per run of repeated characters."""
    full_hashes_df = texts_df.select(
        col("whole").alias("rest"), col("item").alias("partner")
    )
    pairs_df = skew_safe_join(
        deletions_df.filter(~col("doubled")), full_hashes_df, "rest"
    )
    return pairs_df.select("item", "partner", "position", lit(False).alias("replaced"))


def _find_substitution_pairs(deletions_df: DataFrame, spanning: bool) -> DataFrame:
    """Pair strings that differ at one position. The alphabet size bounds the rows per join key."""
    join_keys = ["rest", "position"]
    variants_df = deletions_df.select(*join_keys, "item")
    if spanning:
        pairs_df = variants_df.withColumn(
            "partner", F.max("item").over(Window.partitionBy(*join_keys))
        )
    else:
        # Force a sort-merge join: Spark's size estimate ignores the explode and may cause a broadcast.
        pairs_df = variants_df.join(
            variants_df.withColumnRenamed("item", "partner").hint("merge"), join_keys
        )
    pairs_df = pairs_df.filter(col("item") < col("partner"))
    return pairs_df.select("item", "partner", "position", lit(True).alias("replaced"))

"""Exact set membership as a column expression: a cascade of Bloom filters (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives from a
known universe, the third holds the member keys that the second accepts, and so on until a filter
has no false positives. A key is a member if the first filter to reject it is the second, fourth,
and so forth. For keys outside the universe, the result may be wrong.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bool_or,
    call_function,
    col,
    count_if,
    explode,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from scentboard.functions.arrays import array_literal
from scentboard.sources.scratch import (
    discarding_intermediates,
    materialize_with_metrics,
)

# The maximum false positive rate that a filter is sized for; a lower rate means fewer levels.
FALSE_POSITIVE_RATE = 1 / 32


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level, with ``probes`` bits set per key in signed 64-bit ``words``."""

    salt: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def build(
        cls, keys_df: DataFrame, num_keys: int, error_rate: float, salt: int
    ) -> "BloomFilter":
        """Build a filter from the ``num_keys`` values in the ``key`` column."""
        num_probes = math.ceil(-math.log2(error_rate))
        words = [0] * math.ceil(num_keys * num_probes / math.log(2) / 64)
        probes_df = keys_df.select(
            "key", explode(sequence(lit(1), lit(num_probes))).alias("probe")
        )
        bit = _bit_index(col("key"), col("probe"), salt, len(words))
        mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
        masks_df = probes_df.select(
            shiftright(bit, 6).alias("word"), mask.alias("mask")
        )
        for word_index, word in masks_df.groupBy("word").agg(bit_or("mask")).collect():
            words[word_index] = word
        return cls(salt, num_probes, tuple(words))

    def accepts(self, key: Column) -> Column:
        """Return whether all of the key's bits are set."""
        words = array_literal(self.words, "long")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, probe, self.salt, len(self.words))
            word = get(words, shiftright(bit, 6).cast("int"))
            return getbit(word, (bit % 64).cast("int")) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters, each holding the false positives of the previous level."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        error_rate: float = FALSE_POSITIVE_RATE,
    ) -> "BloomCascade":
        """Build a cascade that is exact for every ``key`` in either DataFrame.

        Keys may be duplicated or null. The first level is sized to give about as many false
        positives as there are members. The universe is therefore scanned twice but never shuffled,
        and the cascade takes a few bytes per member, growing logarithmically with the universe.
        """
        members_df, universe_df = (
            df.select("key").dropna() for df in (members_df, universe_df)
        )
        if not (count := members_df.count()):
            return cls(())
        universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.build(
                members_df, count, min(error_rate, count / (universe_size + 1)), 0
            )
        ]

        accepted_df = universe_df.filter(levels[0].accepts(col("key")))
        labelled_df = members_df.withColumn("listed", lit(True)).union(
            accepted_df.select("key", lit(False))
        )
        remaining_df = labelled_df.groupBy("key").agg(bool_or("listed").alias("listed"))
        with discarding_intermediates(members_df.sparkSession):
            while True:
                is_false_positive = col("listed") == (len(levels) % 2 == 0)
                remaining_df, metrics = materialize_with_metrics(
                    remaining_df, "cascade-keys", mistakes=count_if(is_false_positive)
                )
                if not (count := metrics["mistakes"]):
                    return cls(tuple(levels))
                false_positives_df = remaining_df.filter(is_false_positive)
                levels.append(
                    BloomFilter.build(
                        false_positives_df, count, error_rate, salt=len(levels)
                    )
                )
                remaining_df = remaining_df.filter(levels[-1].accepts(col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member; false for null."""
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.accepts(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _bit_index(key: Column, probe: Column, salt: int, num_words: int) -> Column:
    return pmod(xxhash64(lit(salt), probe, key), lit(64 * num_words))

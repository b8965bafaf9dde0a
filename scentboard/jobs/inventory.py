"""Report what each file and run of a data folder adds to the archive, and what is unique to it.

A data folder is append-only and contains duplicate competitions. The inventory shows which files
are corrupt, which of those are worth salvaging, and which are redundant. It is built from the
ledger, so files already recorded there are opened only if they are corrupt.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    lit,
    min_by,
    nvl,
    some,
    struct,
    substring_index,
    when,
)

from scentboard.functions.arrays import size_of
from scentboard.functions.urls import merge_key
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.ledger import snapshot_folder
from scentboard.sources.result_files import explode_records, unreadable
from scentboard.sources.scratch import materialize, materialize_tidily

_COUNT_COLUMNS = ("records", "competitions", "first_here", "only_here", "to_salvage")


def inventory(folder: DataFolder) -> DataFrame:
    """Return one row per ``source``: a result file of any size, or a run with all its part files.

    ``outcome`` is ``read``, ``unreadable``, or ``partly_read`` for a run with some malformed lines.
    ``records`` counts the readable records, and ``competitions`` their distinct ids, falling back
    to the url where there is no id. Of those, ``first_here`` counts the ones in no earlier source,
    and ``only_here`` the ones in no other source. ``to_salvage`` counts the competitions that
    salvaging would recover from an unreadable file.

    Each source is compared with all the others, so two identical files both have an ``only_here``
    of zero. Records without a url count only towards ``records``, and an empty run has no row.
    """
    return materialize_tidily(
        folder.spark, "inventory", partial(_build_inventory, folder)
    )


def _build_inventory(folder: DataFolder) -> DataFrame:
    files = snapshot_folder(folder).files
    damaged_files = folder.parse_damaged(unreadable(files), keys_only=True)
    source_keys = materialize(
        _distinct_competitions_by_source(files, False).union(
            _distinct_competitions_by_source(damaged_files, True)
        ),
        "holdings",
    )

    # Attribute each competition to its first source, to avoid joining or collecting its records.
    first_sources = source_keys.groupBy("merge_key").agg(
        min_by("source", struct("is_damaged", "written_at", "source")).alias("source"),
        count_if(~col("is_damaged")).alias("holders"),
    )
    partial_counts = [
        _with_source(files).select(
            "source",
            "written_at",
            col("records").isNotNull().alias("was_read"),
            size_of("records").alias("records"),
        ),
        source_keys.filter(~col("is_damaged")).select(
            "source", lit(1).alias("competitions")
        ),
        first_sources.select(
            "source",
            (col("holders") > 0).cast("int").alias("first_here"),
            (col("holders") == 1).cast("int").alias("only_here"),
            (col("holders") == 0).cast("int").alias("to_salvage"),
        ),
    ]
    outcome = when(every("was_read"), "read").when(some("was_read"), "partly_read")
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    return combined.groupBy("source").agg(
        F.min("written_at").alias("written_at"),
        outcome.otherwise("unreadable").alias("outcome"),
        *(nvl(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS),
    )


def _with_source(df: DataFrame) -> DataFrame:
    return df.withColumn("source", substring_index("file_name", "/", 1))


def _distinct_competitions_by_source(
    parsed_files: DataFrame, is_damaged: bool
) -> DataFrame:
    """Return the distinct competition merge keys of each source."""
    records = _with_source(explode_records(parsed_files)).dropna(subset="url")
    source_keys = records.select(
        "source", "written_at", merge_key("url").alias("merge_key")
    )
    return source_keys.distinct().withColumn("is_damaged", lit(is_damaged))

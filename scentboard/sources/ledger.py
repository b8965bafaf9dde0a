"""An incremental index of a data folder's files, so that each run processes only new data.

The ledger is a stack of index segments called volumes. Each covers a set of sources, identified by
name, size and modification time. It stores their records' URLs, plus bucketed tables of those URLs
and their competition IDs. A run therefore skips unchanged files, and looks up its links without
shuffling previously collected data.

The latest volumes are compacted into each new one unless they are much larger, so the number of
volumes grows logarithmically. A changed or deleted source invalidates its volume and all newer
ones; their unchanged sources are carried over to the next volume. The ledger is only a cache:
without it, the next run parses all files and rebuilds it.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index

from scentboard.functions.text import is_in_strings
from scentboard.functions.urls import competition_id
from scentboard.sources import filesystem
from scentboard.sources.data_folder import INDEX_FOLDER, DataFolder, Source
from scentboard.sources.key_tables import choose_bucket_count, read_keys, write_keys
from scentboard.sources.result_files import (
    URL_FIELD,
    get_collected_ids,
    explode_records,
)
from scentboard.sources.scratch import materialize

# Parsed files with URL-only records. ``source`` is null for imported files, which are not indexed.
_FILES_SCHEMA = f"""file_name string, written_at timestamp, records_before int,
    records array<struct<{URL_FIELD}>>, source string"""


@dataclass(frozen=True)
class _Volume:
    """A segment of the ledger.

    ``below`` names the older volumes in the stack. ``urls_so_far`` is the cumulative count of
    distinct URLs across those volumes and this one.
    """

    spark: SparkSession
    name: str
    path: str
    sources: frozenset[Source]
    below: list[str]
    records: int
    buckets: int
    urls_so_far: int

    @classmethod
    def open(cls, folder: DataFolder, name: str) -> "_Volume":
        path = filesystem.resolve_read_path(
            folder.spark, f"{_ledger_path(folder)}/{name}"
        )
        metadata = json.loads(filesystem.read_text(folder.spark, f"{path}/volume.json"))
        metadata["sources"] = frozenset(map(Source._make, metadata["sources"]))
        return cls(folder.spark, name, path, **metadata)

    def files(self) -> DataFrame:
        return self.spark.read.schema(_FILES_SCHEMA).parquet(
            filesystem.literal(f"{self.path}/files")
        )

    def sift(self, keys_df: DataFrame, how: str) -> DataFrame:
        """Join one column, ``url`` or ``comp_id``, to the stored keys without shuffling those."""
        (join_key,) = keys_df.columns
        stored_df = read_keys(
            self.spark, f"{self.path}/{join_key}", join_key, self.buckets
        )
        return keys_df.repartition(self.buckets, join_key).join(
            stored_df, join_key, how
        )


@dataclass(frozen=True)
class FolderSnapshot:
    """A point-in-time view of a folder: its valid volumes and its unindexed (``loose``) files."""

    folder: DataFolder
    volumes: list[_Volume]
    loose_sources: frozenset[Source]
    loose: DataFrame
    next_volume: str

    @property
    def files(self) -> DataFrame:
        """All result files as a parsed table whose records contain only their URL."""
        volume_dfs = [volume.files() for volume in self.volumes]
        return reduce(DataFrame.unionByName, volume_dfs, self.loose).drop("source")

    def ids_for(self, df: DataFrame, url: str = "url") -> DataFrame:
        """Return collected competition IDs (``comp_id``): at least all matching ``df``'s URLs."""
        lookup_ids_df = (
            df.select(competition_id(url).alias("comp_id")).dropna().distinct()
        )
        matched_dfs = [
            volume.sift(lookup_ids_df, "left_semi") for volume in self.volumes
        ]
        return reduce(DataFrame.union, matched_dfs, get_collected_ids(self.loose))

    def url_count(self) -> DataFrame:
        """Return a single row with the number of distinct collected URLs in ``urls``."""
        return _count_urls(self.loose, self.volumes)

    def remember(self) -> None:
        """Add any unindexed sources to the ledger, unless it has advanced since this snapshot."""
        spark = self.folder.spark
        path = f"{_ledger_path(self.folder)}/{self.next_volume}"
        if not self.loose_sources or filesystem.find_committed_path(spark, path):
            return
        files_df = self.loose.filter(col("source").isNotNull())
        sources = self.loose_sources
        cumulative_url_count = _count_urls(files_df, self.volumes).first()["urls"]
        record_count = explode_records(files_df).count()
        older_volumes = list(self.volumes)
        while older_volumes and older_volumes[-1].records <= 2 * record_count + 2:
            to_merge = older_volumes.pop()
            files_df = files_df.unionByName(to_merge.files())
            sources = sources | to_merge.sources
            record_count += to_merge.records
        metadata = {
            "sources": sorted(sources),
            "below": [volume.name for volume in older_volumes],
            "records": record_count,
            "buckets": choose_bucket_count(spark, record_count),
            "urls_so_far": cumulative_url_count,
        }
        keys_df = explode_records(files_df).withColumn("comp_id", competition_id("url"))
        with filesystem.publishing(spark, path) as volume_path:
            files_df.write.parquet(f"{volume_path}/files")
            for column in ("url", "comp_id"):
                write_keys(
                    keys_df.select(column),
                    f"{volume_path}/{column}",
                    metadata["buckets"],
                )
            filesystem.write_text(
                spark, f"{volume_path}/volume.json", json.dumps(metadata)
            )


def snapshot_folder(
    folder: DataFolder, ignoring: Collection[str] = ()
) -> FolderSnapshot:
    """Snapshot the folder, excluding the named runs. Only new or changed sources are parsed."""
    current_sources = set(folder.sources(ignoring))
    volume_names, volumes = (
        filesystem.list_committed_names(folder.spark, _ledger_path(folder)),
        [],
    )
    if volume_names:
        latest_volume = _Volume.open(folder, volume_names[-1])
        volumes = [
            *(_Volume.open(folder, name) for name in latest_volume.below),
            latest_volume,
        ]
    valid_volumes = list(
        takewhile(lambda volume: volume.sources <= current_sources, volumes)
    )

    unindexed_df = folder.parse_imported(keys_only=True).withColumn(
        "source", lit(None).cast("string")
    )
    if new_sources := sorted(
        current_sources.difference(*(volume.sources for volume in volumes))
    ):
        name = substring_index("file_name", "/", 1)
        unindexed_df = unindexed_df.unionByName(
            folder.parse(new_sources, keys_only=True).withColumn("source", name)
        )
    for volume in volumes[len(valid_volumes) :]:
        unchanged = [source.name for source in volume.sources & current_sources]
        unindexed_df = unindexed_df.unionByName(
            volume.files().filter(is_in_strings("source", unchanged))
        )
    # Record offsets within a file are not needed here, and computing them would require a shuffle.
    unindexed_df = materialize(
        unindexed_df.withColumn("records_before", lit(0)), "collected"
    )
    unindexed_sources = frozenset(
        current_sources.difference(*(volume.sources for volume in valid_volumes))
    )
    next_number = int(volume_names[-1]) + 1 if volume_names else 0
    return FolderSnapshot(
        folder, valid_volumes, unindexed_sources, unindexed_df, f"{next_number:010d}"
    )


def _ledger_path(folder: DataFolder) -> str:
    return f"{folder.path}/{INDEX_FOLDER}/ledger"


def _count_urls(files_df: DataFrame, volumes: list[_Volume]) -> DataFrame:
    urls_df = explode_records(files_df).select("url").dropna().distinct()
    for volume in volumes:
        urls_df = volume.sift(urls_df, "left_anti")
    return urls_df.agg(
        (count("*") + (volumes[-1].urls_so_far if volumes else 0)).alias("urls")
    )

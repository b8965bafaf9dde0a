"""Recover data from corrupt result files and listing responses.

All other jobs drop a corrupt document entirely. Most corruption is a truncated write or download,
though, which leaves a valid prefix. Recovering it avoids requesting the data from the site again,
and preserves competitions that are no longer listed. Everything after the first error is discarded.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from scentboard.functions.urls import competition_id, merge_key
from scentboard.operators import listings
from scentboard.operators.listings import Site
from scentboard.schemas import RECORD_COLUMNS
from scentboard.sources import result_files
from scentboard.sources.data_folder import DataFolder, run_name
from scentboard.sources.ledger import snapshot_folder
from scentboard.sources.result_files import RESULTS_PREFIX, explode_records
from scentboard.sources.scratch import discarding_intermediates, materialize

_ORIGIN_FIELDS = "salvaged_from string, record_no int"


def salvage_records(folder: DataFolder, run_at: datetime) -> DataFrame:
    """Save the complete records of unreadable JSON array files as a run, and read them back.

    Only records with a url whose competition is missing from the folder's readable data are saved,
    each from the earliest file that contains it, so a rerun saves nothing. The corrupt files are
    not modified. They may be of any size, since large ones are read in chunks.
    """
    name = run_name(RESULTS_PREFIX, run_at)
    key = merge_key("url").alias("merge_key")
    with discarding_intermediates(folder.spark):
        files = snapshot_folder(folder).files
        damaged_files = folder.parse_damaged(result_files.unreadable(files))
        recovered = explode_records(damaged_files).dropna(subset="url")
        record = struct(
            *RECORD_COLUMNS, col("file_name").alias("salvaged_from"), "record_no"
        )
        first_record = min_by(
            record, struct("written_at", "file_name", "record_no")
        ).alias("record")
        existing_keys = explode_records(files).select(key).distinct()
        new_records = (
            recovered.groupBy(key)
            .agg(first_record)
            .join(existing_keys, "merge_key", "left_anti")
        )
        new_records = materialize(new_records.select("record.*"), "salvaged")
        if new_records.isEmpty():
            return folder.read_records([], _ORIGIN_FIELDS)
        folder.save_records(new_records, name)
    return folder.read_records([name], _ORIGIN_FIELDS)


def find_salvageable_links(responses: DataFrame, site: Site = Site()) -> DataFrame:
    """Return the competition links ``Site.salvage`` adds: those only in corrupt responses."""
    requested = listings.deduplicate_responses(
        listings.filter_requested_responses(responses, site)
    )
    parsed = materialize(
        listings.parse_listings(requested, replace(site, salvage=True)), "listings"
    )
    is_valid = col("outcome") == "ok"
    valid_links, salvaged_links = (
        listings.explode_links(parsed.filter(condition))
        for condition in (is_valid, ~is_valid)
    )
    listed_ids = valid_links.select(competition_id("url").alias("comp_id")).distinct()
    return listings.filter_uncollected(salvaged_links, listed_ids).dropna(
        subset="comp_id"
    )

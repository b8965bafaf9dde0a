"""Load a single data set from the data folder by name."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, struct

from scentboard.sources import result_files
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

LOADED = "loaded"
UNREADABLE = "unreadable"
NOT_FOUND = "not_found"


@dataclass(frozen=True)
class DataSet:
    """A load result. ``records`` and ``record_count`` are set only if ``status`` is ``LOADED``.

    Each record's ``record_id`` is a struct of its ``file_name`` and ``record_no``.
    """

    status: str
    record_count: int | None = None
    records: DataFrame | None = None


def open_data_set(folder: DataFolder, name: str) -> DataSet:
    """Load a run, snapshot, sample or JSON array file of any name; never return partial data."""
    if (parsed := folder.parsed_data_set(name)) is None:
        log.warning("There is no data set %s in %s", name, folder.path)
        return DataSet(NOT_FOUND)
    parsed, metrics = materialize_with_metrics(
        parsed,
        "data-set",
        records=F.sum(array_size("records")),
        flaws=count_if(col("records").isNull()),
    )
    if metrics["flaws"]:
        log.warning("The data set %s in %s is unreadable", name, folder.path)
        return DataSet(UNREADABLE)
    record_id = struct("file_name", "record_no")
    records = result_files.explode_records(parsed).withColumn("record_id", record_id)
    return DataSet(LOADED, metrics["records"] or 0, records)

"""Log summaries of skipped input. The jobs also return the full lists as DataFrames."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

log = logging.getLogger("scentboard.jobs")


def log_skipped(item_type: str, reason: str, count: int, example: object) -> None:
    """Warn about ``count`` skipped items, if there are any."""
    if count:
        log.warning("Skipped %d %s (%s), such as %s", count, item_type, reason, example)


def report_skipped(
    skipped_df: DataFrame, item_type: str, example_column: str, reason: Column
) -> None:
    """Log one warning per skip reason, with the row count and a value from ``example_column``."""
    counts_by_reason = skipped_df.groupBy(reason.alias("reason")).agg(
        F.count("*"), F.min(example_column)
    )
    for reason_text, count, example in sorted(counts_by_reason.collect()):
        log_skipped(item_type, reason_text, count, example)


def report_unreadable(files: DataFrame) -> None:
    """Warn about unreadable result files."""
    report_skipped(files, "result files", "file_name", lit("unreadable"))

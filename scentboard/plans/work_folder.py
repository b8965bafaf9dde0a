"""Working data folder for the predefined queries."""

from pyspark.sql import SparkSession

from scentboard.sources.data_folder import DataFolder
from scentboard.sources.inputs import read_table
from scentboard.sources.scratch import new_work_folder


def create_data_folder(
    spark: SparkSession, tables_dir: str | None = None
) -> DataFolder:
    """Create a data folder, either empty or with the ``result_files`` table as its history."""
    history = read_table(spark, tables_dir, "result_files") if tables_dir else None
    return DataFolder(spark, new_work_folder(spark, "data"), history)

"""Inspect the shuffles in a job's physical plans."""

import re
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def get_shuffles(df: DataFrame) -> list[tuple[set[str], int]]:
    """Return the input columns and partition count of each hash-partitioned shuffle in the plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_pattern = r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(.*?, (\d+)\), "
    return [
        (set(re.findall(r"(\w+)#", columns)), int(num_partitions))
        for columns, num_partitions in re.findall(exchange_pattern, plan)
    ]


@contextmanager
def recording_shuffles():
    """Yield a list that collects ``get_shuffles`` results for every Parquet write in the block."""
    shuffles = []
    write_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        shuffles.extend(get_shuffles(writer._df))
        write_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles

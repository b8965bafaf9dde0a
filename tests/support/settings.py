"""Context managers for temporary Spark configuration overrides and fault injection."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from scentboard.operators import ordered
from scentboard.sources import filesystem


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    """Apply Spark settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def as_on_a_cluster(spark: SparkSession):
    """Force large-data code paths on small inputs: many partitions and slices, no auto-broadcast."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings), mock.patch.object(ordered, "WINDOW_ROWS", 2):
        yield


@contextmanager
def stopping_before_a_mark(in_path: str = ""):
    """Interrupt a write after its data files are written but before its completion marker."""
    mark_finished = filesystem.mark_finished

    def interrupt_or_mark_finished(spark, path):
        if in_path in path:
            raise InterruptedError(path)
        mark_finished(spark, path)

    with mock.patch.object(filesystem, "mark_finished", interrupt_or_mark_finished):
        with pytest.raises(InterruptedError):
            yield

"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # HTML compresses tenfold in a shuffle and is slow to parse, so the 1 MB default would
    # coalesce a nightly batch of pages into too few partitions to use the available cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Pages and files can be megabytes each; the default batch of 4096 rows can exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording a Python call site for every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat their plans. Generated code is reused only within one
    # class loader, and a single job exceeds the default codegen cache size of 100 classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("scentboard")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()

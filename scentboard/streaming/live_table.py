"""Shared streaming utilities: row deduplication and exactly-once micro-batch writes."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scentboard.sources.scratch import discarding_intermediates
from scentboard.sources.table import Table

# State is unbounded without a watermark, so store it on disk unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """Running queries and their output; ``read()`` returns it as of the last committed batch."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Await termination and return the output; queries with no interval end once caught up."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries; an interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. In update mode it emits the rows of the current batch. A row
    is new if all its occurrences share one batch timestamp, which is preserved across restarts.
    """
    return (
        stream.withColumn("arrived_at", current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at")
        )
        .filter(col("first_at") == col("last_at"))
        .drop("first_at", "last_at")
    )


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set defaults for unset keys while a query starts and clones the session."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_table_stream(
    stream: DataFrame,
    table: Table,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> LiveTable:
    """Apply ``transform`` or the table's ``combine`` to each micro-batch and upsert the result.

    The batch ID is used as the commit version, so replaying a batch after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.version()
        if batch_id == version + 1:
            with discarding_intermediates(table.spark):
                table.upsert((transform or table.combine)(batch_df), batch_id)
        elif batch_id == version:
            # Already committed, but Spark only saves the streaming state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"batch {batch_id} does not follow version {version} of the table"
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
    with _default_settings(stream.sparkSession, STATE_SETTINGS):
        return LiveTable(
            [start(writer, f"{table.folder}/checkpoint", interval)], table.read
        )

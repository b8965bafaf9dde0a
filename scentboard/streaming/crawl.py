"""Streaming jobs that track a crawl and tolerate late, duplicate and out-of-order fetches."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from scentboard import schemas
from scentboard.functions.dates import trunc_to_utc_hour
from scentboard.functions.urls import competition_id
from scentboard.operators import listings
from scentboard.operators.fetches import (
    MIN_ERROR_STATUS,
    current_fetches,
    is_successful_fetch,
)
from scentboard.operators.listings import Site
from scentboard.operators.selection import drop_null_measures
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.table import Table
from scentboard.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    start_table_stream,
)

THROTTLED_STATUS = 429


def start_crawl_queue_stream(
    responses: DataFrame,
    collected_ids: DataFrame,
    table_dir: str,
    site: Site = Site(),
    interval: str | None = None,
) -> LiveTable:
    """Maintain one row per listed competition ID that is not in ``collected_ids``.

    Each row holds the ID's first listing and its total count of ``listings``. The table stores
    every listed ID and excludes collected IDs at read time, so micro-batches never scan them.
    """
    listing_columns = ["first_listed_at", "fetch_id", "link_no", "url", "link_text"]
    schema = (
        "comp_id string, first_listed_at timestamp, fetch_id bigint, link_no int, url string, "
        "link_text string, listings bigint"
    )
    links = listings.explode_links(
        listings.parse_listings(
            listings.filter_requested_responses(responses, site), site
        )
    )
    keyed_links = links.withColumnRenamed("fetched_at", "first_listed_at").select(
        competition_id("url").alias("comp_id"), *listing_columns
    )

    def aggregate_listings(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("comp_id")
            .agg(
                F.min(struct(*listing_columns)).alias("first"),
                F.sum("listings").alias("listings"),
            )
            .select("comp_id", "first.*", "listings")
        )

    def read_queue() -> DataFrame:
        return table.read().join(collected_ids, "comp_id", "left_anti")

    table = Table(
        responses.sparkSession, table_dir, schema, ["comp_id"], aggregate_listings
    )
    new_links = deduplicate_stream(
        drop_null_measures(keyed_links, "comp_id")
    ).withColumn("listings", lit(1))
    return replace(start_table_stream(new_links, table, interval), read=read_queue)


def start_current_pages_stream(
    fetches: DataFrame, table_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain each URL's current fetch and markup; an older fetch never replaces a newer one."""
    table = Table(
        fetches.sparkSession,
        table_dir,
        schemas.PAGE_FETCH_SCHEMA,
        ["url"],
        current_fetches,
    )
    return start_table_stream(fetches, table, interval)


def start_readiness_stream(
    fetches: DataFrame, records: DataFrame, table_dir: str, interval: str | None = None
) -> LiveTable:
    """Track how many sub-pages of each pending record have been fetched and when all were ready.

    The table stores each URL's first successful fetch; records are joined to it at read time.
    """

    def get_earliest_fetches(df: DataFrame) -> DataFrame:
        return df.groupBy("url").agg(F.min("fetched_at").alias("fetched_at"))

    def read_readiness() -> DataFrame:
        urls = explode(array_distinct(array_compact("subpages.url"))).alias("url")
        expected_count = count("*")
        fetched_count = count("fetched_at")
        return (
            skew_safe_join(
                records.select("record_id", urls), table.read(), "url", how="left"
            )
            .groupBy("record_id")
            .agg(
                expected_count.alias("expected"),
                fetched_count.alias("arrived"),
                when(fetched_count == expected_count, F.max("fetched_at")).alias(
                    "ready_at"
                ),
            )
        )

    successful_fetches = fetches.filter(is_successful_fetch()).select(
        "url", "fetched_at"
    )
    table = Table(
        fetches.sparkSession,
        table_dir,
        successful_fetches.schema.toDDL(),
        ["url"],
        get_earliest_fetches,
    )
    return replace(
        start_table_stream(successful_fetches, table, interval), read=read_readiness
    )


def start_fetch_health_stream(
    fetches_by_kind: dict[str, DataFrame], table_dir: str, interval: str | None = None
) -> LiveTable:
    """Count fetches and failures per page kind and UTC event-time hour, including late fetches."""
    status = col("http_status")
    metric_conditions = {
        "fetches": lit(True),
        "no_answer": status.isNull(),
        "http_errors": status >= MIN_ERROR_STATUS,
        "throttled": status == THROTTLED_STATUS,
    }
    key_columns = ["page_kind", "hour_start"]
    metrics_ddl = ", ".join(f"{name} bigint" for name in metric_conditions)
    schema = (
        f"page_kind string, hour_start timestamp, {metrics_ddl}, failure_share double"
    )

    def to_indicator(condition: Column) -> Column:
        return when(condition, 1).otherwise(0)

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*key_columns).agg(
            *[F.sum(name).alias(name) for name in metric_conditions]
        )
        failures = col("no_answer") + col("http_errors")
        return totals.withColumn("failure_share", failures / col("fetches"))

    hour_start = trunc_to_utc_hour("fetched_at").alias("hour_start")
    labelled_streams = [
        fetches.select(lit(kind).alias("page_kind"), "fetch_id", hour_start, status)
        for kind, fetches in fetches_by_kind.items()
    ]
    fetch_metrics = deduplicate_stream(
        reduce(DataFrame.union, labelled_streams)
    ).select(
        *key_columns,
        *[
            to_indicator(condition).alias(name)
            for name, condition in metric_conditions.items()
        ],
    )
    table = Table(
        fetch_metrics.sparkSession, table_dir, schema, key_columns, aggregate_metrics
    )
    return start_table_stream(fetch_metrics, table, interval)

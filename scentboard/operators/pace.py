"""Sessionize fetch logs into crawls and check that each crawl respected its politeness delays.

All fetches form one timeline, which is never loaded into a single task. Crawls are derived from the
first and last fetch in each time bucket. Gaps and medians use running aggregates over range
partitions (see ``ordered``).
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from scentboard.operators.ordered import with_previous_value, with_running_total
from scentboard.operators.performance import compute_exact_median
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import materialize, materialize_tidily

# The collector's delay between consecutive requests, by page kind.
CRAWL_DELAYS = {
    "listing": timedelta(seconds=2),
    "competition": timedelta(seconds=2),
    "result": timedelta(seconds=0.5),
}
MAX_IDLE_GAP = timedelta(minutes=30)

_MICROSECOND = timedelta(microseconds=1)


def pace_audit(
    logs: Mapping[str, DataFrame],
    delays: Mapping[str, timedelta] = CRAWL_DELAYS,
    max_idle_gap: timedelta = MAX_IDLE_GAP,
) -> DataFrame:
    """Return the fetch count, delay violations and median gap per crawl and page kind in ``logs``.

    A crawl ends when no fetch of any kind follows within ``max_idle_gap``. A gap is the time between
    consecutive fetches of the same kind in a crawl, and ``too_soon`` counts gaps shorter than that
    kind's delay. Failed fetches are included, and redelivered fetches are deduplicated.
    """
    fetched_at_micros = unix_micros("fetched_at").alias("at")
    group_cols = ["crawl_start", "page_kind"]
    log_dfs = [
        logs[kind].select(lit(kind).alias("page_kind"), "fetch_id", fetched_at_micros)
        for kind in logs
    ]
    delay_by_kind = map_from_arrays(
        lit(list(logs)), lit([delays[k] // _MICROSECOND for k in logs])
    )
    time_bucket = col("at") - pmod("at", lit(max_idle_gap // _MICROSECOND + 1))

    def compute_audit() -> DataFrame:
        deduplicated_df = reduce(DataFrame.union, log_dfs).distinct()
        fetches_df = materialize(
            deduplicated_df.withColumn("slot", time_bucket), "fetch-times"
        )
        lagged_df = with_previous_value(
            fetches_df, ["page_kind"], ["at", "fetch_id"], "at", "before"
        )
        gap = when(col("before") >= col("crawl_start"), col("at") - col("before"))
        sessionized_df = skew_safe_join(
            lagged_df, _sessionize_slots(fetches_df, max_idle_gap), "slot"
        )
        gaps_df = materialize(
            sessionized_df.select(*group_cols, "crawl_end", gap.alias("gap")), "gaps"
        )
        counts_df = gaps_df.groupBy(*group_cols, "crawl_end").agg(
            count("*").alias("fetches"),
            count_if(col("gap") < delay_by_kind[col("page_kind")]).alias("too_soon"),
        )
        return counts_df.join(
            compute_exact_median(gaps_df, group_cols, "gap"), group_cols, "left"
        ).select(
            timestamp_micros("crawl_start").alias("crawl_start"),
            "page_kind",
            timestamp_micros("crawl_end").alias("crawl_end"),
            "fetches",
            "too_soon",
            (col("median") / 1_000_000).alias("median_gap_seconds"),
        )

    return materialize_tidily(log_dfs[0].sparkSession, "pace-audit", compute_audit)


def _sessionize_slots(fetches_df: DataFrame, max_idle_gap: timedelta) -> DataFrame:
    """Map each non-empty time bucket (``slot``) to a crawl. A bucket is too short to span two."""
    bucket_bounds_df = fetches_df.groupBy("slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    buckets_df = with_previous_value(
        materialize(bucket_bounds_df, "slots"), [], ["slot"], "last", "before"
    )
    is_same_crawl = col("first") - col("before") <= max_idle_gap // _MICROSECOND
    numbered_df = with_running_total(
        buckets_df, [], ["slot"], when(is_same_crawl, 0).otherwise(1), "crawl_no"
    )
    crawl_bounds = F.min("first").alias("crawl_start"), F.max("last").alias("crawl_end")
    crawls_df = numbered_df.groupBy("crawl_no").agg(*crawl_bounds)
    return skew_safe_join(numbered_df, crawls_df, "crawl_no").select(
        "slot", "crawl_start", "crawl_end"
    )

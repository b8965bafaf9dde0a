"""Detect periods during which a listing could not be read.

A listing without a body yields no links, just like a year without new competitions, so failures can
go unnoticed for weeks. An *outage* is a run of consecutive failed responses for one request key
(year and list type). It ends with the next response that has a body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    sort_array,
    when,
)

from scentboard.functions.arrays import size_of
from scentboard.functions.listing_page import extract_competition_links
from scentboard.operators.fetches import MIN_ERROR_STATUS, RECENCY_COLUMNS
from scentboard.operators.listings import (
    Site,
    filter_requested_responses,
    unwrap_responses,
)
from scentboard.operators.ordered import with_running_total

MIN_SERVER_ERROR_STATUS = 500

_REQUEST_KEY = ("list_year", "list_type")


def classify_failures(responses_df: DataFrame, site: Site = Site()) -> DataFrame:
    """Return deduplicated responses with a failure ``cause``, which is null if there is a body.

    The cause is the first match among ``no_answer``, ``server_error``, ``refused``, ``empty``,
    ``markup`` (a page instead of JSON), ``bad_json`` and ``no_body``. ``salvageable_links`` counts
    the competition links before the parse error in malformed JSON. Response text is never shuffled.
    """
    unwrapped_df = unwrap_responses(
        responses_df, salvage=True, keep=[_pre_parse_failure_cause().alias("evident")]
    )
    outcome = col("outcome")
    links = extract_competition_links(col("body"), site.base_url, site.link_keywords)
    return unwrapped_df.select(
        *_REQUEST_KEY,
        *RECENCY_COLUMNS,
        when(outcome != "ok", coalesce("evident", outcome)).alias("cause"),
        size_of(when(outcome == "bad_json", links)).alias("salvageable_links"),
    ).distinct()


def detect_outages(responses_df: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one row per outage of a requested listing. ``ended_at`` is null for ongoing outages.

    ``failures`` counts the failed fetches from ``began_at`` to ``last_failed_at``, and ``causes``
    lists their causes alphabetically (see ``classify_failures``). Responses are ordered by fetch
    time, then id, regardless of late or duplicate delivery. A request may have any number of them.
    """
    is_success = col("cause").isNull()
    classified_df = classify_failures(
        filter_requested_responses(responses_df, site), site
    )
    success_flag = is_success.cast("int")
    cumulative_df = with_running_total(
        classified_df, _REQUEST_KEY, RECENCY_COLUMNS, success_flag, "sound_so_far"
    )
    # Gaps and islands: an outage's failures and its recovery share the same count of prior successes.
    grouped = cumulative_df.groupBy(
        *_REQUEST_KEY, (col("sound_so_far") - success_flag).alias("series")
    )
    failed_at = when(~is_success, col("fetched_at"))
    summary_df = grouped.agg(
        F.min(failed_at).alias("began_at"),
        F.max(failed_at).alias("last_failed_at"),
        F.max(when(is_success, col("fetched_at"))).alias("ended_at"),
        count("cause").alias("failures"),
        array_join(sort_array(collect_set("cause")), ", ").alias("causes"),
        F.sum("salvageable_links").alias("salvageable_links"),
    )
    return summary_df.filter(col("failures") > 0).drop("series")


def _pre_parse_failure_cause() -> Column:
    """Return the failure cause if it can be determined without parsing the response."""
    status = col("http_status")
    text = col("response_text")
    return (
        when(status.isNull(), "no_answer")
        .when(status >= MIN_SERVER_ERROR_STATUS, "server_error")
        .when(status >= MIN_ERROR_STATUS, "refused")
        .when(text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(text.rlike(r"\A[ \t\r\n]*+<"), "markup")
    )

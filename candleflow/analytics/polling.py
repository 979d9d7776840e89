"""Poller health metrics: request load on the exchange and stall detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.defaults import DELAY_SECONDS
from candleflow.functions.times import MILLIS_PER_SECOND, MINUTE, period_start
from candleflow.operators.pages import HTTP_OK, HTTP_RATE_LIMITED, flag_answered_polls
from candleflow.operators.series import Series
from candleflow.workspace import materialize

# The exchange's request weight limit per minute, and the threshold at which a poller should pause.
WEIGHT_LIMIT = 1_200
WEIGHT_WARNING = 1_000


def request_load(
    pages: DataFrame,
    request_weight: int = 1,
    warning_threshold: int = WEIGHT_WARNING,
    limit: int = WEIGHT_LIMIT,
) -> DataFrame:
    """Compare each minute's requests with the rate limit, without reading payloads.

    ``budget`` is ``exceeded`` if the total weight is above ``limit``. Otherwise, a minute with
    rate-limited responses is ``throttled``: requests weigh more than assumed, or another client
    shares the IP address. Other minutes are ``tight`` at or above ``warning_threshold``, else ``ok``.
    """
    status = F.col("http_status")
    total_weight = F.count("*") * request_weight
    rate_limited_count = F.count_if(status.isin(*HTTP_RATE_LIMITED))
    budget_status = F.when(total_weight > limit, "exceeded").when(
        rate_limited_count > 0, "throttled"
    )
    budget_status = budget_status.when(
        total_weight >= warning_threshold, "tight"
    ).otherwise("ok")
    minute_start = period_start(F.timestamp_millis("ingest_time"), MINUTE).alias(
        "minute_start"
    )
    return pages.groupBy(minute_start).agg(
        F.count("*").alias("requests"),
        F.count_if(status == HTTP_OK).alias("answered"),
        rate_limited_count.alias("rate_limited"),
        budget_status.alias("budget"),
    )


def find_stalls(pages: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Find gaps longer than ``delay_seconds`` in which a symbol received no valid response.

    A stall starts at ``since``, the symbol's previous valid response or, failing that, its first
    poll. It ends at ``until``, the response on ``page_id``. For an ongoing stall, ``page_id`` is
    null and ``until`` is the feed's latest poll. All symbols share one watermark, so the other
    symbols close a stalled symbol's windows and these periods need a backfill.
    """
    polls = materialize(flag_answered_polls(pages), "polls")
    ingest_time = F.col("ingest_time")
    answered_at = F.when(F.col("answered"), F.col("ingest_time"))
    # The maximum of this key is the latest valid response or, if there is none, the earliest poll.
    stall_start_key = F.struct(
        "answered", F.coalesce(answered_at, -ingest_time), ingest_time
    )
    closed_gaps = (
        Series.by_counter(polls, order="page_id")
        .max_before(stall_start_key, "before")
        .filter("answered")
        .selectExpr(
            "symbol", "page_id", "before.ingest_time AS since", "ingest_time AS until"
        )
    )
    open_gaps = polls.groupBy("symbol").agg(F.max(stall_start_key).alias("last"))
    latest_poll_time = polls.agg(F.max(ingest_time)).scalar()
    return (
        closed_gaps.union(
            open_gaps.select(
                "symbol", F.lit(None), "last.ingest_time", latest_poll_time
            )
        )
        .withColumn("stall_ms", F.col("until") - F.col("since"))
        .filter(F.col("stall_ms") > delay_seconds * MILLIS_PER_SECOND)
    )

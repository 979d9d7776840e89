"""Parse paginated exchange API responses into typed trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.defaults import TRADES_PER_PAGE
from candleflow.functions.json_values import parse_json_array
from candleflow.functions.reuse import evaluate_once
from candleflow.functions.text import parse_decimal
from candleflow.functions.times import is_plausible_millis
from candleflow.operators.quality import first_failure
from candleflow.operators.trades import TRADE_KEY
from candleflow.schemas import RAW_TRADE, TRADE

HTTP_OK = 200
# 429: too many requests. 418: banned for ignoring 429 responses.
HTTP_RATE_LIMITED = (429, 418)

ELEMENT_KEY = ("page_id", "element_index")


def normalize_pages(pages: DataFrame) -> DataFrame:
    """Explode pages that are JSON arrays of objects into one typed row per element.

    Missing or unparseable fields become null without affecting the rest of the trade.
    """
    well_formed = _parse_payloads(pages).filter(
        (F.size("elements") > 0) & F.forall("elements", F.isnotnull)
    )
    return _explode_elements(well_formed).select(*ELEMENT_KEY, *TRADE.names)


def screen_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page element and one per failed page, with a rejection ``reason``.

    The reason is null for valid trades. Failed pages keep their ``payload`` for inspection.
    """
    parsed = _parse_payloads(pages).withColumn("page_fault", _page_error_reason())
    failed_or_nonempty = parsed.filter(
        "page_fault IS NOT NULL OR size(elements) > 0"
    ).withColumn("payload", F.expr("if(page_fault IS NULL, NULL, payload)"))
    element_error = first_failure(
        trade_id="trade_id IS NOT NULL",
        price="price > 0",
        qty="qty > 0",
        trade_time=is_plausible_millis("trade_time"),
        is_buyer_maker="is_buyer_maker IS NOT NULL",
    )
    reason = F.coalesce("page_fault", element_error).alias("reason")
    return _explode_elements(failed_or_nonempty).select(
        *ELEMENT_KEY, *TRADE.names, "payload", reason
    )


def filter_usable_elements(validated: DataFrame) -> DataFrame:
    """Return the valid trades from :func:`screen_pages` output, including duplicates."""
    return validated.filter("reason IS NULL").select(*ELEMENT_KEY, *TRADE.names)


def deduplicate_page_trades(elements: DataFrame) -> DataFrame:
    """Deduplicate trades, keeping the first occurrence by page id and element index."""
    value_cols = [name for name in TRADE.names if name not in TRADE_KEY]
    earliest = F.min(F.struct(*ELEMENT_KEY, *value_cols)).alias("earliest")
    deduplicated = (
        elements.groupBy(*TRADE_KEY).agg(earliest).select(*TRADE_KEY, "earliest.*")
    )
    return deduplicated.select(*TRADE.names, "page_id")


def count_poll_outcomes(
    pages: DataFrame, page_size: int = TRADES_PER_PAGE
) -> DataFrame:
    """Count polls by symbol and outcome. A ``full`` page means more trades are pending."""
    size = F.array_size("elements")
    fill_status = (
        F.when(size == 0, "empty").when(size >= page_size, "full").otherwise("short")
    )
    outcome = F.coalesce(_page_error_reason(), fill_status).alias("outcome")
    return (
        _parse_payloads(pages)
        .groupBy("symbol", outcome)
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.coalesce(size, F.lit(0))).alias("elements"),
            F.min("ingest_time").alias("first_ingest_time"),
            F.max("ingest_time").alias("last_ingest_time"),
        )
    )


def flag_answered_polls(pages: DataFrame) -> DataFrame:
    """Return poll metadata with ``answered`` set for HTTP 200 responses with a valid JSON array."""
    answered = F.col("elements").isNotNull().alias("answered")
    return _parse_payloads(pages).select("symbol", "page_id", "ingest_time", answered)


def _parse_payloads(pages: DataFrame) -> DataFrame:
    """Parse JSON array payloads into ``elements``, null for failed or malformed responses."""
    response_body = F.expr(f"if(http_status = {HTTP_OK}, payload, NULL)")
    return pages.select(
        "*", evaluate_once(parse_json_array(response_body, RAW_TRADE).alias("elements"))
    )


def _page_error_reason() -> Column:
    return first_failure(
        no_answer="http_status IS NOT NULL",
        rate_limited=f"http_status NOT IN {HTTP_RATE_LIMITED}",
        http_error=f"http_status = {HTTP_OK}",
        malformed="elements IS NOT NULL",
    )


def _explode_elements(parsed: DataFrame) -> DataFrame:
    """Explode ``elements`` into trades. A page with no elements yields null trade fields."""
    fields = evaluate_once(
        F.col("element.a").alias("trade_id"),
        parse_decimal(F.col("element.p")).alias("price"),
        parse_decimal(F.col("element.q")).alias("qty"),
        F.col("element.T").alias("trade_time"),
        F.col("element.m").alias("is_buyer_maker"),
    )
    elements = parsed.select(
        "*", F.posexplode_outer("elements").alias("element_index", "element")
    )
    return elements.select("*", fields).withColumn(
        "quote_qty", F.col("price") * F.col("qty")
    )

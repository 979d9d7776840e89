"""Trade validation and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.numbers import all_positive
from candleflow.functions.times import is_plausible_millis
from candleflow.operators.joins import join_lookup
from candleflow.workspace import materialize

TRADE_KEY = ("symbol", "trade_id")
TRADE_VALUES = ("price", "qty", "quote_qty", "trade_time", "is_buyer_maker")

_VALID_TRADE_CONDITION = f"{all_positive('price', 'qty', 'quote_qty')} AND {is_plausible_millis('trade_time')}"


def with_event_time(trades: DataFrame) -> DataFrame:
    """Add ``event_time``: ``trade_time`` as a timestamp, or null if it is not plausible."""
    event_time = (
        f"if({is_plausible_millis('trade_time')}, timestamp_millis(trade_time), NULL)"
    )
    return trades.withColumn("event_time", F.expr(event_time))


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep rows with finite positive amounts and a plausible timestamp, without deduplicating."""
    return with_event_time(trades.filter(_VALID_TRADE_CONDITION))


def deduplicate_trades(trades: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep the earliest ingested record per trade, computing ``extra_aggs`` over all its records.

    Uses an aggregation instead of a ranking window so that partial aggregation reduces a heavily
    duplicated trade to one row per task before the shuffle. Rows with the same trade key and
    ingest time are assumed to be identical.
    """
    earliest_values = [
        F.expr(f"min_by({name}, ingest_time) AS {name}") for name in TRADE_VALUES
    ]
    ingest_time = F.expr("min(ingest_time) AS ingest_time")
    return trades.groupBy(*TRADE_KEY).agg(*earliest_values, ingest_time, *extra_aggs)


def clean_trades(trades: DataFrame) -> DataFrame:
    """Return valid, deduplicated trades with their ``event_time``.

    Validation runs first, so an invalid record is never kept over a valid duplicate.
    """
    valid_trades = trades.filter(
        f"symbol IS NOT NULL AND trade_id IS NOT NULL AND {_VALID_TRADE_CONDITION}"
    )
    return with_event_time(deduplicate_trades(valid_trades))


def clean_trades_in_id_range(trades: DataFrame, target_trades: DataFrame) -> DataFrame:
    """Return the clean trades within each symbol's id range in ``target_trades``.

    A job that needs only one period cannot filter by time before deduplicating, because duplicates
    of a trade may have different timestamps. Filtering by id range retains all duplicates and
    still avoids shuffling the rest of the archive.
    """
    id_ranges = target_trades.groupBy("symbol").agg(
        F.min("trade_id").alias("_lowest"), F.max("trade_id").alias("_highest")
    )
    with_bounds = join_lookup(trades, materialize(id_ranges, "id-spans"), "symbol")
    return clean_trades(with_bounds.filter("trade_id BETWEEN _lowest AND _highest"))


def summarize_duplicates(trades: DataFrame) -> DataFrame:
    """Return each trade's earliest record, valid or not, with ``copies`` and ``conflicting``."""
    # xxhash64 skips nulls, so hash a null indicator after each value.
    fingerprint = (
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in TRADE_VALUES)})"
    )
    return deduplicate_trades(
        trades.withColumn("_fingerprint", F.expr(fingerprint)),
        F.expr("count(*) AS copies"),
        F.expr("min(_fingerprint) != max(_fingerprint) AS conflicting"),
    )

"""Watchlist parsing and symbol filtering."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.text import parse_symbol_list


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return one row per ``list_name`` and normalized ``symbol``."""
    symbol = F.explode(parse_symbol_list(F.col("symbol_list"))).alias("symbol")
    return watchlists.select("list_name", symbol)


def get_watchlist_symbols(watchlists: DataFrame, list_name: str) -> list[str]:
    """Return a watchlist's normalized symbols, or an empty list if it is missing or null.

    Each watchlist is a single config value, so only one row is collected.
    """
    watchlist = watchlists.filter(F.col("list_name") == list_name)
    row = watchlist.select(parse_symbol_list(F.col("symbol_list"))).first()
    return (row and row[0]) or []


def parse_symbols(spark: SparkSession, symbol_list: str | None) -> list[str] | None:
    """Parse a string, such as a CLI option, into normalized symbols. Return None if it is None."""
    if symbol_list is None:
        return None
    return spark.range(1).select(parse_symbol_list(F.lit(symbol_list))).first()[0]


def filter_by_symbols(df: DataFrame, symbols: Collection[str] | None) -> DataFrame:
    """Keep rows that exactly match one of ``symbols``, or all rows if ``symbols`` is None."""
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def count_watchlist_matches(entries: DataFrame, trades: DataFrame) -> DataFrame:
    """Count the trade rows matching each watchlist entry. Zero may indicate a mistyped symbol."""
    symbol_stats = trades.groupBy("symbol").agg(
        F.count("*").alias("trade_rows"),
        F.min("trade_id").alias("first_trade_id"),
        F.max("trade_id").alias("last_trade_id"),
    )
    entry_stats = entries.join(symbol_stats, "symbol", "left").fillna({"trade_rows": 0})
    return entry_stats.select("list_name", *symbol_stats.columns)

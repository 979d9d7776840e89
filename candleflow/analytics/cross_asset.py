"""Cross-market analytics: conversion to the home asset and cross-rate consistency checks.

The inputs are the output of ``filter_usable_candles`` and the markets table.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.defaults import HOME_ASSET
from candleflow.functions.numbers import floor_to
from candleflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    utc_date,
)
from candleflow.operators.joins import join_lookup
from candleflow.operators.series import with_bounded_window_columns
from candleflow.schemas import CANDLE_KEY
from candleflow.workspace import materialize


def resolve_rate_symbols(markets: DataFrame, home_asset: str = HOME_ASSET) -> DataFrame:
    """Return each market's ``in_home`` flag (quoted in the home asset) and ``rate_symbol``.

    ``rate_symbol`` is the market that prices its quote asset in the home asset, if there is one.
    """
    is_home_quoted = F.col("quote_asset") == home_asset
    rate_symbols = (
        markets.filter(is_home_quoted & (F.col("base_asset") != home_asset))
        .groupBy(F.col("base_asset").alias("quote_asset"))
        .agg(F.min("symbol").alias("rate_symbol"))
    )
    joined = markets.join(rate_symbols, "quote_asset", "left")
    return joined.select("symbol", is_home_quoted.alias("in_home"), "rate_symbol")


def daily_home_turnover(
    candles: DataFrame,
    markets: DataFrame,
    home_asset: str = HOME_ASSET,
    max_rate_age_seconds: int = MINUTE,
) -> DataFrame:
    """Compute daily turnover per symbol in the home asset, at each candle's latest valid rate.

    A rate is valid until it is superseded or becomes stale. Each validity interval is exploded into
    the short time buckets it overlaps, which turns the as-of join into an equi-join.
    """
    routes = materialize(resolve_rate_symbols(markets, home_asset), "home-markets")
    start_micros = F.unix_micros("window_start")
    bucket_size = max_rate_age_seconds * MICROS_PER_SECOND
    rate_symbols = routes.select(F.col("rate_symbol").alias("symbol"))
    rate_intervals = with_bounded_window_columns(
        join_lookup(candles, rate_symbols, "symbol", "semi"),
        lambda window: {
            "until": F.least(
                F.lead(start_micros).over(window) - 1, start_micros + bucket_size
            )
        },
        ahead_seconds=max_rate_age_seconds,
    )
    buckets = F.sequence(
        floor_to(start_micros, bucket_size),
        floor_to(F.col("until"), bucket_size),
        F.lit(bucket_size),
    )
    rates = rate_intervals.select(
        F.col("symbol").alias("source"),
        F.explode(buckets).alias("period"),
        start_micros.alias("since"),
        "until",
        F.col("last_price").alias("rate"),
    )
    join_conditions = [
        F.col("rate_symbol") == F.col("source"),
        floor_to(start_micros, bucket_size) == F.col("period"),
        start_micros.between(F.col("since"), F.col("until")),
    ]
    rate = F.when(F.col("in_home"), 1.0).otherwise(F.col("rate"))
    return (
        join_lookup(candles, routes, "symbol", "left")
        .join(rates, join_conditions, "left")
        .groupBy("symbol", utc_date("window_start").alias("trade_date"))
        .agg(
            F.count(rate).alias("priced_candles"),
            F.count_if(rate.isNull()).alias("unpriced_candles"),
            F.sum(F.col("quote_volume") * rate).alias("home_turnover"),
        )
    )


def find_market_triangles(markets: DataFrame) -> DataFrame:
    """Find each cross pair A/B and the legs A/C and B/C that imply its price; C is ``via_asset``."""
    pairs = markets.select("symbol", "base_asset", "quote_asset").filter(
        "base_asset != quote_asset"
    )
    return (
        pairs.join(pairs.toDF("quote_leg", "quote_asset", "via_asset"), "quote_asset")
        .join(
            pairs.toDF("base_leg", "base_asset", "via_asset"),
            ["base_asset", "via_asset"],
        )
        .select("symbol", "via_asset", "base_leg", "quote_leg")
    )


def triangle_ratios(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate the ratio of each cross pair's price to its implied price by hour; 1 is parity."""
    triangles = materialize(find_market_triangles(markets), "triangles")
    closes = candles.select(*CANDLE_KEY, "last_price")

    def get_leg_prices(leg_col: str) -> DataFrame:
        leg_closes = join_lookup(
            closes, triangles.select(F.col(leg_col).alias("symbol")), "symbol", "semi"
        )
        return leg_closes.select(*closes.columns).toDF(
            leg_col, "window_start", f"{leg_col}_price"
        )

    ratio = F.expr("last_price * quote_leg_price / base_leg_price")
    return (
        join_lookup(closes, triangles, "symbol")
        .join(get_leg_prices("base_leg"), ["base_leg", "window_start"])
        .join(get_leg_prices("quote_leg"), ["quote_leg", "window_start"])
        .groupBy(
            "symbol",
            "via_asset",
            period_start("window_start", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("windows"),
            F.avg(ratio).alias("mean_ratio"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def conversion_routes(
    candles: DataFrame, markets: DataFrame, home_asset: str = HOME_ASSET
) -> DataFrame:
    """Compute each asset's daily value in the home asset via the shortest path of traded markets.

    Runs a breadth-first search over all days at once, with one pass over the daily closes per hop.
    Ties between equally short routes are broken by the smallest symbol of the last market.
    """
    closes = candles.groupBy(
        "symbol", utc_date("window_start").alias("trade_date")
    ).agg(F.max_by("last_price", "window_start").alias("close"))
    bidirectional_edges = closes.join(markets, "symbol").selectExpr(
        "trade_date",
        "symbol AS via_symbol",
        "close",
        """stack(2, base_asset, quote_asset, true, quote_asset, base_asset, false)
           AS (asset, nearer, is_base)""",
    )
    edges = materialize(
        bidirectional_edges.filter(F.col("asset") != home_asset), "asset-links"
    )

    levels: list[DataFrame] = []
    candidates = edges.filter(F.col("nearer") == home_asset).withColumn(
        "nearer_value", F.lit(1.0)
    )
    while True:
        level = materialize(
            _select_best_routes(candidates, len(levels) + 1), "asset-routes"
        )
        levels.append(level)
        visited = reduce(DataFrame.unionByName, levels)
        if level.isEmpty():
            return visited
        frontier = level.selectExpr(
            "trade_date", "asset AS nearer", "home_value AS nearer_value"
        )
        candidates = edges.join(frontier, ["trade_date", "nearer"]).join(
            visited, ["trade_date", "asset"], "anti"
        )


def _select_best_routes(candidates: DataFrame, hops: int) -> DataFrame:
    home_value = F.expr("if(is_base, nearer_value * close, nearer_value / close)")
    return candidates.groupBy("trade_date", "asset").agg(
        F.lit(hops).alias("hops"),
        F.min("via_symbol").alias("via_symbol"),
        F.min_by(home_value, "via_symbol").alias("home_value"),
    )

"""Test candle aggregation, data quality rules and reports against hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F

from candleflow.operators import reports
from candleflow.operators.candles import build_candles, roll_up, with_price_change
from candleflow.operators.quality import (
    candle_rules,
    count_violations,
    with_failed_rules,
)
from candleflow.operators.trades import clean_trades, summarize_duplicates
from candleflow.plans.inputs import read_clean_trades
from candleflow.schemas import CANDLE, TRADE
from tests.building import (
    timestamp_at,
    make_candle,
    make_dataframe,
    epoch_millis_at,
    trade,
)
from tests.comparing import assert_same_rows, values

TRADES = [
    trade("AAA", 1, 0, 100, 1),
    trade("AAA", 3, 1, 104, 1),
    trade("AAA", 2, 1, 98, 2),
    trade("AAA", 4, 4.999, 102, 4),
    trade("AAA", 5, 5, 102, 1),
    trade("AAA", 7, 9, 96, 1),
    trade("AAA", 6, 9, 99, 2),
    trade("BBB", 1, 2, 10, 3),
    trade("BBB", 2, 1.5, 12, 1),
    trade("BBB", 3, 16, 11, 2),
]


@pytest.fixture
def candles(spark):
    return build_candles(clean_trades(make_dataframe(spark, TRADE, TRADES)))


def test_windows_are_half_open_and_open_close_prices_use_trade_id_order(candles):
    assert values(with_price_change(candles), *CANDLE.names, "price_change_pct") == [
        (
            "AAA",
            timestamp_at(0),
            timestamp_at(5),
            4,
            8,
            808,
            101,
            104,
            98,
            100,
            102,
            2.0,
        ),
        (
            "AAA",
            timestamp_at(5),
            timestamp_at(10),
            3,
            4,
            396,
            99,
            102,
            96,
            102,
            96,
            -5.8824,
        ),
        ("BBB", timestamp_at(0), timestamp_at(5), 2, 4, 42, 10.5, 12, 10, 10, 12, 20.0),
        ("BBB", timestamp_at(15), timestamp_at(20), 1, 2, 22, 11, 11, 11, 11, 11, 0.0),
    ]


def test_duplicates_and_row_order_do_not_affect_candles(spark, candles):
    duplicates = [
        {**row, "price": 1.0, "ingest_time": epoch_millis_at(99)} for row in TRADES
    ]
    shuffled_df = make_dataframe(
        spark, TRADE, duplicates + TRADES[::-1] + TRADES
    ).repartition(7)
    assert_same_rows(build_candles(clean_trades(shuffled_df)), candles)


def test_invalid_first_duplicate_is_reported_but_excluded_from_clean_trades(spark):
    rows = [
        trade("AAA", 1, price=None),
        trade("AAA", 1, ingest_time=epoch_millis_at(9)),
    ]
    duplicates_df = make_dataframe(spark, TRADE, rows)
    assert values(clean_trades(duplicates_df), "price") == [100.0]
    assert values(
        summarize_duplicates(duplicates_df), "price", "copies", "conflicting"
    ) == [(None, 2, True)]


def test_duplicates_with_nulls_in_different_columns_conflict(spark):
    first = trade("AAA", 1, price=None, qty=2.0)
    second = trade("AAA", 1, price=2.0, qty=None, ingest_time=epoch_millis_at(9))
    assert values(
        summarize_duplicates(make_dataframe(spark, TRADE, [first, second])),
        "conflicting",
    ) == [True]


def test_aggregation_preserves_total_trade_count_and_volume(spark, data_dirs):
    trades_df = read_clean_trades(spark, str(data_dirs["captured"]))
    totals = (
        build_candles(trades_df, 60).agg(F.sum("trade_count"), F.sum("volume")).first()
    )
    assert tuple(totals) == pytest.approx(
        tuple(trades_df.agg(F.count("*"), F.sum("qty")).first())
    )


def test_summary_weights_candles_equally(spark, candles):
    summary_df = reports.rank_by_activity(
        reports.summarize_symbols(reports.register_view(candles))
    )
    assert values(summary_df, *summary_df.columns) == [
        ("AAA", 2, 7, 100.0, 104, 96, 1204, 1),
        ("BBB", 2, 3, 10.75, 12, 10, 64, 2),
    ]
    assert spark.sql("SELECT count(*) FROM trade_ohlc").first()[0] == 4


def test_summary_rounds_using_decimal_representation(spark):
    summary_df = reports.summarize_symbols(
        make_dataframe(spark, CANDLE, [make_candle("AAA", 0, 1.005)])
    )
    assert values(summary_df, "highest") == [1.01]


def test_most_volatile_ranks_by_absolute_change_and_preserves_sign(candles):
    top_df = reports.most_volatile(candles, 3)
    assert values(top_df, "volatility_rank", "price_change_pct") == [
        (1, 20.0),
        (2, -5.8824),
        (3, 2.0),
    ]


@pytest.mark.parametrize("count", [1, 3, 9])
def test_cutoff_filter_does_not_change_latest_candles(candles, count):
    assert_same_rows(
        reports.get_latest_history_candles(candles, count),
        reports.newest(candles, count),
    )


def test_rollup_rejects_resolutions_that_are_not_multiples(candles):
    with pytest.raises(ValueError, match="multiple"):
        roll_up(candles, (60, 90))


VALIDATION_CASES = [
    ({}, ""),
    ({"trade_count": 0}, "count"),
    ({"volume": 0.0}, "volume"),
    ({"volume": math.nan}, ""),
    ({"vwap": 105.0}, "vwap"),
    ({"vwap": 104.0000000005}, ""),
    ({"vwap": None}, ""),
    ({"first_price": 97.0}, "open"),
    ({"last_price": 104.0000000005}, "close"),
    ({"high": 98.0, "low": 104.0}, "vwap,open,close,extremes"),
    ({"window_end": timestamp_at(6)}, "length"),
    ({"window_end": timestamp_at(5.9)}, ""),
]


@pytest.fixture
def altered(spark):
    rows = [
        {**make_candle(f"{index:02}", 0, high=104.0, low=98.0), **overrides}
        for index, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    return make_dataframe(spark, CANDLE, rows)


def test_validation_reports_expected_failed_rules(altered):
    results = values(
        with_failed_rules(altered, candle_rules()), "symbol", "failed_rules"
    )
    assert [failed_rules for _, failed_rules in results] == [
        failed_rules for _, failed_rules in VALIDATION_CASES
    ]


def test_supports_custom_validation_rules(altered):
    custom_rules = {"busy": "trade_count > 5", "priced": F.col("vwap").isNotNull()}
    report = count_violations(altered, candle_rules(extra=custom_rules)).collect()
    assert [row.violations for row in report] == [1, 1, 2, 2, 2, 1, 1, 12, 1]
    assert [tuple(row) for row in report[-2:]] == [("busy", 12, 12), ("priced", 1, 12)]

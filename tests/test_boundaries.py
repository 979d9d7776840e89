"""Test each query's boundary conditions against hand-computed results."""

import math
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from candleflow.plans import export, feed, ingest, learning, market, streams
from candleflow.sources.tables import TABLES
from tests.building import (
    make_arrow_table,
    timestamp_at,
    make_candle,
    make_document,
    make_api_trade,
    make_message,
    epoch_millis_at,
    make_page,
    trade,
    omit_fields,
)
from tests.comparing import assert_same_rows

DAY = 86_400
MARKETS = [
    {"symbol": base + quote, "base_asset": base, "quote_asset": quote, "tick_size": 0.5}
    for base, quote in [("A", "B"), ("A", "ZUVK"), ("B", "ZUVK")]
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that writes input tables and asserts a query's ``columns`` match ``expected``."""

    def assert_query_result(
        query, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(TABLES[name], rows), tmp_path / f"{name}.parquet"
            )
        column_names = columns.split()
        result_df = query(spark, str(tmp_path)).select(*column_names)
        assert_same_rows(
            result_df, [dict(zip(column_names, row, strict=True)) for row in expected]
        )

    return assert_query_result


def make_candles_from_closes(
    symbol: str, prices: list, step: int = 5, start: int = 0
) -> list[dict]:
    return [
        make_candle(symbol, start + step * n, price) for n, price in enumerate(prices)
    ]


def test_invalid_trade_does_not_create_id_gap(check):
    rows = [
        trade("A", 1, 9),
        trade("A", 2, 5, -1),
        trade("A", 2, 3),
        trade("A", 4),
        trade("B", 6),
    ]
    columns = "symbol first_missing last_missing missing seen_before seen_after"
    check(
        feed.trade_id_gaps,
        columns,
        [("A", 3, 3, 1, epoch_millis_at(4), epoch_millis_at(1))],
        trades=rows,
    )


def test_time_reversal_is_measured_against_all_lower_trade_ids(check):
    rows = [trade("A", n, seconds) for n, seconds in enumerate([6, 6, 4.999, 5, 7])]
    expected = [(2, 1001, True), (3, 1000, False)]
    check(
        feed.trade_time_reversals,
        "trade_id behind_ms crosses_window",
        expected,
        trades=rows,
    )


def test_latency_percentiles_do_not_interpolate(check):
    rows = [
        trade("A", n, ingest_time=epoch_millis_at(s))
        for n, s in enumerate([-1, 2, 10, 10.001])
    ]
    columns = "trades p50_ms p95_ms max_ms over_delay"
    check(
        feed.ingest_latency_percentiles,
        columns,
        [(4, 2000, 10_001, 10_001, 1)],
        trades=rows,
    )


def test_late_trades_are_dropped_when_window_end_equals_watermark(check):
    late_arrival = {"ingest_time": epoch_millis_at(20)}
    rows = [
        trade("A", 1, 1),
        trade("B", 1, 15),
        trade("A", 2, 4, **late_arrival),
        trade("C", 1, 5, **late_arrival),
    ]
    expected = [
        (0, 2, 1, 1),
        (2, 2, 1, 1),
        (5, 2, 1, 1),
        (10, 1, 1, 0),
        (30, 0, 0, 0),
        (60, 0, 0, 0),
    ]
    columns = "delay_seconds lost_trades damaged_candles vanished_candles"
    check(feed.watermark_loss_by_delay, columns, expected, trades=rows)


def test_duplicate_message_is_not_counted_as_out_of_order(check):
    rows = [
        make_message(offset, trade("A", n)) for offset, n in enumerate([1, 3, 1, 2, 2])
    ]
    rows.append(make_message(0, trade("A", 0), 1, msg_key=b"a"))
    columns = "log_partition messages wrong_keys repeats out_of_order symbol_partitions"
    expected = [(0, 5, 0, 2, 1, 2), (1, 1, 1, 0, 0, 2)]
    check(feed.log_order_audit, columns, expected, trade_messages=rows)


def test_reconciliation_reports_each_mismatch_type_on_overlapping_dates(check):
    rows = [trade("A", n, 5 * (n // 2)) for n in range(10)]
    overrides = [{}, {"trade_count": 1}, {"trade_count": 3}, {"volume": math.nan}]
    stored_candles = [
        make_candle("A", 5 * n, **override) for n, override in enumerate(overrides)
    ]
    stored_candles += [make_candle("A", 25), make_candle("A", DAY)]
    statuses = ["short", "excess", "volume_differs", "missing", "orphan"]
    expected = [(timestamp_at(5 * n), status) for n, status in enumerate(statuses, 1)]
    tables = {"trades": rows, "candle_history": stored_candles}
    check(feed.reconcile_store_with_trades, "window_start status", expected, **tables)


def test_feed_gap_must_exceed_one_minute(check):
    rows = [make_candle("A", s) for s in (0, 60, 125, 190)] + [
        make_candle("B", 125),
        make_candle("B", 130),
    ]
    expected = [(timestamp_at(60), 0, True), (timestamp_at(125), 1, False)]
    check(
        feed.feed_silences,
        "last_seen live_windows feed_down",
        expected,
        candle_history=rows,
    )


def test_price_spike_requires_ten_neighbours_and_over_one_percent_deviation(check):
    prices = [100] * 4 + [150, 101, 102, 99, 98] + [100] * 5
    rows = [trade("A", n**9, n, price) for n, price in enumerate(prices)]
    check(
        feed.price_spikes,
        "price median_price",
        [(102.0, 100.0), (98.0, 100.0)],
        trades=rows,
    )


def test_poll_stalls_include_inactive_symbols_and_malformed_responses(check):
    pages = [
        make_page(0, "DEAD", []),
        make_page(2, "MUTE", None, 503),
        make_page(1, "HTML", []),
    ]
    pages += [
        make_page(n, "HTML", "<html>made up for the test</html>") for n in (6, 11, 16)
    ]
    pages += [
        make_page(21, "HTML", []),
        *(make_page(n, "WELL", []) for n in (10, 20, 30)),
    ]
    expected = [
        ("DEAD", None, epoch_millis_at(0), 30_000),
        ("HTML", 21, epoch_millis_at(1), 20_000),
        ("MUTE", None, epoch_millis_at(2), 28_000),
    ]
    check(
        feed.poll_stalls, "symbol page_id since stall_ms", expected, trade_pages=pages
    )


def test_rate_limited_minute_is_marked_throttled(check):
    pages = [make_page(0, "A", []), make_page(60, "A", "{}", 429)]
    check(
        feed.poll_request_load, "budget", [("ok",), ("throttled",)], trade_pages=pages
    )


def test_consumer_lag_includes_empty_partition_with_saved_offset(check):
    rows = [make_message(n, None, log_time=timestamp_at(n)) for n in (1, 2, 5)] + [
        make_message(7, None, 1)
    ]
    offsets = [
        {"log_partition": 0, "next_offset": 2},
        {"log_partition": 3, "next_offset": 9},
    ]
    columns = "log_partition next_offset end_offset unread lag_ms"
    expected = [(0, 2, 6, 2, 3000), (1, None, 8, 1, 0), (3, 9, None, 0, 0)]
    check(
        feed.log_reader_lag,
        columns,
        expected,
        trade_messages=rows,
        saved_offsets=offsets,
    )


def test_document_id_audit_detects_duplicates_by_candle_key_only(check):
    docs = [
        make_document("A|2024-01-01T00:00:00", make_candle("A", 0)),
        make_document("copy", make_candle("A", 0)),
        make_document("twin-1", make_candle("A", 5)),
        make_document("twin-2", make_candle("A", 5, vwap="100")),
        make_document("alone", make_candle("A", 10)),
        make_document("nameless", omit_fields(make_candle("A", 10), "symbol")),
    ]
    expected = [("copy", True), ("twin-1", True), ("twin-2", True), ("alone", False)]
    check(export.audit_document_ids, "doc_id duplicated", expected, candle_docs=docs)


def test_page_is_full_at_1000_elements(check):
    responses = [
        ([1] * 999, 200),
        ([1] * 1000, 200),
        ([], 200),
        ("[", 200),
        ([1], 418),
        ([1], 503),
    ]
    pages = [
        make_page(n, "A", *response)
        for n, response in enumerate([*responses, ([1], None)])
    ]
    zero_element_outcomes = [
        (outcome, 0)
        for outcome in ("empty", "malformed", "rate_limited", "http_error", "no_answer")
    ]
    expected = [("short", 999), ("full", 1000), *zero_element_outcomes]
    check(ingest.audit_trade_pages, "outcome elements", expected, trade_pages=pages)


def test_rollup_vwap_is_volume_weighted(check):
    rows = [
        make_candle("A", 55, 10),
        make_candle("A", 60, 20, volume=6.0, quote_volume=120.0),
    ]
    expected = [(60, 10.0, 10.0, 10.0), (60, 20.0, 20.0, 20.0)]
    expected += [(seconds, 17.5, 10.0, 20.0) for seconds in (300, 3600, DAY)]
    columns = "resolution_seconds vwap first_price last_price"
    check(market.roll_up_candles, columns, expected, candle_history=rows)


def test_gap_of_exactly_five_minutes_is_forward_filled_across_midnight(check):
    rows = [
        make_candle("A", DAY - 10, 7),
        make_candle("A", DAY + 290, 8),
        make_candle("A", DAY + 595, 9),
    ]
    expected = [(row["window_start"], False, row["high"]) for row in rows]
    expected += [
        (timestamp_at(seconds), True, 7.0) for seconds in range(DAY - 5, DAY + 290, 5)
    ]
    check(
        market.fill_candle_gaps,
        "window_start filled high",
        expected,
        candle_history=rows,
    )


def test_running_vwap_resets_at_midnight(check):
    expected = [(2.0, 30.0, 30.0, 1.0), (4.0, 20.0, 30.0, 0.5), (2.0, 5.0, 5.0, 1.0)]
    columns = "day_volume day_vwap day_high close_to_vwap"
    rows = make_candles_from_closes("A", [30, 10, 5], 5, DAY - 10)
    check(market.running_daily_vwap, columns, expected, candle_history=rows)


def test_rolling_ticker_lookback_is_exactly_24_hours(check):
    rows = [
        make_candle("A", 55, 9),
        make_candle("A", 60, 2),
        make_candle("A", DAY, 3),
        make_candle("A", DAY + 60, 4),
    ]
    expected = [
        (timestamp_at(60), 2, 9.0),
        (timestamp_at(120), 4, 9.0),
        (timestamp_at(DAY + 60), 4, 2.0),
        (timestamp_at(DAY + 120), 4, 3.0),
    ]
    check(
        market.rolling_24h_ticker,
        "as_of trade_count first_price",
        expected,
        candle_history=rows,
    )


def test_bollinger_bands_require_20_candles(check):
    rows = (
        make_candles_from_closes("A", [8, 12] * 10, DAY)
        + make_candles_from_closes("FLAT", [0.1] * 20)
        + make_candles_from_closes("FEW", [1] * 19)
    )
    expected = [("A", 10.0, 14.0, 6.0), ("FLAT", 0.1, 0.1, 0.1)]
    columns = "symbol moving_average upper_band lower_band"
    check(market.moving_average_bands, columns, expected, candle_history=rows)


def test_ema_is_seeded_with_first_close_and_ignores_elapsed_time(check):
    # The EMAs move by 2/13 and 2/27 of the 351 price increase; the signal line by 2/10 of the MACD.
    expected = [(100.0, 100.0, 0.0, 0.0), (154.0, 126.0, 28.0, 5.6)]
    rows = make_candles_from_closes("A", [100, 451], 9 * DAY)
    check(
        market.ema_macd, "ema_12 ema_26 macd signal_line", expected, candle_history=rows
    )


def test_rsi_and_atr_require_15_candles(check):
    # Seven gains of 3 and seven losses of 1, then a loss of 13, leave average gain and loss equal.
    rows = make_candles_from_closes(
        "A", list(accumulate([100, *[3, -1] * 7, -13]))
    ) + make_candles_from_closes("FLAT", [5] * 15)
    expected = [
        ("A", timestamp_at(70), 75.0, 2.0),
        ("A", timestamp_at(75), 50.0, 39 / 14),
        ("FLAT", timestamp_at(70), 50.0, 0.0),
    ]
    check(
        market.smoothed_rsi_atr,
        "symbol window_start rsi atr",
        expected,
        candle_history=rows,
    )


def test_returns_require_consecutive_candles_and_span_hour_boundaries(check):
    rows = [
        make_candle("A", 3595, 1),
        make_candle("A", 3600, math.e),
        make_candle("A", 3610, 1, high=4.0),
    ]
    expected = [(1, 0, None, 0.0), (2, 1, 1.0, math.sqrt(math.log(2)))]
    columns = "candles return_count close_volatility range_volatility"
    check(market.realized_volatility, columns, expected, candle_history=rows)


def test_top_movers_break_ties_by_symbol(check):
    closes = {**dict.fromkeys("aFEDCB", 110), "FLAT": 100, "DOWN": 50}
    rows = [
        row
        for symbol, close in closes.items()
        for row in make_candles_from_closes(symbol, [100, close])
    ]
    expected = [("gainer", n, symbol) for n, symbol in enumerate("BCDEF", 1)] + [
        ("loser", 1, "DOWN")
    ]
    check(
        market.daily_top_movers,
        "direction mover_rank symbol",
        expected,
        candle_history=rows,
    )


def test_max_drawdown_breaks_ties_by_earliest_occurrence(check):
    rows = make_candles_from_closes(
        "A", [10, 10, 5, 10, 20, 10]
    ) + make_candles_from_closes("B", [4, 3])
    expected = [
        ("A", 0.5, timestamp_at(0), timestamp_at(10), timestamp_at(15)),
        ("B", 0.25, timestamp_at(0), timestamp_at(5), None),
    ]
    columns = "symbol max_drawdown peak_at trough_at recovered_at"
    check(market.max_drawdown, columns, expected, candle_history=rows)


def test_breakout_uses_strict_inequality_and_fills_at_next_open(check):
    # The strategy buys after 11, ignores 13, sells after 9, then buys after 20 and holds to the last close.
    prices = [10] * 13 + [11, 13, 9, 10, 20, 18]
    rows = [
        make_candle("A", 20_000 * n, price, first_price=price - 1.0)
        for n, price in enumerate(prices)
    ]
    rows += make_candles_from_closes("LAST", [10] * 12 + [11])
    expected = [("A", 12, 2, 1, 9 / 12 * 18 / 17, 2.0), ("LAST", 12, 0, 0, 1.0, 1.1)]
    expected += [
        (row[0], lookback, 0, 0, 1.0, row[5])
        for row in expected
        for lookback in (60, 180)
    ]
    columns = "symbol lookback round_trips winners growth hold_growth"
    check(market.backtest_breakout_rule, columns, expected, candle_history=rows)


def test_correlated_groups_require_ten_overlapping_returns(check):
    base_prices = [100, 103, 99, 104, 101, 108, 100, 102, 97, 105, 101]
    prices_by_symbol = {
        "B": base_prices,
        "A": [2 * p for p in base_prices],
        "SHORT": base_prices[:10],
        "MIRROR": [1 / p for p in base_prices],
    }
    rows = [
        row
        for symbol, prices in prices_by_symbol.items()
        for row in make_candles_from_closes(symbol, prices, 60)
    ]
    expected = [
        ("A", "A", 2, 1),
        ("B", "A", 2, 1),
        ("SHORT", "SHORT", 1, 0),
        ("MIRROR", "MIRROR", 1, 0),
    ]
    columns = "symbol group_symbol group_size links"
    check(market.correlated_symbol_groups, columns, expected, candle_history=rows)


def test_conversion_rate_exactly_one_minute_old_is_not_stale(check):
    rows = [
        make_candle("BZUVK", 5, 3),
        make_candle("UNLISTED", 5),
        *(make_candle("AB", s) for s in (0, 5, 65, 70)),
    ]
    expected = [("AB", 2, 2, 1200.0), ("BZUVK", 1, 0, 6.0), ("UNLISTED", 0, 1, None)]
    columns = "symbol priced_candles unpriced_candles home_turnover"
    check(
        market.turnover_in_home_asset,
        columns,
        expected,
        candle_history=rows,
        markets=MARKETS,
    )


def test_triangular_spread_requires_all_three_prices_in_same_window(check):
    rows = (
        make_candles_from_closes("AB", [2, 3, 9])
        + make_candles_from_closes("BZUVK", [5, 5, 5])
        + make_candles_from_closes("AZUVK", [10, 10])
    )
    columns = "symbol via_asset windows mean_ratio"
    expected = [("AB", "ZUVK", 2, 1.25)]
    check(
        market.triangular_spreads,
        columns,
        expected,
        candle_history=rows,
        markets=MARKETS,
    )


def test_price_impact_fit_requires_three_samples(check):
    # A buy raises the price by 30 basis points and a sell lowers it by 10.
    ticks = [(0, False), (30, False), (20, True), (50, False)]
    rows = [
        trade(symbol, n, 5 * n, math.exp(log_price_bps / 1e4), is_buyer_maker=is_sell)
        for symbol, count in (("A", 4), ("FEW", 3))
        for n, (log_price_bps, is_sell) in enumerate(ticks[:count])
    ]
    columns = "symbol examples slope intercept r_squared"
    check(learning.fit_price_impact, columns, [("A", 3, 20.0, 10.0, 1.0)], trades=rows)


def test_cross_rate_requires_both_pairs_in_finalized_window(check):
    rows = [trade("AB", n, 5 * n, 2) for n in range(3)] + [trade("UNLISTED", 1, 24.999)]
    rows += [trade("BZUVK", 1, 4.999, 3), trade("BZUVK", 2, 10, 4)]
    tables = {"trades": rows, "markets": MARKETS}
    check(
        streams.stream_cross_rates,
        "window_start home_price",
        [(timestamp_at(0), 6.0)],
        **tables,
    )


def test_minute_rollup_is_finalized_ten_seconds_after_window_end(check):
    rows = [
        trade("A", n, s, n)
        for n, s in [(3, 0), (1, 4.999), (2, 59.999), (4, 60), (5, 70)]
    ]
    columns = "trade_count first_price last_price candles peak_trade_count"
    check(streams.stream_minute_rollup, columns, [(3, 1.0, 3.0, 2, 2)], trades=rows)


def test_trade_is_assigned_to_twelve_sliding_windows(check):
    rows = [trade("A", 1, 0, 10), trade("A", 2, 55, 20, 3), trade("B", 1, 75)]
    expected = [(timestamp_at(s), 10.0) for s in range(-55, 0, 5)] + [
        (timestamp_at(0), 17.5),
        (timestamp_at(5), 20.0),
    ]
    check(streams.stream_sliding_vwap, "window_start vwap", expected, trades=rows)


def test_session_gap_of_exactly_two_seconds_does_not_end_burst(check):
    times = {
        "A": [0, 2, 4, 6, 8],
        "SPLIT": [0, 1, 3.001, 4, 5],
        "OPEN": [5, 6, 7, 8, 8.001, 20],
    }
    rows = [
        trade(symbol, n, s) for symbol in times for n, s in enumerate(times[symbol])
    ]
    expected = [("A", timestamp_at(0), timestamp_at(8))]
    check(
        streams.stream_trading_bursts,
        "symbol burst_start burst_end",
        expected,
        trades=rows,
    )


def test_out_of_order_trade_is_counted_without_updating_last_price(check):
    ticks = [(5, 50), (5, 51), (4, 99)]
    rows = [
        make_message(
            offset, trade("A", trade_id, 0, price), log_time=timestamp_at(offset * DAY)
        )
        for offset, (trade_id, price) in enumerate(ticks)
    ]
    columns = "last_trade_id last_price trade_count high"
    check(
        streams.stream_latest_ticker, columns, [(5, 50.0, 3, 99.0)], trade_messages=rows
    )


def test_price_jump_alerts_ignore_exact_one_percent_moves_and_out_of_order_trades(
    check,
):
    ticks = [(1, 100), (3, 101), (2, 500), (3, 500), (4, 202)]
    rows = [
        make_message(offset, trade("A", trade_id, 0, price))
        for offset, (trade_id, price) in enumerate(ticks)
    ]
    columns = "trade_id previous_trade_id price_ratio"
    check(streams.stream_price_jump_alerts, columns, [(4, 3, 2.0)], trade_messages=rows)


def test_rule_with_false_and_null_comparisons_is_a_violation(check):
    rows = [
        {"batch_id": n, **make_candle("A", 0, low=None, last_price=101.0)}
        for n in (1, 1, 2)
    ]
    expected = [
        ("close", 2, 2, 0),
        *((rule, 2, 0, 2) for rule in ("vwap", "open", "extremes")),
    ]
    expected += [(rule, 2, 0, 0) for rule in ("count", "volume", "length")]
    columns = "rule checked violations undecided"
    check(streams.stream_quality_monitor, columns, expected, candle_batches=rows)


def make_late_and_revised_messages() -> list[dict]:
    trades_by_day = [
        [trade("A", 2, 1), trade("A", 4, 15)],
        [trade("A", 1, 2, 7), trade("B", 1, 4.999)],
    ]
    trades_by_day[1] += [trade("A", 3, 5), trade("A", 5, 16)]
    return [
        make_message(10 * day + n, row, log_time=timestamp_at(day * DAY))
        for day, rows in enumerate(trades_by_day)
        for n, row in enumerate(rows)
    ]


def test_late_data_repair_upserts_incomplete_and_missing_candles(check):
    expected = [("A", 2, 7.0, 1), ("B", 1, 100.0, 1)]
    columns = "symbol trade_count first_price late_trades"
    check(
        streams.repair_late_candles,
        columns,
        expected,
        trade_messages=make_late_and_revised_messages(),
    )


def test_later_micro_batch_updates_only_open_candles(check):
    expected = [
        ("A", timestamp_at(0), 1),
        ("A", timestamp_at(5), 1),
        ("A", timestamp_at(15), 2),
    ]
    columns = "symbol window_start trade_count"
    check(
        streams.stream_provisional_candles,
        columns,
        expected,
        trade_messages=make_late_and_revised_messages(),
    )


def test_live_pipeline_starts_after_first_page_per_symbol(check):
    pages = [
        make_page(1, "A", [make_api_trade(5)]),
        make_page(
            2, "A", [make_api_trade(4), make_api_trade(6), make_api_trade(7, 15)]
        ),
    ]
    columns = "window_start trade_count in_tail"
    expected = [(timestamp_at(0), 1, True)]
    check(streams.stream_pages_to_live_tail, columns, expected, trade_pages=pages)

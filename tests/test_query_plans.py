"""Tests for the physical plan properties that determine performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from candleflow import sizing
from candleflow.models import direction
from candleflow.models.features import fit_linear
from candleflow.operators.joins import BROADCAST_BYTES, join_lookup
from candleflow.operators.messages import decode_valid_messages
from candleflow.operators.series import BLOCK_COLUMN, Series, block_bits
from candleflow.operators.trades import filter_valid_trades
from candleflow.plans import export, feed, ingest, market, store
from candleflow.schemas import CANDLE, MARKET, TRADE
from candleflow.sinks.segments import SegmentedTable
from candleflow.sources.tables import PARSE_TASKS, read_table
from candleflow.streaming.runner import Run
from candleflow.streaming.windows import CROSS_RATE, start_cross_rates
from tests.building import (
    StreamInputDirectory,
    timestamp_at,
    make_candle,
    make_dataframe,
    trade,
)
from tests.comparing import values


def get_physical_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def steps(plan: str, node_type: str) -> list[str]:
    """Return the description of each plan node of the given type."""
    return re.findall(
        rf"^\(\d+\) {node_type}\b(.*?)\n\n", plan, re.MULTILINE | re.DOTALL
    )


@pytest.fixture
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


def test_candle_aggregation_uses_one_scan_with_pushdown_and_two_shuffles(spark, tables):
    plan = get_physical_plan(store.candles_from_trades(spark, tables))
    (scan,) = steps(plan, "Scan")
    assert "GreaterThan(price,0.0)" in scan and "is_buyer_maker" not in scan
    assert len(steps(plan, "Exchange")) == 2
    assert not steps(plan, "Sort")


@pytest.mark.parametrize(
    "query",
    [
        export.constraint_report,
        export.quality_gate,
        market.roll_up_candles,
        ingest.dedup_trades,
    ],
)
def test_query_uses_single_scan(spark, tables, query):
    assert len(steps(get_physical_plan(query(spark, tables)), "Scan")) == 1


@pytest.mark.parametrize(
    "query",
    [
        feed.ingest_latency_percentiles,
        feed.log_order_audit,
        feed.price_spikes,
        feed.trade_time_reversals,
        feed.watermark_loss_by_delay,
        market.ema_macd,
    ],
)
def test_plan_branches_reuse_scan_at_runtime(spark, tables, query):
    result_df = query(spark, tables)
    result_df.collect()
    final_plan, _ = get_physical_plan(result_df).split("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 1


def test_most_volatile_windows_avoids_shuffle(spark, tables):
    plan = get_physical_plan(export.most_volatile_windows(spark, tables))
    assert steps(plan, "TakeOrderedAndProject") and not steps(plan, "Exchange")


def test_message_validation_does_not_reparse_json_per_field(spark, tables):
    plan = get_physical_plan(
        decode_valid_messages(read_table(spark, tables, "trade_messages"))
    )
    fast_path, _, fallback_path = plan.partition("THEN _plain")
    assert (fast_path.count("from_json"), fallback_path.count("from_json")) == (1, 1)
    assert "Python" not in plan


@pytest.mark.parametrize("query", [feed.poll_request_load, feed.log_reader_lag])
def test_metadata_audits_prune_payload_columns(spark, tables, query):
    plan = get_physical_plan(query(spark, tables))
    assert "payload" not in plan and "msg_value" not in plan


@pytest.mark.parametrize(
    "query",
    [
        feed.feed_silences,
        feed.watermark_loss_by_delay,
        market.return_correlation,
        market.triangular_spreads,
        market.turnover_in_home_asset,
    ],
)
def test_temporal_and_cross_symbol_lookups_use_equi_joins(spark, tables, query):
    plan = get_physical_plan(query(spark, tables))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_lookup_is_broadcast_only_within_size_threshold(spark, tables):
    trades_df, cursors_df = (
        read_table(spark, tables, name) for name in ("trades", "ingest_cursors")
    )
    assert steps(
        get_physical_plan(join_lookup(trades_df, cursors_df, "symbol")),
        "BroadcastExchange",
    )
    large_lookup_df = spark.range(10**9).selectExpr("string(id) AS symbol")
    salted_join_df = join_lookup(trades_df, large_lookup_df, "symbol", "left")
    assert not steps(get_physical_plan(salted_join_df), "BroadcastExchange")


def test_skewed_symbol_is_split_into_bounded_blocks(spark):
    trades_df = spark.range(1_000_000).selectExpr("'AAA' AS symbol", "id AS trade_id")
    block_sizes_df = (
        Series.by_counter(trades_df).blocked.groupBy("symbol", BLOCK_COLUMN).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] == 2 ** block_bits(spark)


def test_direction_training_examples_are_aggregated_before_coalescing(spark, tmp_path):
    history = [make_candle("AAA", 5 * n, 100 + n % 3) for n in range(20)]
    candles_df = make_dataframe(spark, CANDLE, [*history, make_candle("AAA", 86_400)])
    fit_calls = []

    def fit_spy(estimator, training_df, *args):
        fit_calls.append(
            (
                get_physical_plan(training_df),
                training_df.agg(F.sum("weight")).first()[0],
            )
        )
        return fit_linear(estimator, training_df, *args)

    with patch.object(direction, "fit_linear", fit_spy):
        direction.predict_direction(candles_df, str(tmp_path))
    ((plan, total_weight),) = fit_calls
    assert steps(plan, "HashAggregate") and not steps(plan, "Coalesce")
    # Every candle except the first two is a training example, and the prior adds a weight of 6.
    assert total_weight == 18 + 6


@pytest.mark.parametrize("market_bytes", [1, BROADCAST_BYTES + 1])
def test_cross_rates_join_closed_windows_without_broadcasting_them(
    spark, tmp_path, market_bytes
):
    pairs = [("A", "B"), ("C", "B"), ("A", "C"), ("B", "ZUVK"), ("C", "ZUVK")]
    markets = [{"symbol": b + q, "base_asset": b, "quote_asset": q} for b, q in pairs]
    source = StreamInputDirectory(spark, tmp_path / "inbox", TRADE)
    prices = [("AB", 0, 2), ("CB", 1, 5), ("AC", 2, 7), ("BZUVK", 3, 3)]
    prices += [("AB", 5, 4), ("AC", 6, 8), ("CZUVK", 7, 10), ("UNLISTED", 20, 1)]
    source.land(
        [trade(symbol, second, second, price) for symbol, second, price in prices]
    )
    plans = []

    class PlanCapturingTable(SegmentedTable):
        def append(self, rows, *args):
            plans.append(get_physical_plan(rows))
            super().append(rows, *args)

    table = PlanCapturingTable(spark, str(tmp_path / "rates"), CROSS_RATE)
    job_args = (
        filter_valid_trades(source.stream),
        make_dataframe(spark, MARKET, markets),
        table,
    )
    with patch("candleflow.operators.joins.estimated_bytes", return_value=market_bytes):
        start_cross_rates(
            *job_args, Run(str(tmp_path / "checkpoint"))
        ).awaitTermination()

    assert values(table.read(), *CROSS_RATE.names) == [
        ("AB", timestamp_at(0), "BZUVK", 2.0, 3.0, 6.0),
        ("AC", timestamp_at(5), "CZUVK", 8.0, 10.0, 80.0),
        ("CB", timestamp_at(0), "BZUVK", 5.0, 3.0, 15.0),
    ]
    broadcasts = [node for plan in plans for node in steps(plan, "BroadcastExchange")]
    assert plans and not any("window_start" in node for node in broadcasts)


def test_json_is_repartitioned_for_parsing_only_when_configured(spark, tables):
    assert not steps(
        get_physical_plan(read_table(spark, tables, "candle_docs")), "Exchange"
    )
    spark.conf.set(PARSE_TASKS, 3)
    try:
        assert steps(
            get_physical_plan(read_table(spark, tables, "candle_docs")), "Exchange"
        )
    finally:
        spark.conf.unset(PARSE_TASKS)


def test_cluster_parallelism_ignores_current_core_count(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    try:
        assert sizing.parallelism(spark) == spark.sparkContext.defaultParallelism
        with patch.object(spark.sparkContext, "master", "yarn"):
            assert sizing.parallelism(spark) == 200
    finally:
        spark.conf.set(config_key, original_value)

"""Per-symbol cursors that track the highest processed trade id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.defaults import TRADES_PER_CYCLE
from candleflow.operators.joins import join_lookup
from candleflow.operators.pages import deduplicate_page_trades
from candleflow.operators.series import Series


def filter_after_cursor(trades: DataFrame, cursors: DataFrame) -> DataFrame:
    """Keep trades with an id above their symbol's cursor. Symbols without a cursor are dropped."""
    joined = join_lookup(trades, cursors, "symbol")
    return joined.filter(F.col("trade_id") > F.col("last_trade_id")).select(
        *trades.columns
    )


def advance_cursors(cursors: DataFrame, trades: DataFrame) -> DataFrame:
    """Advance cursors to the highest id in ``trades``, adding new symbols. They never decrease."""
    candidates = trades.select("symbol", F.col("trade_id").alias("last_trade_id"))
    max_trade_id = F.max("last_trade_id").alias("last_trade_id")
    return cursors.unionByName(candidates).groupBy("symbol").agg(max_trade_id)


def seed_cursors(cursors: DataFrame, trades: DataFrame) -> DataFrame:
    """Initialize missing cursors at each symbol's latest trade to avoid replaying history."""
    return advance_cursors(cursors, join_lookup(trades, cursors, "symbol", "anti"))


def assign_cycles(
    pending_trades: DataFrame,
    first_cycle: int = 1,
    trades_per_cycle: int = TRADES_PER_CYCLE,
) -> DataFrame:
    """Assign each distinct trade to a processing ``cycle``, per symbol in ascending id order.

    The whole backlog is assigned in a single pass instead of one pass per cycle.
    """
    numbered = Series.by_counter(pending_trades).running_sum(F.lit(1), "_place")
    cycle = F.expr(f"(_place - 1) div {trades_per_cycle:d}") + first_cycle
    return numbered.select(*pending_trades.columns, cycle.cast("int").alias("cycle"))


def build_cycle_report(
    old_cursors: DataFrame,
    new_cursors: DataFrame,
    sent_trades: DataFrame,
    trades_per_cycle: int = TRADES_PER_CYCLE,
) -> DataFrame:
    """Summarize one cycle per symbol, flagging those that hit the trade limit as ``behind``."""
    previous = old_cursors.select("symbol", F.col("last_trade_id").alias("old_cursor"))
    counts = sent_trades.groupBy("symbol").agg(F.count("*").alias("sent"))
    sent_count = F.coalesce("sent", F.lit(0))
    return (
        new_cursors.join(previous, "symbol", "left")
        .join(counts, "symbol", "left")
        .select(
            "symbol",
            "old_cursor",
            F.col("last_trade_id").alias("new_cursor"),
            F.col("old_cursor").isNull().alias("seeded"),
            sent_count.alias("sent"),
            (sent_count >= trades_per_cycle).alias("behind"),
            sent_trades.agg(F.count("*")).scalar().alias("total_sent"),
        )
    )


def summarize_cycles(sent_trades: DataFrame) -> DataFrame:
    """Return the trade count, id range and volume per symbol and cycle."""
    return sent_trades.groupBy("symbol", "cycle").agg(
        F.count("*").alias("sent"),
        F.min("trade_id").alias("first_trade_id"),
        F.max("trade_id").alias("last_trade_id"),
        F.sum("qty").alias("volume"),
    )


def filter_after_page_cursors(elements: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the deduplicated trades with an id above their page's cursor.

    A page's cursor is its symbol's highest id in ``cursors`` or on any earlier page. The first
    page of a new symbol has no cursor, so it initializes one and emits no trades.
    """
    pages = elements.groupBy("symbol", "page_id").agg(
        F.max("trade_id").alias("highest")
    )
    prior_max = Series.by_counter(pages, order="page_id").max_before(
        F.col("highest"), "reached"
    )
    page_cursors = join_lookup(prior_max, cursors, "symbol", "left").select(
        "page_id", F.greatest("reached", "last_trade_id").alias("cursor")
    )
    new_trades = elements.join(page_cursors, "page_id").filter(
        F.col("trade_id") > F.col("cursor")
    )
    return deduplicate_page_trades(new_trades)

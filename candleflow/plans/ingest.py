"""Queries that ingest trades from API pages, the archive and the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.jobs import ingest
from candleflow.jobs.quarantine import split_messages
from candleflow.operators.cursors import summarize_cycles, seed_cursors
from candleflow.operators.messages import decode_trades_with_id
from candleflow.operators.pages import normalize_pages, count_poll_outcomes
from candleflow.operators.trades import summarize_duplicates
from candleflow.operators.watchlists import get_watchlist_symbols
from candleflow.schemas import LOG_POSITION, TRADE
from candleflow.sinks.segments import SegmentedTable, Snapshots
from candleflow.sinks.trade_log import TradeLog
from candleflow.sources.tables import read_table
from candleflow.workspace import materialize, new_folder


def ingest_pages_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new trades for the ``main`` watchlist to a log and return the decoded log."""
    folder = new_folder(spark, "ingest")
    log = TradeLog(spark, f"{folder}/log")
    ingest.publish_pages(
        read_table(spark, data_dir, "trade_pages"),
        log,
        _open_cursor_table(spark, data_dir, folder),
        ingest.page_quarantine(spark, f"{folder}/quarantine"),
        get_watchlist_symbols(read_table(spark, data_dir, "watchlists"), "main"),
    )
    return log.read().select(*TRADE.names)


def ingest_poll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one bounded poll cycle and report each symbol's cursor and whether it is lagging."""
    folder = new_folder(spark, "poll")
    return ingest.poll_once(
        read_table(spark, data_dir, "trade_pages"),
        ingest.cycle_table(spark, f"{folder}/trades"),
        _open_cursor_table(spark, data_dir, folder),
    )


def ingest_catch_up_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog in two runs, with the second resuming only from persisted state."""
    folder = new_folder(spark, "catch-up")
    pages = read_table(spark, data_dir, "trade_pages")
    table = ingest.cycle_table(spark, f"{folder}/trades")
    ingest.run_cycles(
        pages, table, _open_cursor_table(spark, data_dir, folder), cycles=1
    )
    ingest.run_cycles(pages, table, ingest.cursor_table(spark, f"{folder}/cursors"))
    return summarize_cycles(table.read())


def normalize_trade_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page elements as a typed table, with malformed fields as nulls, and return it."""
    return materialize(
        normalize_pages(read_table(spark, data_dir, "trade_pages")), "page-trades"
    )


def audit_trade_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls by symbol and outcome."""
    return count_poll_outcomes(read_table(spark, data_dir, "trade_pages"))


def select_watchlist_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trades for each watchlist and count the matching rows per symbol."""
    return ingest.extract_watchlists(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "watchlists"),
        new_folder(spark, "watchlists"),
    )


def seed_symbol_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each new symbol's cursor at its latest archived trade, then save and return all cursors."""
    cursors = _open_cursor_table(spark, data_dir, new_folder(spark, "seed"))
    positions, version = cursors.latest()
    cursors.save(
        seed_cursors(positions, read_table(spark, data_dir, "trades")), version + 1
    )
    return cursors.read()


def load_trades_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the archived trades after each symbol's cursor."""
    folder = new_folder(spark, "load")
    return ingest.load_new_trades(
        read_table(spark, data_dir, "trades"),
        SegmentedTable(spark, f"{folder}/trades", TRADE),
        _open_cursor_table(spark, data_dir, folder),
    )


def publish_keyed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full archive into a keyed log and return the decoded log."""
    log = TradeLog(spark, new_folder(spark, "log"))
    log.append(read_table(spark, data_dir, "trades"), 0)
    return log.read().select(
        *LOG_POSITION.names, F.col("msg_key").cast("string"), *TRADE.names
    )


def decode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log permissively, dropping only messages without a trade id."""
    return decode_trades_with_id(read_table(spark, data_dir, "trade_messages")).select(
        *LOG_POSITION.names,
        "symbol",
        "trade_id",
        "price",
        "qty",
        "quote_qty",
        F.col("event_time").alias("trade_time"),
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that would corrupt a candle and list them with rejection reasons."""
    messages = read_table(spark, data_dir, "trade_messages")
    rejected = split_messages(messages, new_folder(spark, "screening")).rejected
    value_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long")
    return rejected.select(
        *LOG_POSITION.names, "reason", value_bytes.alias("value_bytes")
    )


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived trades and flag conflicting duplicates."""
    return summarize_duplicates(read_table(spark, data_dir, "trades"))


def _open_cursor_table(spark: SparkSession, data_dir: str, folder: str) -> Snapshots:
    initial_cursors = read_table(spark, data_dir, "ingest_cursors")
    return ingest.cursor_table(spark, f"{folder}/cursors", initial_cursors)

"""Incremental trade ingestion with per-symbol cursors.

Each job writes its trades as one segment before saving the cursors under the same number. If it
fails in between, the next run finds a segment newer than the cursors and treats those trades as
processed. No trade is lost or written twice.

Finally, the job records the processed pages or files alongside the cursors. The next run skips
them, so its cost scales with the new data rather than the full history.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.defaults import TRADES_PER_CYCLE
from candleflow.functions.numbers import floor_to
from candleflow.operators.cursors import (
    advance_cursors,
    filter_after_cursor,
    assign_cycles,
    build_cycle_report,
    seed_cursors,
)
from candleflow.operators.joins import join_lookup
from candleflow.operators.pages import (
    ELEMENT_KEY,
    deduplicate_page_trades,
    screen_pages,
    filter_usable_elements,
)
from candleflow.operators.trades import deduplicate_trades
from candleflow.operators.watchlists import count_watchlist_matches, explode_watchlists
from candleflow.schemas import CURSOR, INT, LONG, STRING, TRADE, record
from candleflow.sinks.keyed_table import KeyedTable
from candleflow.sinks.segments import SegmentedTable, Snapshots
from candleflow.sinks.trade_log import TradeLog
from candleflow.sinks.whole_table import replace_table
from candleflow.sources.arrivals import PageBookmark, unseen_files
from candleflow.workspace import cached

# Called with a run's trades before they are committed, so a failure redelivers them (at least once).
Forwarder = Callable[[DataFrame], None]

_REJECT = record(
    record(page_id=LONG, element_index=INT, reason=STRING), TRADE, payload=STRING
)
_REJECT_FOLDER_PAGES = 1_000_000


def cursor_table(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> Snapshots:
    """Return the cursor table at ``path``. ``initial`` is used until a snapshot is saved."""
    return Snapshots(spark, path, CURSOR, initial)


def cycle_table(spark: SparkSession, path: str) -> SegmentedTable:
    """Return the table of trades ingested by :func:`run_cycles`, each with its ``cycle``."""
    return SegmentedTable(spark, path, record(TRADE, cycle=INT))


def page_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table of failed pages and invalid elements, each with its ``reason``."""
    first_page = floor_to(F.col("page_id"), _REJECT_FOLDER_PAGES)
    return KeyedTable(spark, path, _REJECT, ELEMENT_KEY, "from_page", first_page)


def publish_pages(
    pages: DataFrame,
    log: TradeLog,
    cursors: Snapshots,
    quarantine: KeyedTable,
    symbols: Collection[str] | None = None,
    forward: Forwarder | None = None,
) -> DataFrame:
    """Deduplicate and publish new trades from the pages of ``symbols`` (all symbols by default).

    A symbol without a cursor publishes nothing; its cursor is initialized to its latest trade.
    Returns the messages appended by this run.
    """
    positions, run_id = _recover_state(log, cursors)
    bookmark = PageBookmark(pages, symbols, cursors.path)
    with cached(screen_pages(bookmark.unhandled)) as validated:
        quarantine.upsert(validated.filter(F.col("reason").isNotNull()))
        valid_trades = filter_usable_elements(validated)
        new_trades = deduplicate_page_trades(
            filter_after_cursor(valid_trades, positions)
        )
        if forward:
            forward(new_trades)
        log.append(new_trades, run_id)
        cursors.save(advance_cursors(positions, valid_trades), run_id)
    bookmark.advance()
    return log.messages([run_id])


def load_new_trades(
    archive: DataFrame, table: SegmentedTable, cursors: Snapshots
) -> DataFrame:
    """Append and return the first occurrence of each archived trade after its symbol's cursor."""
    positions, run_id = _recover_state(table, cursors)
    with unseen_files(archive, cursors.path) as incoming_trades:
        table.append(
            deduplicate_trades(filter_after_cursor(incoming_trades, positions)), run_id
        )
        cursors.save(advance_cursors(positions, incoming_trades), run_id)
    return table.read([run_id])


def run_cycles(
    pages: DataFrame,
    table: SegmentedTable,
    cursors: Snapshots,
    cycles: int | None = None,
    cycle_trades: int = TRADES_PER_CYCLE,
    forward: Forwarder | None = None,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Run ``cycles`` poll cycles, or drain the backlog by default, and return the ingested trades.

    Each cycle ingests the ``cycle_trades`` lowest ids after each symbol's cursor and defers the
    rest. Cycle numbering continues from the last cycle in ``table``.
    """
    positions, run_id = _recover_state(table, cursors)
    first_cycle = _last_cycle(table) + 1
    bookmark = PageBookmark(pages, symbols, cursors.path)
    with cached(
        filter_usable_elements(screen_pages(bookmark.unhandled))
    ) as valid_trades:
        pending_trades = deduplicate_page_trades(
            filter_after_cursor(valid_trades, positions)
        )
        scheduled_trades = assign_cycles(pending_trades, first_cycle, cycle_trades)
        if cycles is not None:
            scheduled_trades = scheduled_trades.filter(
                F.col("cycle") < first_cycle + cycles
            )
        if forward:
            forward(scheduled_trades)
        table.append(scheduled_trades, run_id)
        ingested_trades = table.read([run_id])
        cursors.save(
            advance_cursors(seed_cursors(positions, valid_trades), ingested_trades),
            run_id,
        )
        bookmark.advance(waiting=filter_after_cursor(valid_trades, cursors.read()))
    return ingested_trades


def poll_once(
    pages: DataFrame,
    table: SegmentedTable,
    cursors: Snapshots,
    cycle_trades: int = TRADES_PER_CYCLE,
    forward: Forwarder | None = None,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Run one cycle and report, per symbol, the trades sent and whether a backlog remains."""
    previous_positions, _ = _recover_state(table, cursors)
    ingested_trades = run_cycles(
        pages, table, cursors, 1, cycle_trades, forward, symbols
    )
    return build_cycle_report(
        previous_positions, cursors.read(), ingested_trades, cycle_trades
    )


def extract_watchlists(
    trades: DataFrame, watchlists: DataFrame, output_dir: str
) -> DataFrame:
    """Write each watchlist's trades to ``output_dir/trades`` and return match counts per entry."""
    entries = explode_watchlists(watchlists)
    replace_table(
        join_lookup(trades, entries, "symbol"), f"{output_dir}/trades", "list_name"
    )
    return count_watchlist_matches(entries, trades)


def _recover_state(
    target: SegmentedTable | TradeLog, cursors: Snapshots
) -> tuple[DataFrame, int]:
    """Bring the cursors up to date with ``target`` and return them with the next run id."""
    positions, version = cursors.latest()
    newer_segments = target.numbers(above=version)
    if newer_segments:
        cursors.save(
            advance_cursors(positions, target.read(newer_segments)), newer_segments[-1]
        )
        positions, version = cursors.latest()
    return positions, version + 1


def _last_cycle(table: SegmentedTable) -> int:
    """Return the number of the last cycle that ingested any trades, or 0 if there is none."""
    for segment_number in reversed(table.numbers()):
        cycle = table.read([segment_number]).agg(F.max("cycle")).first()[0]
        if cycle:
            return cycle
    return 0

"""Candle store maintenance: backfills, late data repair, compaction and batch upserts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.defaults import WINDOW_SECONDS
from candleflow.functions.numbers import MIN_LONG, floor_to
from candleflow.functions.times import (
    MILLIS_PER_SECOND,
    add_seconds,
    period_start,
    utc_date,
)
from candleflow.operators.candles import build_candles
from candleflow.operators.cursors import advance_cursors, filter_after_cursor
from candleflow.operators.documents import (
    apply_updates,
    document_id,
    get_latest_updates,
)
from candleflow.operators.joins import join_lookup
from candleflow.operators.trades import (
    clean_trades,
    clean_trades_in_id_range,
    filter_valid_trades,
    with_event_time,
)
from candleflow.schemas import (
    CANDLE,
    CANDLE_KEY,
    DOCUMENT,
    LOG_POSITION,
    LONG,
    STRING,
    record,
)
from candleflow.sinks.json_lines import BatchFeed
from candleflow.sinks.keyed_table import LAYER_NUMBER, KeyedTable, candle_store
from candleflow.sinks.segments import Snapshots
from candleflow.sinks.whole_table import replace_table
from candleflow.sources.arrivals import unseen_files
from candleflow.workspace import cached, materialize

_BATCHED_CANDLE_SCHEMA = record(CANDLE, first_batch_id=LONG, last_batch_id=LONG)
# A refresh detects new trades in periods of this many windows to keep the aggregation small.
_REFRESH_WINDOWS = 720


def backfill(
    archive: DataFrame, store: KeyedTable, window_seconds: int = WINDOW_SECONDS
) -> None:
    """Recompute candles from the trade archive, including all late trades, and upsert them."""
    store.upsert(build_candles(clean_trades(archive), window_seconds))


def refresh(
    archive: DataFrame,
    store: KeyedTable,
    cursors: Snapshots,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Rebuild the candles affected by trades after the cursors, then advance the cursors.

    Only files added since the last run are scanned for new trades. Older files are read only for
    earlier trades and duplicates in the same windows. Returns the rebuilt candles with their
    ``new_trades`` count.
    """
    positions, version = cursors.latest()
    is_new = F.col("trade_id") > F.col("last_trade_id")
    extra_aggs = [
        F.count_if(is_new).alias("new_trades"),
        F.max("trade_id").alias("trade_id"),
    ]
    with unseen_files(archive, cursors.path) as incoming_trades:
        new_trades = filter_after_cursor(
            filter_valid_trades(incoming_trades), positions
        )
        start_millis = new_trades.agg(
            floor_to(F.min("trade_time"), window_seconds * MILLIS_PER_SECOND)
        ).first()[0]
        recent_trades = archive.filter(F.col("trade_time") >= F.lit(start_millis))
        id_ranges = _affected_id_ranges(
            recent_trades, positions, _REFRESH_WINDOWS * window_seconds
        )
        affected_trades = clean_trades_in_id_range(
            archive.filter(F.lit(start_millis).isNotNull()), id_ranges
        )
        trades_with_cursor = join_lookup(affected_trades, positions, "symbol")
        candles = build_candles(
            trades_with_cursor, window_seconds, extra=extra_aggs
        ).filter("new_trades > 0")
        rebuilt_candles = materialize(candles, "refreshed-candles")
        store.upsert(rebuilt_candles)
        cursors.save(advance_cursors(positions, rebuilt_candles), version + 1)
    return rebuilt_candles.drop("trade_id")


def repair_late(
    archive: DataFrame,
    late_trades: DataFrame,
    store: KeyedTable,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Recompute the candles affected by ``late_trades`` from the archived log and upsert them.

    Only the affected dates are read. As in the stream, duplicate messages are counted.
    """
    window_start = period_start(F.timestamp_millis("trade_time"), window_seconds).alias(
        "window_start"
    )
    windows = materialize(
        late_trades.select("symbol", window_start).distinct(), "late-windows"
    )
    last_second = add_seconds("window_start", window_seconds - 1)
    window_dates = F.explode(
        F.sequence(utc_date("window_start"), utc_date(last_second))
    )
    affected_dates = [
        day for (day,) in windows.select(window_dates).distinct().collect()
    ]
    pruned_archive = archive.filter(F.col("trade_date").isin(affected_dates)).select(
        "*", window_start
    )
    trades = with_event_time(pruned_archive.join(windows, list(CANDLE_KEY), "semi"))
    store.upsert(build_candles(trades, window_seconds, LOG_POSITION.names))


def compact_closed_partitions(store: KeyedTable) -> list[str]:
    """Compact all daily or hourly partitions except the latest, which is still being written."""
    return store.compact(
        [partition for partition in store.partitions() if partition[0].isdigit()][:-1]
    )


def get_store_stats(store: KeyedTable) -> DataFrame:
    """Count the stored ``rows`` and ``files`` per ``candle_date``, including superseded rows."""
    by_date = store.versions().groupBy(utc_date("window_start").alias("candle_date"))
    return by_date.agg(
        F.count("*").alias("rows"), F.count_distinct("file").alias("files")
    )


def batched_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return a candle store that tracks the first and last batch that wrote each candle.

    The highest batch id wins regardless of write order. Rows without a batch id rank lowest.
    """
    precedence = f"coalesce(last_batch_id, {MIN_LONG} + {LAYER_NUMBER})"
    value_columns = [name for name in CANDLE.names if name not in CANDLE_KEY]
    merge_aggs = [
        *(F.expr(f"max_by({name}, {precedence}) AS {name}") for name in value_columns),
        F.min("first_batch_id").alias("first_batch_id"),
        F.max("last_batch_id").alias("last_batch_id"),
    ]
    return replace(
        candle_store(spark, path, _BATCHED_CANDLE_SCHEMA), resolve=merge_aggs
    )


def load_history(candles: DataFrame, store: KeyedTable) -> None:
    """Upsert historical candles into a :func:`batched_store` with null batch ids."""
    null_batch_id = F.lit(None).cast("long")
    store.upsert(
        candles.withColumns(
            {"first_batch_id": null_batch_id, "last_batch_id": null_batch_id}
        )
    )


def apply_batches(batches: DataFrame, store: KeyedTable) -> None:
    """Append any number of batches to a :func:`batched_store` without a shuffle.

    The highest batch id wins, so replaying an old batch has no effect.
    """
    batch_id = F.col("batch_id")
    store.add_versions(
        batches.withColumns({"first_batch_id": batch_id, "last_batch_id": batch_id})
    )


def deliver_batches(
    batches: DataFrame, store: KeyedTable, feed: BatchFeed
) -> DataFrame:
    """Write batches to a :func:`batched_store`, then to a feed, and return per-batch metrics.

    Both writes are idempotent, so a rerun completes a delivery that failed between them.
    """
    with cached(batches.distinct()) as deduplicated:
        apply_batches(deduplicated, store)
        feed.add(deduplicated)

    batch_stats = batches.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*CANDLE_KEY)).alias("windows_written"),
        F.max("window_start").alias("newest_window"),
    )
    insert_counts = (
        store.read().groupBy(F.col("first_batch_id").alias("batch_id")).count()
    )
    written = F.col("windows_written")
    inserted = F.coalesce("count", F.lit(0))
    return batch_stats.join(insert_counts, "batch_id", "left").select(
        "batch_id",
        written,
        inserted.alias("inserted"),
        (written - inserted).alias("replaced"),
        (F.col("rows") - written).alias("replayed_rows"),
        "newest_window",
    )


def document_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of documents and their last ``action``, keyed by id and partitioned by its date."""
    window_day = F.regexp_substr(
        "doc_id", F.lit(r"(?<=\|)\d{4}-\d\d-\d\d(?=T[\d:]+\z)")
    )
    return KeyedTable(
        spark,
        path,
        record(DOCUMENT, action=STRING),
        ("doc_id",),
        "window_day",
        window_day,
    )


def load_documents(documents: DataFrame, store: KeyedTable) -> None:
    """Upsert a document dump into a :func:`document_store` with the action ``untouched``."""
    store.upsert(documents.withColumn("action", F.lit("untouched")))


def merge_documents(
    batches: DataFrame, store: KeyedTable, quarantine_path: str
) -> None:
    """Merge batches into a :func:`document_store`, reading only their dates and writing their ids.

    Candles without a symbol have no document id; they overwrite the table at ``quarantine_path``.
    """
    replace_table(batches.filter(F.col("symbol").isNull()), quarantine_path)
    existing_documents = store.read_around(
        batches.select(document_id().alias("doc_id")).dropna()
    )
    store.upsert(apply_updates(existing_documents, get_latest_updates(batches)))


def _affected_id_ranges(
    archive: DataFrame, cursors: DataFrame, period_seconds: int
) -> DataFrame:
    """Return the min and max ``trade_id`` of each period in which a symbol has a new trade."""
    by_period = filter_valid_trades(archive).groupBy(
        "symbol", period_start("event_time", period_seconds)
    )
    id_ranges = by_period.agg(
        F.min("trade_id").alias("lowest"), F.max("trade_id").alias("highest")
    )
    affected_ranges = join_lookup(id_ranges, cursors, "symbol").filter(
        "highest > last_trade_id"
    )
    return affected_ranges.selectExpr(
        "symbol", "explode(array(lowest, highest)) AS trade_id"
    )

"""Progress metrics for each micro-batch of the candle stream."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from candleflow.schemas import LONG, TIMESTAMP, record
from candleflow.sinks.segments import SegmentedTable
from candleflow.streaming.candles import CandleSinks

PROGRESS = record(
    batch_id=LONG,
    started_at=TIMESTAMP,
    rows_read=LONG,
    windows_written=LONG,
    watermark=TIMESTAMP,
    state_rows=LONG,
    state_bytes=LONG,
    late_groups_dropped=LONG,
    duration_ms=LONG,
    latency_ms=LONG,
    wall_clock_lag_ms=LONG,
)

_EPOCH = datetime.fromtimestamp(0, UTC)


class ProgressLog:
    """A metrics table with one row per micro-batch of a candle stream.

    ``latency_ms`` is the delay between the end of the latest written window and its write, taken
    as the maximum event time plus the batch duration. Using event time keeps it meaningful for
    replays. ``wall_clock_lag_ms`` is the same delay in wall-clock time, for live feeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SegmentedTable(spark, path, PROGRESS)
        self._recorded = self._table.last_number()
        self._feed_millis = 0

    def record(
        self, query: StreamingQuery, sinks: CandleSinks, min_batches: int = 1
    ) -> None:
        """Append metrics for newly completed batches, once there are at least ``min_batches``.

        Spark retains only the last 100 progress reports, so call this before they are evicted.
        """
        last_progress = query.lastProgress
        if not last_progress or last_progress.batchId - self._recorded < min_batches:
            return
        rows = [
            self._describe(progress, sinks.written[progress.batchId])
            for progress in query.recentProgress
            if progress.batchId > self._recorded and "addBatch" in progress.durationMs
        ]
        if rows:
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(PROGRESS))
            metrics_df = self._table.spark.createDataFrame(arrow_table, PROGRESS)
            self._table.append(metrics_df.coalesce(1), rows[-1]["batch_id"])
            self._recorded = rows[-1]["batch_id"]

    def read(self) -> DataFrame:
        """Return the metrics for all recorded batches."""
        return self._table.read()

    def _describe(self, progress: StreamingQueryProgress, batch_stats: Row) -> dict:
        event_times = {
            name: datetime.fromisoformat(text)
            for name, text in progress.eventTime.items()
        }
        self._feed_millis = max(
            [self._feed_millis, *map(_to_epoch_millis, event_times.values())]
        )
        watermark = event_times.get("watermark", _EPOCH)
        started_at = datetime.fromisoformat(progress.timestamp)
        state_operators = progress.stateOperators

        def compute_lag(now_millis: int) -> int | None:
            return (
                batch_stats.newest
                and now_millis + progress.batchDuration - batch_stats.newest
            )

        return {
            "batch_id": progress.batchId,
            "started_at": started_at,
            "rows_read": progress.numInputRows,
            "windows_written": batch_stats.windows,
            "watermark": watermark if watermark > _EPOCH else None,
            "state_rows": sum(op.numRowsTotal for op in state_operators),
            "state_bytes": sum(op.memoryUsedBytes for op in state_operators),
            "late_groups_dropped": sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ),
            "duration_ms": progress.batchDuration,
            "latency_ms": compute_lag(self._feed_millis),
            "wall_clock_lag_ms": compute_lag(_to_epoch_millis(started_at)),
        }


def _to_epoch_millis(time: datetime) -> int:
    return (time - _EPOCH) // timedelta(milliseconds=1)

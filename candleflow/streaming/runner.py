"""Streaming query lifecycle helpers and table-backed micro-batch state."""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from candleflow import files
from candleflow.session import empty_dataframe
from candleflow.sizing import parallelism

BatchWriter = Callable[[DataFrame, int], None]
Append = Callable[[DataFrame], None]
SegmentWriter = Callable[[DataFrame, int, Append], None]

# Merge sessions within each partition first, to shuffle less data for high-volume symbols.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# RocksDB keeps state off-heap and spills to disk. Changelog checkpointing writes only the changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class SegmentedSink(Protocol):
    """A sink that appends data as numbered segments."""

    def numbers(self) -> list[int]:
        """Return the segment numbers known to exist in the sink."""

    def append(self, df: DataFrame, segment_number: int, writer_id: str, /) -> None:
        """Append ``df`` as segment ``segment_number``, tagged with ``writer_id``."""


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming query.

    With ``trigger_seconds``, the query runs a micro-batch at that interval until stopped. Otherwise
    it processes all available data and terminates. Either way it resumes from ``checkpoint``.

    State is stored in RocksDB, which is not limited by heap size. ``state_on_heap`` can be faster
    when the state is known to fit. A checkpoint keeps the state store it was created with.
    """

    checkpoint: str
    trigger_seconds: float | None = None
    name: str | None = None
    state_on_heap: bool = False

    def stage(self, name: str) -> "Run":
        """Derive the configuration for one query of a multi-query job."""
        return replace(
            self,
            checkpoint=f"{self.checkpoint}/{name}",
            name=self.name and f"{self.name}-{name}",
        )

    def for_each_batch(
        self, stream: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``write_batch`` per batch. It must be idempotent, as the last batch may replay."""
        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(write_batch), mode
        )

    def to_segments(
        self, stream: DataFrame, sink: SegmentedSink, write_batch: SegmentWriter
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but also pass a callback that appends the batch's segment.

        Segments are numbered by batch id and tagged with the query id stored in the checkpoint. The
        query fails rather than mistake another job's segment for a replay, so it cannot start from
        a new checkpoint if the sink already has segments.
        """
        spark = stream.sparkSession
        if not files.exists(spark, f"{self.checkpoint}/offsets") and sink.numbers():
            raise FileExistsError(
                f"the output has segments, but {self.checkpoint} is new"
            )

        def write_with_query_id(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(batch, batch_id, lambda df: sink.append(df, batch_id, query_id))

        return self.for_each_batch(stream, write_with_query_id)

    def to_parquet(
        self, stream: DataFrame, path: str, *partition_by: str
    ) -> StreamingQuery:
        """Append each row exactly once to the Parquet table at ``path``."""
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(
            stream.sparkSession, writer.partitionBy(*partition_by), "append"
        )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, mode: str
    ) -> StreamingQuery:
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.trigger_seconds:.3f} seconds"
            )
        conf_defaults = {
            "spark.sql.shuffle.partitions": str(parallelism(spark)),
            **_LOCAL_SESSION_MERGE_CONF,
            **({} if self.state_on_heap else _ROCKSDB_STATE_CONF),
        }
        with _temporary_conf_defaults(spark, conf_defaults):
            return writer.start(
                outputMode=mode, queryName=self.name, checkpointLocation=self.checkpoint
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, wanted: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a query can copy them at startup."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` on exit, letting any in-flight batch finish unless the block raised."""
    try:
        yield query
        last_timestamp = _last_batch_timestamp(query)
        wait_until(
            query,
            lambda: not query.status["isTriggerActive"]
            or _last_batch_timestamp(query) != last_timestamp,
        )
    finally:
        query.stop()


def wait_until_caught_up(query: StreamingQuery, min_batch_id: int) -> None:
    """Wait until ``query`` has read data in batch ``min_batch_id`` or later and is idle again.

    By then it has also run the batch that closes windows. Spark's ``processAllAvailable`` could
    return early, after a source poll that started just before the data arrived.
    """

    def has_read_data() -> bool:
        return any(
            p.numInputRows and p.batchId >= min_batch_id for p in query.recentProgress
        )

    def is_idle() -> bool:
        status = query.status
        is_busy = status["isDataAvailable"] or status["isTriggerActive"]
        return status["message"].startswith("Waiting") and not is_busy

    wait_until(query, has_read_data, poll_seconds=0.1)
    wait_until(query, is_idle)


def count_finished_batches(query: StreamingQuery) -> int:
    """Count the batches ``query`` is known to have run, including those before a restart."""
    batch_ids = (p.batchId for p in query.recentProgress if "addBatch" in p.durationMs)
    return max(batch_ids, default=-1) + 1


def _last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress and progress.timestamp


def wait_until(
    query: StreamingQuery, condition: Callable[[], bool], poll_seconds: float = 0.05
) -> None:
    """Poll until ``condition`` is true or ``query`` terminates, re-raising any query failure."""
    while query.isActive and not condition():
        time.sleep(poll_seconds)
    if error := query.exception():
        raise error


@dataclass(frozen=True)
class MicroBatchState:
    """State passed between micro-batches, stored as a table in the query's checkpoint.

    Spark's arbitrary stateful operators send all rows for a key to one task. With state in a table,
    each batch is ordinary DataFrame code and a skewed symbol is distributed across the cluster.
    Batches alternate between two directories, so a replayed batch can still read its input state.
    """

    run: Run
    schema: StructType

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch."""
        if batch_id == 0:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def save(self, state: DataFrame, batch_id: int) -> None:
        """Save ``state`` for the next batch. Every batch must call this, even an empty one."""
        state.select(*self.schema.names).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.run.checkpoint}/carried/{batch_id % 2}"

"""A file-based keyed trade log with a Kafka-style schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candleflow.defaults import LOG_PARTITIONS
from candleflow.operators.messages import decode_messages, encode_messages
from candleflow.schemas import MESSAGE, TRADE
from candleflow.sinks.segments import BATCH_JOB, NO_SEGMENT, SegmentedTable


class TradeLog:
    """An append-only log of trades, stored as JSON messages keyed by symbol.

    A symbol always maps to the same log partition. Offsets are unique but not consecutive. They
    increase across segments and, within a segment, follow trade id order for each symbol.
    """

    repeats_messages = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = LOG_PARTITIONS,
        schema: StructType = TRADE,
    ):
        self._messages = SegmentedTable(spark, f"{path}/messages", MESSAGE)
        self._partitions = partitions
        self._schema = schema

    def numbers(self, above: int = NO_SEGMENT) -> list[int]:
        """Return the committed segment numbers greater than ``above``."""
        return self._messages.numbers(above)

    def messages(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read raw messages from the given segments (default: all)."""
        return self._messages.read(numbers)

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read :meth:`messages` and add their decoded fields."""
        return decode_messages(self.messages(numbers), self._schema)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream existing and new raw messages, at most ``batch_size`` files per micro-batch."""
        return self._messages.stream(batch_size)

    def append(
        self, trades: DataFrame, number: int, writer_id: str = BATCH_JOB
    ) -> None:
        """Publish all ``trades`` as segment ``number``, unless ``writer_id`` already committed it.

        Range partitioning avoids skew by spreading a log partition, a hot symbol or even duplicates
        of one trade across tasks. Offsets are derived from the Spark partition id and row position,
        so the sorted trades are written in one pass without a count.
        """
        if self._messages.holds(number, writer_id):
            return
        partition = F.pmod(
            F.crc32(F.col("symbol").cast("binary")), F.lit(self._partitions)
        )
        sort_cols = ["log_partition", "symbol", "trade_id", "ingest_time", "_origin"]
        offset = F.monotonically_increasing_id() + self._end_offset()
        log_df = (
            trades.select(
                *self._schema.names,
                F.coalesce(partition, F.lit(0)).alias("log_partition"),
                F.spark_partition_id().alias("_origin"),
            )
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns({"log_offset": offset, "log_time": F.current_timestamp()})
        )
        self._messages.append(encode_messages(log_df, self._schema), number, writer_id)

    def _end_offset(self) -> int:
        """Return the next available offset, reading older segments only if newer ones are empty."""
        numbers, lookback = self.numbers(), 1
        while numbers:
            max_offset = (
                self.messages(numbers[-lookback:]).agg(F.max("log_offset")).first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
            numbers = numbers[:-lookback]
            lookback = 16 * lookback
        return 0

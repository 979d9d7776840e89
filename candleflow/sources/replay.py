"""Replay a captured table as a stream, in the order it was recorded."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from candleflow import files
from candleflow.functions.times import utc_date


class Replay:
    """Feeds a table's rows, unchanged, to a file stream one slice at a time.

    The table is partitioned once in a distributed write. Delivering a slice only renames its
    directory.
    """

    def __init__(self, rows: DataFrame, slice_by: Column, base_dir: str):
        """Partition ``rows`` under a new ``base_dir``, ordering slices lexicographically."""
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = f"{base_dir}/waiting"
        self._inbox = f"{base_dir}/inbox"
        rows.withColumn("slice", slice_by).write.partitionBy("slice").parquet(
            self._waiting
        )
        files.make_folder(self._spark, self._inbox)
        names = files.list_folder(self._spark, self._waiting)
        self._slices = [name for name in names if name.startswith("slice=")]

    @classmethod
    def by_log_day(cls, messages: DataFrame, base_dir: str) -> "Replay":
        """Replay a captured trade log, one UTC day of ``log_time`` per slice."""
        return cls(messages, utc_date("log_time"), base_dir)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(self._inbox)

    def deliver(self, num_slices: int | None = None) -> None:
        """Deliver the next ``num_slices`` slices, or all remaining ones, in a single move."""
        next_slices = self._slices[:num_slices]
        if not next_slices:
            return
        batch_dir = f"parcel-{len(self._slices)}"
        files.make_folder(self._spark, f"{self._waiting}/{batch_dir}")
        for name in next_slices:
            files.move(
                self._spark,
                f"{self._waiting}/{name}",
                f"{self._waiting}/{batch_dir}/{name}",
            )
        files.move(
            self._spark, f"{self._waiting}/{batch_dir}", f"{self._inbox}/{batch_dir}"
        )
        self._slices = self._slices[len(next_slices) :]

    def deliveries(self, at_most: int | None = None) -> Iterator[None]:
        """Deliver all slices, one by one or in up to ``at_most`` groups, yielding after each."""
        for remaining_groups in range(
            min(at_most or len(self._slices), len(self._slices)), 0, -1
        ):
            self.deliver(len(self._slices) // remaining_groups)
            yield

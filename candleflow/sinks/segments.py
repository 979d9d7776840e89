"""Append-only tables made of numbered segments, each written exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candleflow import files
from candleflow.session import empty_dataframe
from candleflow.sources.tables import stream_files

NO_SEGMENT = -1
# Writer id shared by all batch jobs. A streaming query uses the id in its checkpoint.
BATCH_JOB = "batch"
_PREFIX = "segment-"


@dataclass(frozen=True)
class SegmentedTable:
    """An append-only Parquet table with one directory per run or micro-batch.

    Each segment is committed atomically with a marker identifying its writer. A repeated write by
    the same writer is a no-op, which makes batch replays idempotent. Any other writer gets an
    error, since skipping its write would lose data.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def numbers(self, above: int = NO_SEGMENT) -> list[int]:
        """Return the segment numbers greater than ``above`` in ascending order."""
        names = [
            name
            for name in files.list_folder(self.spark, self.path)
            if name.startswith(_PREFIX)
        ]
        numbers = sorted(int(name.removeprefix(_PREFIX)) for name in names)
        return [number for number in numbers if number > above]

    def last_number(self) -> int:
        """Return the latest segment number, or ``NO_SEGMENT`` if there are no segments."""
        return max(self.numbers(), default=NO_SEGMENT)

    def holds(self, number: int, writer_id: str) -> bool:
        """Return whether ``writer_id`` has committed segment ``number``.

        If it has not, raise ``FileExistsError`` when that segment or a later one already exists.
        """
        if files.exists(
            self.spark, _writer_marker_path(self._folder(number), writer_id)
        ):
            return True
        if number <= self.last_number():
            raise FileExistsError(
                f"another job has written up to segment {number} of {self.path}"
            )
        return False

    def append(self, df: DataFrame, number: int, writer_id: str = BATCH_JOB) -> None:
        """Write ``df`` as segment ``number``, unless ``writer_id`` has already committed it."""
        if not self.holds(number, writer_id):
            with files.staged(self.spark, self._folder(number)) as staging:
                df.select(*self.schema.names).write.parquet(staging)
                files.make_folder(self.spark, _writer_marker_path(staging, writer_id))

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given segments (default: all)."""
        paths = [
            self._folder(n) for n in (self.numbers() if numbers is None else numbers)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream existing and new segments, at most ``batch_size`` files per micro-batch."""
        files.make_folder(self.spark, self.path)
        return stream_files(
            self.spark, f"{self.path}/{_PREFIX}*", self.schema, batch_size
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{_PREFIX}{number:010d}"


class Snapshots:
    """Versioned full snapshots of a small state table, such as cursors or offsets.

    A failed save leaves the previous version current. ``initial`` is used until the first save.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial: DataFrame | None = None,
    ):
        self.path = path
        self._versions = SegmentedTable(spark, path, schema)
        self._initial = empty_dataframe(spark, schema) if initial is None else initial

    def latest(self) -> tuple[DataFrame, int]:
        """Return the current snapshot and its version (``NO_SEGMENT`` before the first save)."""
        version = self._versions.last_number()
        return (
            self._initial if version == NO_SEGMENT else self._versions.read([version])
        ), version

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.latest()[0]

    def save(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as snapshot ``version``."""
        self._versions.append(df, version)


def _writer_marker_path(segment_dir: str, writer_id: str) -> str:
    return f"{segment_dir}/_writer-{writer_id}"

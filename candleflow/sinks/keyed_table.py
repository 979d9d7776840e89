"""Merge-on-read upserts into a partitioned table of immutable files.

Each partition is a sequence of numbered layers. An upsert commits one new layer to each affected
partition with a single rename and modifies nothing else. There are two layer types:

- ``whole``: a base layer with a full snapshot of the partition. Readers ignore earlier layers.
- ``part``: a delta layer with new row versions, which readers merge with earlier layers.

Compaction merges a partition's active layers into one base layer, reusing the number of the last
layer it read. It can therefore run concurrently with the writer, whose later layers take precedence.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candleflow import files
from candleflow.functions.times import utc_date, utc_text
from candleflow.schemas import CANDLE, CANDLE_KEY, STRING, record
from candleflow.session import empty_dataframe

# The column holding a row version's layer name, and a SQL expression for the layer number.
LAYER = "layer"
LAYER_NUMBER = f"bigint(substring_index({LAYER}, '-', 1))"


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned table with idempotent upserts by ``key``.

    ``partition`` must depend only on the key, and its values may contain only letters, digits and
    hyphens. The latest version of each key is current, unless ``resolve`` supplies aggregates for
    merging the non-key columns across versions. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_name: str
    partition: Column
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    resolve: Sequence[Column] = ()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read current rows from ``partitions`` (default: all). Compacted ones need no shuffle."""
        return self._current(self._stacks(partitions))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read current rows from the partitions that ``rows`` map to, without listing others."""
        return self.read(self.partitions_of(rows))

    def versions(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all row versions in active layers, with their partition, ``layer`` and ``file``."""
        return self._load(self._stacks(partitions))

    def partitions(self) -> list[str]:
        """Return the values of all non-empty partitions in ascending order."""
        return sorted(self._stacks())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [value for (value,) in rows.select(self._placed()).distinct().collect()]

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing stored rows with the same key. Input keys must be unique."""
        self._add(rows, distinct=True)

    def add_versions(self, rows: DataFrame) -> None:
        """Append ``rows`` without a shuffle. ``resolve`` must break ties between duplicate keys."""
        self._add(rows, distinct=False)

    def compact(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Compact ``partitions`` (default: all) and return the ones that were rewritten.

        New files are committed only if their row count and checksum match the current rows. Old
        files are retained for in-flight readers and are listed by ``superseded``.
        """
        pending = {
            value: layers
            for value, layers in self._stacks(partitions).items()
            if not _is_base_layer(layers[-1])
        }
        if not pending:
            return []
        current_df = self._current(pending)
        with self._staged(current_df, gather=True) as staged_dirs:
            compacted_df = self._reader().load(list(staged_dirs.values()))
            if _fingerprint(compacted_df, self.schema) != _fingerprint(
                current_df, self.schema
            ):
                raise OSError(
                    f"the compacted files of {self.path} differ from the current rows"
                )
            for value, folder in staged_dirs.items():
                self._publish(
                    folder, value, _layer_number(pending[value][-1]), whole=True
                )
        return sorted(pending)

    def superseded(self) -> list[str]:
        """List obsolete layer directories, which new readers skip and retention may delete."""
        return [
            self._folder(value, layer)
            for value, layers in self._layers(None).items()
            for layer in layers[: -len(_active_layers(layers))]
        ]

    def _add(self, rows: DataFrame, distinct: bool) -> None:
        with self._staged(rows, gather=distinct) as staged_dirs:
            layer_map = self._stacks(staged_dirs)
            for value, folder in staged_dirs.items():
                number = (
                    _layer_number(layer_map[value][-1]) + 1 if value in layer_map else 0
                )
                self._publish(folder, value, number, whole=distinct and number == 0)

    @contextmanager
    def _staged(self, rows: DataFrame, gather: bool) -> Iterator[dict[str, str]]:
        """Write ``rows`` to a hidden staging directory and yield the path of each partition."""
        output_df = rows.select(*self.schema.names, self._placed())
        if gather:
            output_df = output_df.hint("rebalance", self.partition_name)
        with files.scratch(self.spark, self.path) as staging:
            writer = output_df.write.format(self.file_format).options(**self.options)
            writer.partitionBy(self.partition_name).save(staging)
            names = [
                name for name in files.list_folder(self.spark, staging) if "=" in name
            ]
            yield {name.partition("=")[2]: f"{staging}/{name}" for name in names}

    def _publish(self, folder: str, value: str, number: int, whole: bool) -> None:
        target = self._folder(value, f"{number:010d}-{'whole' if whole else 'part'}")
        files.make_folder(self.spark, target.rpartition("/")[0])
        files.move(self.spark, folder, target)

    def _layers(self, partitions: Iterable[str] | None) -> dict[str, list[str]]:
        """Map each requested partition to its layers, oldest first, omitting empty partitions."""
        prefix = f"{self.partition_name}="
        if partitions is None:
            names = files.list_folder(self.spark, self.path)
            partitions = [
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            ]
        layer_map = defaultdict(list)
        for value in partitions:
            for name in files.list_folder(self.spark, f"{self.path}/{prefix}{value}"):
                if name.startswith(f"{LAYER}="):
                    layer_map[value].append(name.partition("=")[2])
                elif not name.startswith(("_", ".")):
                    raise OSError(
                        f"{self.path}/{prefix}{value} holds {name} outside any layer"
                    )
        return dict(layer_map)

    def _stacks(self, partitions: Iterable[str] | None = None) -> dict[str, list[str]]:
        return {
            value: _active_layers(layers)
            for value, layers in self._layers(partitions).items()
        }

    def _current(self, layer_map: Mapping[str, Sequence[str]]) -> DataFrame:
        uncompacted = {
            value: layers
            for value, layers in layer_map.items()
            if not _is_base_layer(layers[-1])
        }
        compacted_df = self._load(
            {
                value: layers
                for value, layers in layer_map.items()
                if value not in uncompacted
            }
        )
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest = [
            F.expr(f"max_by(`{name}`, {LAYER_NUMBER}) AS `{name}`")
            for name in value_cols
        ]
        merged_df = (
            self._load(uncompacted).groupBy(*self.key).agg(*(self.resolve or latest))
        )
        return compacted_df.select(*self.schema.names).union(
            merged_df.select(*self.schema.names)
        )

    def _load(self, layer_map: Mapping[str, Sequence[str]]) -> DataFrame:
        read_schema = record(
            self.schema, **{self.partition_name: STRING, LAYER: STRING}
        )
        if not layer_map:
            return empty_dataframe(self.spark, record(read_schema, file=STRING))
        paths = [
            self._folder(value, layer)
            for value, layers in layer_map.items()
            for layer in layers
        ]
        reader = self._reader().schema(read_schema).option("basePath", self.path)
        return reader.load(paths).selectExpr("*", "_metadata.file_path AS file")

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(self.schema)
        )

    def _placed(self) -> Column:
        return F.coalesce(self.partition.cast("string"), F.lit("none")).alias(
            self.partition_name
        )

    def _folder(self, value: str, layer: str) -> str:
        return f"{self.path}/{self.partition_name}={value}/{LAYER}={layer}"


def utc_hour(time: Column | str) -> Column:
    """Format a timestamp's UTC hour as a partition value, e.g. ``2025-02-01T13``."""
    return F.substring_index(utc_text(time, "T"), ":", 1)


def candle_store(
    spark: SparkSession, path: str, schema: StructType = CANDLE, hourly: bool = False
) -> KeyedTable:
    """Return the source-of-truth candle table, keyed by symbol and window start.

    A new store is partitioned by day, which suits bulk loads. Set ``hourly`` for live streams, so
    partitions are ready for compaction sooner. An existing store keeps its partitioning.
    """
    layouts = {"window_day": utc_date, "window_hour": utc_hour}
    found = {
        entry.partition("=")[0] for entry in files.list_folder(spark, path)
    } & layouts.keys()
    name = min(found, default="window_hour" if hourly else "window_day")
    return KeyedTable(
        spark, path, schema, CANDLE_KEY, name, layouts[name]("window_start")
    )


def _layer_number(layer: str) -> int:
    return int(layer.partition("-")[0])


def _is_base_layer(layer: str) -> bool:
    return layer.endswith("-whole")


def _active_layers(layers: list[str]) -> list[str]:
    """Return the latest base layer, if any, and all subsequent delta layers."""
    return layers[
        max((i for i, layer in enumerate(layers) if _is_base_layer(layer)), default=0) :
    ]


def _fingerprint(rows: DataFrame, schema: StructType) -> Row:
    """Return the row count and checksum. Null flags are hashed too, as xxhash64 skips nulls."""
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in schema.names)
    return rows.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))"
    ).first()

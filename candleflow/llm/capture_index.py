"""A globally sorted index of the captures in WARC archives, built with an external merge sort.

Each task that reads an archive writes its captures to shared storage as sorted runs. Splitters
then partition every run into key ranges, and a loser tree merges the run slices in each range.
Splitters are full sort keys, so even the captures of a single URL can span many ranges.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candleflow.llm.storage import repartition_by_file
from candleflow.llm.warc import (
    CAPTURE_SCHEMA,
    Capture,
    as_batch,
    iter_partition_captures,
    escape_url,
)
from candleflow.sizing import parallelism
from candleflow.workspace import materialize

# Number of captures per sorted run and per merge task.
CAPTURES_PER_RUN = 50_000
CAPTURES_PER_RANGE = 200_000
# These two limit the size of the broadcast splitters. Splitter choice does not affect the order.
MAX_RANGES = 1 << 17
SPLITTER_LENGTH = 512
_KEYS_PER_SPLITTER = 200

# Regex groups: scheme, host, port, path and query.
_URL_PATTERN = re.compile(
    r"(\w+)://(?:[^/?]*@)?(?:www\d*\.)?([^/?]*?)(?::(\d*))?(/[^?]*)?(?:\?(.*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_ENTRY_SCHEMA = pa.schema(
    [("sort_key", pa.string()), *(f for f in CAPTURE_SCHEMA if f.name != "payload")]
)
_SLICE_SCHEMA = pa.schema(
    {"range": pa.int32(), "entries": pa.list_(pa.struct(_ENTRY_SCHEMA))}
)
_MERGED_SCHEMA = pa.schema(
    [("range", pa.int32()), ("position", pa.int64()), *_ENTRY_SCHEMA]
)


def url_key(url: str | None) -> str:
    """The form under which spellings of a URL meet, such as ``com,example)/a?x=1&y=2``.

    It is in lower case, with the host reversed and the parameters sorted. Scheme, user, ``www``,
    default port and fragment go. Anything else is its own key, and a null URL has the empty key.
    """
    url = escape_url(url or "").lower()
    if not (url_match := _URL_PATTERN.fullmatch(url.partition("#")[0])):
        return url
    scheme, host, port, path, query = url_match.groups()
    reversed_host = ",".join(reversed(host.rstrip(".").split(".")))
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{port}){path or '/'}{query}"


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree: about log2(k) comparisons per item for k runs."""
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    losers = [0] * len(runs)

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (heads[i] is not None and heads[i] < heads[j])

    def build_tree(node: int) -> int:
        if node >= len(runs):
            return node - len(runs)
        left = build_tree(2 * node)
        right = build_tree(2 * node + 1)
        winner, losers[node] = (right, left) if precedes(right, left) else (left, right)
        return winner

    winner = build_tree(1)
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + len(runs)) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def index_captures(
    archives: DataFrame, run_captures: int = CAPTURES_PER_RUN
) -> DataFrame:
    """Index the files listed in the ``archive`` column: one row per capture, without its payload.

    Ordering by ``range`` and ``position`` sorts the rows by ``url_key``, ``captured_at`` and
    ``page_id`` (nulls last). Each row has the ``archive``, ``offset`` and ``length`` of its record.
    Duplicate records are kept. Empty input produces an empty index.
    """

    def sort_runs(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            capture._replace(payload=None)
            for capture in iter_partition_captures(path_batches)
        )
        for run in batched(captures, run_captures):
            entries = as_batch(run).drop_columns("payload")
            yield entries.add_column(0, "sort_key", list(map(_sort_key, run))).sort_by(
                "sort_key"
            )

    archive_paths = repartition_by_file(archives, "archive")
    runs = materialize(
        archive_paths.mapInArrow(sort_runs, from_arrow_schema(_ENTRY_SCHEMA)),
        "capture-runs",
    )
    splitters = archives.sparkSession.sparkContext.broadcast(_choose_splitters(runs))

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_slices(batch, splitters.value) for batch in batches)

    slices = runs.mapInArrow(split_runs, from_arrow_schema(_SLICE_SCHEMA))
    merged = slices.groupBy("range").applyInArrow(
        _merge_range, from_arrow_schema(_MERGED_SCHEMA)
    )
    index = merged.withColumn("sort_key", F.substring_index("sort_key", " ", 1))
    return index.withColumnRenamed("sort_key", "url_key")


def capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return a URL's captures, oldest first. On a persisted index, files of other keys are skipped."""
    return index.where(F.col("url_key") == url_key(url)).orderBy("range", "position")


def _sort_key(capture: Capture) -> str:
    """Build the ASCII sort key. The space delimiter sorts before any character in a URL key."""
    page_key = "~" if capture.page_id is None else f"{capture.page_id + 2**63:016x}"
    return f"{url_key(capture.url)} {capture.captured_at.isoformat('T', 'microseconds')} {page_key}"


def _choose_splitters(runs: DataFrame) -> list[str]:
    """Sample boundary keys that partition the entries into ranges of roughly equal size."""
    num_entries = max(runs.count(), 1)
    num_ranges = min(
        max(parallelism(runs.sparkSession), -(-num_entries // CAPTURES_PER_RANGE)),
        MAX_RANGES,
    )
    keys = runs.select(F.substring("sort_key", 1, SPLITTER_LENGTH).alias("key"))
    sampled_keys = keys.sample(
        min(1.0, num_ranges * _KEYS_PER_SPLITTER / num_entries), seed=0
    )
    partitioned_keys = sampled_keys.repartitionByRange(num_ranges, "key")
    lower_bounds = partitioned_keys.groupBy(F.spark_partition_id()).agg(
        F.min("key").alias("key")
    )
    return sorted(row["key"] for row in lower_bounds.collect())[1:]


def _slices(entries: pa.RecordBatch, splitters: list[str]) -> pa.RecordBatch:
    """Split stored entries into sorted slices at every run or range boundary."""
    keys = np.array(entries["sort_key"].to_pylist(), object)
    range_ids = np.array([bisect_right(splitters, key) for key in keys], np.int32)
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] < keys[:-1]) | (range_ids[1:] != range_ids[:-1])
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    slices = pa.ListArray.from_arrays(offsets, entries.to_struct_array())
    return pa.record_batch({"range": range_ids[offsets[:-1]], "entries": slices})


def _merge_range(slices: pa.Table) -> pa.Table:
    runs = slices["entries"].combine_chunks()
    entries = pa.Table.from_struct_array(runs.values)
    keys = entries["sort_key"].to_pylist()
    bounds = pairwise(runs.offsets.to_pylist())
    merged = merge_runs(
        [zip(keys[start:stop], range(start, stop)) for start, stop in bounds]
    )
    sorted_entries = entries.take([row_index for _, row_index in merged])
    position_columns = [
        pa.repeat(slices["range"][0], len(sorted_entries)),
        np.arange(len(sorted_entries)),
    ]
    return pa.table([*position_columns, *sorted_entries.columns], schema=_MERGED_SCHEMA)

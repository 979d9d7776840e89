"""Pack documents into training sequences using hierarchical best-fit bin packing.

Each task tokenizes its documents and packs their pieces with best-fit decreasing. Nearly full bins
are final, so most tokens are never shuffled. Underfull bins become the items of further best-fit
rounds, with groups merged as in a tree reduction. These rounds shuffle sizes rather than tokens.

A mix contains repeated documents, and best-fit places equal sizes next to each other, which would
let a model copy from its context. Each task therefore packs first, second, etc. copies separately.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    slice_text_batches,
)
from candleflow.llm.frames import select_id_and_text
from candleflow.llm.tokenizing import DocumentEncoder
from candleflow.sizing import parallelism
from candleflow.workspace import materialize

# Bytes of pieces that a task buffers before packing them.
WINDOW_BYTES = 32 << 20
# Number of underfull bins per task in a round, and number of groups merged into one.
GROUP_BINS = 100_000
FAN_IN = 16
# Maximum copies of a document to pack separately. Additional copies are packed with the first.
COPIES_APART = 8

# The low bits of a bin id are a per-task counter; the high bits are the partition id.
_BIN_BITS = 36
_PIECE = (
    "doc_id long, piece int, start long, length long, tokens binary, "
    "bin long, offset long, fill long"
)
_MOVE = "bin long, sequence_id long, shift long, fill long"


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin that can fit it.

    Returns each item's bin, its offset within the bin, and the bin's final size.
    """
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, np.bincount(bins, sizes).astype(np.int64)[bins]


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    nearly_full: float = 0.99,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``capacity`` tokens.

    Only documents over ``capacity`` are split: the remainder comes first, then full-size pieces.
    Returns one row per piece with ``doc_id``, the ``piece`` index, its ``start`` in the document,
    its ``length``, its ``tokens`` as little-endian uint32 ids, its ``sequence_id`` and its
    ``offset`` in the sequence. A bin is final once its fill ratio reaches ``nearly_full``.

    Null or empty texts produce only the end token. Every row is packed, including duplicates and
    rows with a null id. Up to ``COPIES_APART`` rows with the same id share a sequence only when
    underfull bins are merged. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1 or not 0 < nearly_full <= 1:
        raise ValueError(
            "capacity must be positive, and nearly_full above 0 and at most 1"
        )
    rows = select_id_and_text(docs, id_column, text_column)
    pieces = materialize(
        rows.mapInArrow(partial(_pack_partition, encoder, capacity), _PIECE), "pieces"
    )
    is_underfull = F.col("fill") < capacity * nearly_full
    bins = pieces.filter(is_underfull & (F.col("offset") == 0))
    assignments = _merge_bins(
        bins.select("bin", "fill"), capacity, capacity * nearly_full
    )

    piece_columns = ["doc_id", "piece", "start", "length", "tokens"]
    finalized = pieces.filter(~is_underfull).selectExpr(
        *piece_columns, "bin AS sequence_id", "offset"
    )
    repacked = pieces.filter(is_underfull).join(assignments, "bin")
    return finalized.union(
        repacked.selectExpr(*piece_columns, "sequence_id", "offset + shift")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tokens`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "tokens"))
    )
    sequence_tokens = F.aggregate(
        "parts.tokens", F.lit(b""), lambda acc, tokens: F.concat(acc, tokens)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            sequence_tokens.alias("tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _pack_partition(
    encoder: DocumentEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_bin = TaskContext.get().partitionId() << _BIN_BITS
    for pieces in _buffer_batches(
        _chunk_documents(batch, encoder, capacity)
        for batch in slice_text_batches(batches)
    ):
        lengths = pieces["length"].to_numpy()
        copy_numbers = _copy_numbers(pieces)
        bins, offsets, bin_sizes = np.empty((3, len(pieces)), np.int64)
        for copy_number in np.unique(copy_numbers):
            mask = copy_numbers == copy_number
            local_bins, offsets[mask], bin_sizes[mask] = best_fit_decreasing(
                lengths[mask], capacity
            )
            bins[mask] = next_bin + local_bins
            next_bin += int(local_bins.max()) + 1
        for name, values in {"bin": bins, "offset": offsets, "fill": bin_sizes}.items():
            pieces = pieces.append_column(name, [values])
        yield from pieces.to_batches()


def _copy_numbers(pieces: pa.Table) -> np.ndarray:
    """Number each piece's copies from 0, using 0 for null ids and copies beyond ``COPIES_APART``."""
    keys = np.stack(
        [pieces[name].fill_null(0).to_numpy() for name in ("piece", "doc_id")]
    )
    order = np.lexsort(keys)
    positions = np.arange(len(pieces))
    is_group_start = np.append(True, np.diff(keys[:, order]).any(axis=0))
    copy_numbers = np.empty_like(positions)
    copy_numbers[order] = positions - np.maximum.accumulate(positions * is_group_start)
    return np.where(
        pieces["doc_id"].is_valid().to_numpy() & (copy_numbers < COPIES_APART),
        copy_numbers,
        0,
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= WINDOW_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _chunk_documents(
    docs: pa.RecordBatch, encoder: DocumentEncoder, capacity: int
) -> pa.RecordBatch:
    tokens, offsets = encoder.encode(docs["text"])
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(docs)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    )
    stop = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(stop - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": docs["id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": stop - start,
            "tokens": to_binary_array(tokens, lengths_to_offsets(stop - start)),
        }
    )


def _merge_bins(bins: DataFrame, capacity: int, fill_threshold: float) -> DataFrame:
    """Assign each underfull ``bin`` a ``sequence_id`` and an offset (``shift``) in that sequence."""
    pending = bins.selectExpr("bin", "bin AS sequence_id", "0L AS shift", "fill")
    finalized_dfs = []
    num_groups = None
    default_groups = parallelism(bins.sparkSession)
    while num_groups != 1:
        num_bins, min_fill = pending.agg(F.count("*"), F.min("fill")).first()
        if num_bins < 2 or 2 * min_fill > capacity:
            break
        # A sequence that cannot fit the smallest other sequence cannot grow in later rounds.
        can_merge = (F.col("fill") < fill_threshold) & (
            F.col("fill") + min_fill <= capacity
        )
        finalized_dfs.append(pending.filter(~can_merge))
        min_groups = -(-num_bins // GROUP_BINS)
        num_groups = (
            -(-num_groups // FAN_IN) if num_groups else max(min_groups, default_groups)
        )
        # If too many bins remain underfull, rehash without merging groups to avoid oversized ones.
        group = F.pmod(
            F.xxhash64("sequence_id", F.lit(num_groups)), max(num_groups, min_groups)
        )
        groups = pending.filter(can_merge).withColumn("group", group).groupBy("group")
        pending = groups.applyInArrow(
            lambda assignments: _repack(assignments, capacity), _MOVE
        )
        pending = materialize(pending, "bins")
    for finalized_df in finalized_dfs:
        pending = pending.union(finalized_df)
    return pending.drop("fill")


def _repack(assignments: pa.Table, capacity: int) -> pa.Table:
    """Run one best-fit round on a group of bins, treating each current sequence as an item."""
    sequence_ids, first_rows, sequence_index = np.unique(
        assignments["sequence_id"].to_numpy(), return_index=True, return_inverse=True
    )
    merged_bins, offsets, bin_sizes = best_fit_decreasing(
        assignments["fill"].to_numpy()[first_rows], capacity
    )
    merged_ids = sequence_ids[np.unique(merged_bins, return_index=True)[1]]
    return pa.table(
        {
            "bin": assignments["bin"],
            "sequence_id": merged_ids[merged_bins[sequence_index]],
            "shift": assignments["shift"].to_numpy() + offsets[sequence_index],
            "fill": bin_sizes[sequence_index],
        }
    )

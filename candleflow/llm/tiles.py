"""Tiled pairwise comparison within cells of any size.

Members flagged ``host`` must be compared with all other members; the rest (guests) are compared
only with hosts. A cell too large for one task is split into chunks, and each pair of chunks to
compare is a tile. A tile emits its connected components, never the individual pairs it compared.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm.frames import broadcast_if_small
from candleflow.workspace import materialize


def find_oversized_cells(members: DataFrame, capacity: int) -> DataFrame:
    """Return the cells whose total ``weight`` exceeds ``capacity``, with their chunk counts."""

    def count_chunks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)) / capacity)

    cells = members.groupBy("cell").agg(
        count_chunks(F.col("host")).alias("host_chunks"),
        count_chunks(~F.col("host")).alias("guest_chunks"),
        F.sum("weight").alias("weight"),
    )
    return materialize(
        cells.filter(F.col("weight") > capacity).drop("weight"), "heavy-cells"
    )


def in_tiles(members: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` it is in, based on ``cell``, ``id`` and ``host``.

    Within a tile, rows marked ``left`` are to be compared with those marked ``right``. A host is
    paired with each other member of its cell in exactly one tile. Two hosts from the same chunk
    appear on both sides.
    """
    members = members.join(broadcast_if_small(oversized_cells), "cell", "left")
    members = members.fillna({"host_chunks": 1, "guest_chunks": 0}).filter(
        "host_chunks > 0"
    )
    is_host = F.col("host")
    host_chunks = F.col("host_chunks")
    guest_chunks = F.col("guest_chunks")
    row_hash = F.xxhash64("cell", "id")
    chunk = F.when(is_host, F.pmod(row_hash, host_chunks)).when(
        guest_chunks > 0, host_chunks + F.pmod(row_hash, guest_chunks)
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(is_host, host_chunks + guest_chunks).otherwise(host_chunks) - 1
    )
    replicated_df = members.withColumns(
        {"chunk": chunk.otherwise(0), "other": F.explode(paired_chunks)}
    )
    first = F.least("chunk", "other")
    second = F.greatest("chunk", "other")
    tile_columns = {
        "tile": F.struct("cell", first.alias("first"), second.alias("second")),
        "left": is_host & (F.col("chunk") == first),
        "right": F.col("chunk") == second,
    }
    return replicated_df.withColumns(tile_columns).drop(
        "cell", "host_chunks", "guest_chunks", "chunk", "other"
    )


def merge_components(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the components that contain ``members`` in place, keeping the smallest label."""
    member_labels = labels[members]
    if member_labels.min() != member_labels.max():
        labels[np.isin(labels, member_labels)] = member_labels.min()

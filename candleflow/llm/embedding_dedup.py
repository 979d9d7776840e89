"""Near-duplicate embedding detection using an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a distance ``r``. Each group is partitioned
by pivots: a vector is a host of its nearest pivot's cell, its home cell. By the triangle
inequality, it can match a vector in another cell only if that cell's pivot is at most ``2 r``
farther away than its own, so it is replicated to those cells. Oversized cells are split
recursively, so the number of cells grows with the table. Each cell is then joined independently.

The vectors within ``r / 2`` of their pivot form the cell's core. They all match each other, so
links within a large cluster of near-duplicates are counted without pairwise comparison.

Pivot selection affects only the cost, never the result. On high-dimensional data with little
structure, most cells are neighbors and the cost approaches an all-pairs comparison per group.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from candleflow.llm.frames import group_salts, salted_join, deduplicate_by_id
from candleflow.llm.tiles import find_oversized_cells, in_tiles, merge_components
from candleflow.llm.vectors import as_matrix, is_finite
from candleflow.operators.graph import connected_components
from candleflow.operators.joins import join_lookup
from candleflow.workspace import materialize

# Number of vectors per tile side. About two pivots are sampled per this many vectors.
TILE_VECTORS = 2048
# Approximate maximum number of child cells per split.
FAN_OUT = 256

# A cell is split again once its host count reaches this multiple of the tile size.
_OVERSIZED_CELL_FACTOR = 4
# Distance tolerance, so that rounding errors cannot drop a link or add a vector to a core.
_EPSILON = 1e-6
# Minimum pivot separation on top of the radius. Closer pivots would not split the data.
_MIN_PIVOT_GAP = 1e-3


def find_similar_embeddings(
    vectors: DataFrame,
    threshold: float,
    group_column: str | None = None,
    tile_vectors: int = TILE_VECTORS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Link vectors in the same group whose float64 cosine similarity is at least ``threshold``.

    Returns one row per id with ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    A row has no links if its group or vector is null, or if the vector is empty, all zeros, or has
    a null or non-finite element. Vectors of different lengths are never linked. Rows are
    deduplicated by id, and null ids are dropped. Other columns are ignored. Empty input produces
    empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    if tile_vectors < 1 or fan_out < 2:
        raise ValueError("tile_vectors must be positive, and fan_out at least 2")
    df = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        (F.col(group_column) if group_column else F.lit(0)).alias("group"),
        F.col(vector_column).alias("vector"),
    )
    df = deduplicate_by_id(df, F.struct("group", "vector"))
    is_valid = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    # Collapse identical vectors so that each is compared once, weighted by its count.
    distinct_vectors = (
        df.filter(is_valid & F.col("group").isNotNull())
        .groupBy("group", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), group_salts())
    )
    distinct_vectors = materialize(distinct_vectors, "distinct-vectors")

    members = _build_cell_members(
        distinct_vectors, np.sqrt(2 - 2 * threshold), tile_vectors, fan_out
    )
    partial_links = materialize(
        _link_cells(members, threshold, tile_vectors), "vector-links"
    )
    link_counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
    node_results = (
        distinct_vectors.withColumnRenamed("id", "node")
        .join(link_counts, "node", "left")
        .join(
            connected_components(partial_links.select("node", "root")), "node", "left"
        )
    )
    component_id = F.coalesce("root", "node", "id")
    return salted_join(df, node_results, "group", "vector").select(
        F.col("id").alias("vec_id"),
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def find_neighboring_cells(
    points: np.ndarray,
    pivots: np.ndarray,
    radius: float,
    is_host: np.ndarray | bool = True,
) -> list[np.ndarray]:
    """Return each unit vector's cell indices in ascending order. A host's home cell comes last.

    Hosts of two different cells are compared in the lower-indexed one, so a host is never
    replicated to a higher cell. A replica has no home cell for other vectors to be replicated to,
    so it is assigned to every neighboring cell.
    """
    distances = _distances(points, pivots)
    home_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1, keepdims=True)
    # The triangle inequality bounds `distances - min_distances` by 2 r. In Euclidean space the
    # bound tightens by the ratio of the pivot-to-pivot distance to the path length via the point.
    path_lengths = distances + min_distances
    pivot_distances = _distances(pivots, pivots)[home_cells]
    is_neighbor = (
        distances - min_distances
    ) * path_lengths <= 2 * radius * pivot_distances + _EPSILON
    max_cells = np.where(is_host, home_cells, len(pivots))
    return [
        np.flatnonzero(row[: max_cell + 1])
        for row, max_cell in zip(is_neighbor, max_cells)
    ]


def _build_cell_members(
    vectors: DataFrame, radius: float, tile_vectors: int, fan_out: int
) -> DataFrame:
    """Assign each vector to its home ``cell`` as a ``host``, and replicate it to neighboring cells.

    A cell's id is one of its hosts' ids: the smallest for a whole group, otherwise the pivot's.
    """
    keyed_vectors = vectors.withColumn(
        "space", F.struct("group", F.size("vector").alias("length"))
    )
    row_count = F.count("*")
    groups = keyed_vectors.groupBy("space").agg(
        F.min("id").alias("cell"), row_count.alias("hosts"), row_count.alias("members")
    )
    groups = materialize(groups, "vector-groups")
    members = join_lookup(keyed_vectors, groups.select("space", "cell"), "space")
    members = members.withColumn("host", F.lit(True))
    cells_to_split = groups.drop("space")
    leaf_dfs = []
    while True:
        members = _split_cells(
            join_lookup(members, cells_to_split, "cell"), radius, tile_vectors, fan_out
        )
        cell_sizes = members.groupBy("cell", "parent_hosts").agg(
            F.count_if("host").alias("hosts"), row_count.alias("members")
        )
        # A cell that retains most of its parent's hosts is too dense to split, so it is tiled.
        should_split = F.col("hosts").between(
            _OVERSIZED_CELL_FACTOR * tile_vectors, F.col("parent_hosts") * 0.75
        )
        cells_to_split = materialize(
            cell_sizes.filter(should_split).drop("parent_hosts"), "crowded-cells"
        )
        if cells_to_split.isEmpty():
            return reduce(lambda a, b: a.unionByName(b), leaf_dfs, members)
        leaf_dfs.append(join_lookup(members, cells_to_split, "cell", "anti"))


def _split_cells(
    members: DataFrame, radius: float, tile_vectors: int, fan_out: int
) -> DataFrame:
    """Split each cell into one child cell per pivot.

    Input rows must include their cell's ``hosts`` and ``members`` counts. Members are assigned in
    chunks, and each chunk receives only its own cell's pivots.
    """
    vector_ddl = f"vector {members.schema['vector'].dataType.simpleString()}"
    members = members.withColumn(
        "chunks", F.ceil(F.col("members") / (2 * tile_vectors))
    )
    sample_size = F.least(2 + 2 * F.col("hosts") / tile_vectors, F.lit(fan_out))
    is_sampled = F.pmod(F.xxhash64("hosts", "id"), F.col("hosts")) < sample_size
    candidates = members.filter(
        F.col("host") & (is_sampled | (F.col("id") == F.col("cell")))
    )
    candidates = candidates.select("cell", "chunks", "id", "vector").groupBy("cell")
    pivots = candidates.applyInArrow(
        lambda table: _select_pivots(table, radius),
        f"cell long, chunks long, id long, {vector_ddl}",
    )
    pivots = materialize(pivots, "pivots")

    def group_by_chunk(df: DataFrame, chunk_id: Column, *columns: str) -> GroupedData:
        return df.select("cell", chunk_id.alias("chunk"), *columns).groupBy(
            "cell", "chunk"
        )

    member_chunk_id = F.pmod(F.xxhash64("id"), F.col("chunks"))
    all_chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    chunks = group_by_chunk(
        members, member_chunk_id, "id", "copies", "vector", "host", "hosts"
    )
    assignments = chunks.cogroup(
        group_by_chunk(pivots, all_chunk_ids, "id", "vector")
    ).applyInArrow(
        lambda chunk, cell_pivots: _assign_cells(chunk, cell_pivots, radius),
        f"id long, copies long, {vector_ddl}, host boolean, hosts long, "
        "cells array<long>, core boolean",
    )
    is_home_cell = F.col("host") & (F.col("cell") == F.element_at("cells", -1))
    return (
        materialize(assignments, "vector-cells")
        .withColumn("cell", F.explode("cells"))
        .withColumns({"host": is_home_cell, "core": is_home_cell & F.col("core")})
        .selectExpr(
            "cell", "id", "copies", "vector", "host", "core", "hosts AS parent_hosts"
        )
    )


def _select_pivots(candidates: pa.Table, radius: float) -> pa.Table:
    """Greedily select pivots in id order, skipping candidates too close to a selected pivot."""
    candidates = candidates.sort_by("id")
    points = _unit(as_matrix(candidates["vector"]))
    selected = []
    for row, distances in enumerate(_distances(points, points)):
        if (distances[selected] > radius + _MIN_PIVOT_GAP).all():
            selected.append(row)
    return candidates.take(selected)


def _assign_cells(chunk: pa.Table, pivots: pa.Table, radius: float) -> pa.Table:
    """Add each member's ``cells`` and a flag for whether it is in the last cell's ``core``."""
    cells, is_core = [], []
    if len(chunk):
        pivots = pivots.sort_by("id")
        points, centers = (
            _unit(as_matrix(table["vector"])) for table in (chunk, pivots)
        )
        cell_indices = find_neighboring_cells(
            points, centers, radius + _EPSILON, chunk["host"].to_numpy()
        )
        pivot_ids = pivots["id"].to_numpy()
        home_centers = centers[[indices[-1] for indices in cell_indices]]
        cells = [pivot_ids[indices] for indices in cell_indices]
        is_core = np.linalg.norm(points - home_centers, axis=1) < radius / 2 - _EPSILON
    return (
        chunk.drop_columns(["cell", "chunk"])
        .append_column("cells", pa.array(cells, pa.list_(pa.int64())))
        .append_column("core", pa.array(is_core, pa.bool_()))
    )


def _link_cells(members: DataFrame, threshold: float, tile_vectors: int) -> DataFrame:
    """Return partial ``links`` counts per ``node``, each with a local component ``root``."""
    is_core, is_host = F.col("core"), F.col("host")
    cell_stats = members.groupBy("cell").agg(
        F.min(F.when(is_core, F.col("id"))).alias("core_root"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        (
            F.count_if(is_core) > F.greatest(F.count_if(~is_host), F.lit(tile_vectors))
        ).alias("dense"),
    )
    dense_cells = materialize(cell_stats.filter("dense").drop("dense"), "dense-cells")
    members = join_lookup(members, dense_cells, "cell", "left")
    is_dense = F.col("core_root").isNotNull()
    core_links = members.filter(is_dense & is_core).selectExpr(
        "id", "core_root", "core_copies - copies"
    )

    # Tiling skips comparisons within one subset of members: the replicas, or the core if it is
    # larger (a dense cell).
    tile_members = members.select(
        "cell",
        "id",
        "copies",
        "vector",
        is_host.alias("at_home"),
        F.when(is_dense, ~is_core).otherwise(is_host).alias("host"),
        F.lit(1).alias("weight"),
    )
    tiles = in_tiles(
        tile_members, find_oversized_cells(tile_members, tile_vectors)
    ).groupBy("tile")
    tile_links = tiles.applyInArrow(
        lambda tile: _join_tile(tile, threshold), "node long, root long, links long"
    )
    return tile_links.union(core_links)


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and smallest connected id for each linked vector in this tile."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_left = tile["left"].to_numpy()
    is_home_cell = tile["at_home"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(tile["right"].to_numpy())
    points = _unit(as_matrix(tile["vector"]))
    is_linked = points[left] @ points[right].T >= threshold
    is_linked &= ~is_left[right] | (left[:, None] < right)
    is_linked &= is_home_cell[left][:, None] | is_home_cell[right]
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for row in np.flatnonzero(is_linked.any(axis=1)):
        neighbors = right[is_linked[row]]
        link_counts[left[row]] += copies[neighbors].sum()
        link_counts[neighbors] += copies[left[row]]
        merge_components(roots, np.append(neighbors, left[row]))
    return pa.table({"node": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ other_points.T, 0))

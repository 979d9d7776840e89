"""Near-duplicate text detection using an inverted index over MinHash signatures.

1. Deduplicate texts with identical shingle sets. Index each set by every (position, value) pair
   of its signature. Near duplicates collide in at least ``t`` of these ``n`` posting lists.
2. Apply prefix filtering: with lists sorted by length, such a pair must collide within the first
   ``n - t + 1`` lists of both documents. The longer lists, dominated by boilerplate, are skipped.
3. Pick the most typical document of each remaining list as its leader, and group lists by leader
   into cells. Each text is then shuffled to a few cells rather than to every list or candidate.
4. Within a cell, merge each document's lists, skipping entries already in its component. Count
   collisions for the rest, and verify candidates with ``t`` or more on the full shingle sets.
5. Split oversized cells into chunks that each include the leader, and self-join each chunk. Only
   members left outside the cell's largest component are then compared with all other members.
   This keeps the cost linear for large duplicate clusters without missing any pair.
6. If many members remain outside, e.g. due to shared boilerplate, count their shingles first and
   prune texts that have too many shingles exclusive to their component to match another one.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from candleflow.functions.reuse import shared
from candleflow.llm.batches import slice_text_batches
from candleflow.llm.frames import (
    broadcast_if_small,
    group_salts,
    select_id_and_text,
    salted_join,
    deduplicate_by_id,
    unwrap_columns,
    wrap_columns,
)
from candleflow.llm.shingles import (
    IntersectionCounter,
    SimilarityConfig,
    shingle_set,
    signature,
)
from candleflow.llm.tiles import find_oversized_cells, in_tiles, merge_components
from candleflow.operators.graph import connected_components
from candleflow.operators.joins import allow_skew_join
from candleflow.workspace import materialize

# Shingle capacity of one side of a tile. Each document adds a fixed overhead for its signature.
TILE_SHINGLES = 400_000
_DOCUMENT_WEIGHT = 200
# Replicating a text to this many tiles costs no more than counting its shingles.
_FEW_CHUNKS = 4

_SKETCH = "id long, version long, n_shingles long, digest binary, signature array<long>"
_SET = "cell long, id long, root long, size long, shingles array<long>"


def find_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Returns one row per id with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    cluster) and ``kept`` (true for that id). Every match is verified exactly on the full texts.

    Null or blank texts have no shingles and never match. Rows are deduplicated by id, and rows
    with a null id are dropped. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "version", F.xxhash64("text")
    )
    sketches = texts.mapInArrow(partial(_compute_minhashes, resemblance), _SKETCH)
    sketches = materialize(deduplicate_by_id(sketches, F.col("version")), "signatures")
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min("id").alias("id"), F.first("signature").alias("signature")
    )

    members = materialize(
        _build_cell_members(distinct_sets, resemblance.least_collisions()),
        "cell-members",
    )
    candidate_ids = materialize(members.select("id").distinct(), "candidates")
    # Spark splits a skewed id in this join only if no later step relies on the join's partitioning.
    texts = shared(texts.join(broadcast_if_small(candidate_ids), "id", "semi"))
    texts = deduplicate_by_id(texts, F.col("version"))
    weights = sketches.select(
        "id", (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    members = materialize(
        members.join(weights, "id").join(texts.drop("version"), "id"), "cells"
    )
    roots = _link_cells(members, resemblance, tile_shingles)

    representatives = by_digest.agg(F.min("id").alias("node"), group_salts()).join(
        roots, "node", "left"
    )
    component = F.coalesce("root", "node", "id")
    return salted_join(sketches, representatives, "digest").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unchanged row of ``docs`` per cluster found by ``find_near_duplicates``.

    Rows with a null id belong to no cluster and are all retained.
    """
    rows = wrap_columns(
        docs, id=F.col(id_column).cast("long"), version=F.xxhash64(text_column)
    )
    clusters = find_near_duplicates(
        docs, resemblance, id_column=id_column, text_column=text_column
    )
    duplicate_ids = clusters.filter(~F.col("kept")).select(F.col("doc_id").alias("id"))
    # Duplicate ids are reduced map-side. The join reuses that shuffle but must not be pushed below it.
    deduplicated = shared(deduplicate_by_id(rows, F.col("version")), ["id"]).join(
        duplicate_ids, "id", "anti"
    )
    return unwrap_columns(deduplicated.unionByName(rows.filter("id IS NULL")))


def _compute_minhashes(
    resemblance: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    salts = resemblance.salts()
    for batch in slice_text_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], resemblance)
        signatures = [signature(shingles, salts) for shingles in shingle_sets]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "version": batch["version"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "signature": pa.array(signatures, pa.list_(pa.int64())),
            }
        )


def _shingle_sets(texts: pa.Array, resemblance: SimilarityConfig) -> list[np.ndarray]:
    return [
        shingle_set(text, resemblance.words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _build_cell_members(distinct_sets: DataFrame, min_collisions: int) -> DataFrame:
    """Return, per ``cell`` and ``id``, the cell's posting list ``codes`` in that document's prefix."""
    signatures = shared(distinct_sets.select("id", "signature"))
    postings = signatures.select("id", F.explode("signature").alias("code"))
    posting_counts = postings.groupBy("code").count().filter("count > 1")
    # Singleton posting lists come first in a document's prefix and contain no candidates.
    prefix = F.slice("lists.code", 1, F.size("lists") - min_collisions + 1)
    prefixes = (
        postings.join(allow_skew_join(posting_counts), "code")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "code"))).alias("lists"),
            F.sum("count").alias("typicality"),
        )
        .filter(F.size("lists") >= min_collisions)
        .select("id", "typicality", F.explode(prefix).alias("code"))
    )
    prefixes = materialize(prefixes, "prefixes")
    leader = F.max(F.struct("typicality", "id"))["id"]
    leaders = prefixes.groupBy("code").agg(
        leader.alias("cell"), F.count("*").alias("count")
    )
    cell_postings = prefixes.join(
        allow_skew_join(leaders.filter("count > 1").drop("count")), "code"
    )
    return cell_postings.groupBy("cell", "id").agg(
        F.collect_list("code").alias("codes")
    )


def _link_cells(
    members: DataFrame, resemblance: SimilarityConfig, capacity: int
) -> DataFrame:
    """Map each linked ``node`` to the ``root`` of its connected component."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        edges = tiles.groupBy("tile").applyInArrow(
            lambda tile: _join_tile(tile, resemblance), "node long, root long"
        )
        return materialize(edges, "text-links")

    initial_members = members.withColumns(
        {"host": F.col("id") == F.col("cell"), "root": F.col("id")}
    )
    oversized = find_oversized_cells(initial_members, capacity)
    both_sides = {"left": F.lit(True), "right": F.lit(True)}
    roots = connected_components(
        find_edges(in_tiles(initial_members, oversized).withColumns(both_sides))
    )

    chunked_cells = oversized.filter("guest_chunks > 1")
    if chunked_cells.isEmpty():
        return roots
    members = members.join(broadcast_if_small(chunked_cells), "cell", "semi")
    members = members.join(roots.withColumnRenamed("node", "id"), "id", "left")
    members = members.withColumn("root", F.coalesce("root", "id"))
    component_sizes = members.groupBy("cell", "root").count()
    main_root = F.max(F.struct("count", "root"))["root"]
    disconnected_cells = component_sizes.groupBy("cell").agg(
        main_root.alias("main"), F.count("*").alias("parts")
    )
    disconnected_cells = materialize(
        disconnected_cells.filter("parts > 1").drop("parts"), "divided-cells"
    )
    members = members.join(broadcast_if_small(disconnected_cells), "cell")
    members = members.withColumn("host", F.col("root") != F.col("main"))
    oversized = find_oversized_cells(members, capacity)
    cells_to_prune = oversized.filter(F.col("host_chunks") > _FEW_CHUNKS).select("cell")
    if not cells_to_prune.isEmpty():
        members = _prune_candidates(
            members, broadcast_if_small(cells_to_prune), resemblance
        )
        oversized = find_oversized_cells(members, capacity)
    new_edges = find_edges(in_tiles(members, oversized))
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _prune_candidates(
    members: DataFrame, cells: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Drop ``members`` of ``cells`` that provably cannot match another component in their cell.

    Texts in different components can share only shingles that occur in multiple components. Their
    union includes all shingles of one text, plus the other's shingles exclusive to its component.
    """
    texts = members.join(cells, "cell", "semi").select("cell", "id", "root", "text")
    shingle_sets = materialize(
        texts.mapInArrow(partial(_list_shingles, resemblance), _SET), "shingles"
    )
    postings = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shingle_flags = postings.groupBy("cell", "shingle").agg(
        F.expr("min(root) < max(root) AS several")
    )
    shared_postings = postings.join(
        allow_skew_join(shingle_flags.filter("several")), ["cell", "shingle"], "semi"
    )
    shared_counts = materialize(
        shared_postings.groupBy("cell", "id", "size").count(), "crossing-shingles"
    )
    min_exclusive = shared_counts.groupBy("cell").agg(
        F.expr("min(size - count) AS alone")
    )
    numerator, denominator = resemblance.ratio()
    can_match = (
        F.col("count") * denominator >= (F.col("size") + F.col("alone")) * numerator
    )
    candidates = (
        shared_counts.join(allow_skew_join(min_exclusive), "cell")
        .filter(can_match)
        .select("cell", "id")
    )
    candidates = broadcast_if_small(materialize(candidates, "hopeful-members"))
    return members.join(cells, "cell", "anti").unionByName(
        members.join(candidates, ["cell", "id"])
    )


def _list_shingles(
    resemblance: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in _shingle_sets(batch["text"], resemblance)
        ]
        with_sizes = batch.drop_columns("text").append_column(
            "size", pa.array(map(len, shingle_sets))
        )
        yield with_sizes.append_column(
            "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
        )


def _join_tile(tile: pa.Table, resemblance: SimilarityConfig) -> pa.Table:
    """Run a similarity join on one tile and map each merged root to its new, smallest root."""
    codes = tile["codes"].to_pylist()
    initial_roots = tile["root"].to_numpy()
    is_pending = tile["right"].to_numpy().copy()
    rows_by_code = defaultdict(list)
    for row in np.flatnonzero(is_pending).tolist():
        for code in codes[row]:
            rows_by_code[code].append(row)
    posting_lists = {code: np.array(rows) for code, rows in rows_by_code.items()}

    shingle_sets = _shingle_sets(tile["text"], resemblance)
    salts = resemblance.salts()
    min_collisions = resemblance.least_collisions()
    signatures = np.array([signature(shingles, salts) for shingles in shingle_sets])
    counter = IntersectionCounter(shingle_sets)
    numerator, denominator = resemblance.ratio()
    roots = initial_roots.copy()
    for row in np.flatnonzero(tile["left"].to_numpy()):
        is_pending[row] = False
        is_eligible = is_pending & (roots != roots[row])
        if not is_eligible.any():
            continue
        has_collision = np.zeros(len(roots), bool)
        for code in posting_lists.keys() & codes[row]:
            has_collision[posting_lists[code]] = True
        candidates = np.flatnonzero(has_collision & is_eligible)
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_collisions
        ]
        intersection = counter.shared(row, candidates)
        union = counter.sizes[row] + counter.sizes[candidates] - intersection
        merge_components(
            roots,
            np.append(candidates[intersection * denominator >= union * numerator], row),
        )
    _, first_rows = np.unique(initial_roots, return_index=True)
    return pa.table({"node": initial_roots, "root": roots}).take(
        first_rows[initial_roots[first_rows] != roots[first_rows]]
    )

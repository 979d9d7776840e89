"""Test near-duplicate detection against an all-pairs comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candleflow.llm import minhash, shingles
from candleflow.llm.minhash import drop_near_duplicates, find_near_duplicates
from candleflow.llm.shingles import SimilarityConfig, shingle_set, signature
from candleflow.llm.tiles import find_oversized_cells, in_tiles
from tests.llm.corpus import (
    find_connected_components,
    documents,
    get_physical_plan,
    prose,
    track_tile_row_counts,
    with_conflicting_columns,
    words,
)


def deduplicate_brute_force(texts: list[str], shingle_size: int) -> list[tuple]:
    word_lists = [text.split() for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size, 0) + 1)
        }
        for w in word_lists
    ]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [(n, len(shingle_sets[n]), root, root == n) for n, root in roots.items()]


def apply_random_edits(
    base_words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited_words = list(base_words)
    for i in rng.sample(range(len(edited_words)), num_edits):
        edited_words[i] = f"w{rng.randrange(10**9)}"
    return edited_words


@pytest.mark.parametrize("tile_shingles", [400_000, 4_000])
def test_duplicate_groups_match_brute_force(spark, tile_shingles):
    rng = random.Random(0)
    cluster = [
        apply_random_edits(words(150, 1), rng.randrange(7), rng) for _ in range(150)
    ]
    # Each outlier is far from the cluster center but close to one member, which may be in any chunk.
    outliers = [apply_random_edits(member, 3, rng) for member in cluster[:60]]
    chain = [words(400, 2)[start : start + 100] for start in range(0, 300, 9)]
    boilerplate = [
        words(60, 3) + words(rng.randrange(4, 30), 100 + n) for n in range(60)
    ]
    singletons = [words(n + 1, 200 + n) for n in range(40)]
    texts = [
        " ".join(text)
        for text in cluster + outliers + chain + boilerplate + singletons + cluster[:9]
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, list(enumerate(texts)))
    results = find_near_duplicates(
        docs_df, SimilarityConfig(words=4), tile_shingles
    ).collect()
    assert sorted(map(tuple, results)) == deduplicate_brute_force(texts, 4)


@pytest.mark.parametrize("own_words", [12, 25])
def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, own_words
):
    texts = [words(80, 0) + words(own_words, 1 + n) for n in range(300)]
    if own_words > 20:
        texts += [text[:-1] for text in texts[:6]]
    texts = [" ".join(text) for text in texts]
    tile_row_counts = track_tile_row_counts(monkeypatch, minhash)
    result_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), tile_shingles=3_000
    )
    assert sorted(map(tuple, result_df.collect())) == deduplicate_brute_force(texts, 5)
    assert sum(tile_row_counts) < 3 * len(texts)


def test_handles_edge_case_rows(spark):
    long_words = words(60_000, 4)
    boundary_words = words(104, 5)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[
            (5, "Two\x0bWORDS"),
            (6, " two words "),
            (7, "words two"),
            (8, "É"),
            (9, "é"),
        ],
        *[
            (10, "a\xa0b c d e f"),
            (11, "x x x x x x x"),
            (12, "x x x x x"),
            (13, "x x x x"),
        ],
        *[
            (14, " ".join(long_words)),
            (15, " ".join(long_words[500:])),
            (16, " ".join(long_words[:30_000])),
        ],
        # Sharing 80 of 100 shingles meets the Jaccard threshold; sharing 79 does not.
        *[
            (17, " ".join(boundary_words)),
            (18, " ".join(boundary_words[:84])),
            (19, " ".join(boundary_words[-83:])),
        ],
        *[(20, "again"), (20, "again"), (None, "again"), (None, "again")],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results = sorted(find_near_duplicates(docs_df).collect())
    assert {row.doc_id: row.component_id for row in results if not row.kept} == {
        6: 5,
        12: 11,
        15: 14,
        18: 17,
    }
    assert [row.n_shingles for row in results[:13]] == [0] * 4 + [1] * 9
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    retained_ids = sorted(row.doc_id or 0 for row in deduplicated_df.collect())
    assert retained_ids == [0, 0, *(row.doc_id for row in results if row.kept)]


def test_partially_deduplicates_ids_before_shuffle(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, "again")] * 50 + [(2, "other")])
    )
    pre_shuffle_plan = (
        get_physical_plan(deduplicated_df)
        .partition("Scan ExistingRDD")[0]
        .split("Exchange")[-1]
    )
    assert "row_number(), 1, Partial" in pre_shuffle_plan
    assert "Join" not in pre_shuffle_plan
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_collision_counts_at_threshold_are_binomial():
    config = SimilarityConfig()
    collisions = []
    for seed in range(2000):
        text = words(104, seed)
        shingle_sets = (
            shingle_set(" ".join(part).encode(), 5) for part in (text, text[:84])
        )
        collisions.append(
            np.equal(*(signature(s, config.salts()) for s in shingle_sets)).sum()
        )
    assert np.mean(collisions) == pytest.approx(64 * 0.8, abs=0.3)
    assert np.std(collisions) == pytest.approx(3.2, abs=0.2)
    assert min(collisions) >= config.least_collisions()


def test_signature_is_independent_of_hash_batch_size(monkeypatch):
    hashes = shingle_set(prose(3000, 0).encode(), 5)
    salts = SimilarityConfig().salts()
    expected = signature(hashes, salts)
    monkeypatch.setattr(shingles, "_HASHED_AT_ONCE", 100)
    assert signature(hashes, salts).tolist() == expected.tolist()


def test_host_is_paired_with_each_cell_member_in_exactly_one_tile(spark):
    members_df = spark.range(70).selectExpr(
        "id", "id < 64 AS cell", "id % 3 = 0 AS host", "1 AS weight"
    )
    tiles = in_tiles(members_df, find_oversized_cells(members_df, 8)).groupBy("tile")
    compared_pairs = []
    for _, tile in tiles.agg(F.collect_list(F.struct("id", "left", "right"))).collect():
        assert len(tile) < 32
        pairs = combinations(sorted(tile), 2)
        compared_pairs += [
            (a.id, b.id)
            for a, b in pairs
            if (a.left and b.right) or (b.left and a.right)
        ]
    same_cell_pairs = [
        (a, b) for a, b in combinations(range(70), 2) if (a < 64) == (b < 64)
    ]
    assert sorted(compared_pairs) == [
        (a, b) for a, b in same_cell_pairs if a % 3 == 0 or b % 3 == 0
    ]


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1)

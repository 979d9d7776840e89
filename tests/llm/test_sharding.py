"""Tests for jump consistent hashing and slot assignment within shards."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candleflow.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def reference_jump_hash(key: int, num_buckets: int) -> int:
    key, bucket, next_bucket = key % 2**64, -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_counts = [1, 2, 8, 9, 40, 1000, 2**31 - 1]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    for key, *shards in keys_df.select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    ).collect():
        assert shards == [
            reference_jump_hash(key, num_shards) for num_shards in shard_counts
        ]


def test_resharding_moves_proportional_share_of_rows_only_to_new_shards(spark):
    moved_rows = rows_to_move(spark.range(20_000), 40, 50, "id").collect()
    assert all(row.shard < 40 <= row.new_shard < 50 for row in moved_rows)
    assert len(moved_rows) == pytest.approx(20_000 / 5, rel=0.05)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        assign_shards(spark.range(0, 9000, 1, n), 3, "id").collect() for n in (1, 5)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)
    assert_contiguous_slots(single_partition_rows)


def test_hot_key_rows_stay_in_one_shard(spark):
    skewed_df = spark.range(300).selectExpr(
        "id AS doc_id", "if(id < 250, 'hot', string(id)) AS host"
    )
    assigned_rows = assign_shards(skewed_df, 4, key_column="host").collect()
    assert len({row.shard for row in assigned_rows if row.host == "hot"}) == 1
    assert_contiguous_slots(assigned_rows)


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [(None, None, None), (None, ""), (1, "a"), (1, "a"), (2, prose(50_000, 0))]
    assigned_rows = assign_shards(
        with_conflicting_columns(documents(spark, rows)), 2
    ).collect()
    assert len(assigned_rows) == 5
    assert {(row.block, row.row, row["odd.name"]) for row in assigned_rows} == {
        ("mine",) * 3
    }
    assert_contiguous_slots(assigned_rows)
    assert assign_shards(documents(spark, []), 2).count() == 0


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    assigned_df = assign_shards(
        documents(spark, [(n, prose(3, n)) for n in range(60)]), 2
    )
    write_shards(assigned_df, f"{tmp_path}/out")
    files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    written_texts = [
        row.text for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert written_texts == [
        row.text for row in assigned_df.where("shard = 1").orderBy("slot").collect()
    ]


def test_plan_has_no_python_udf_or_single_partition_shuffle(spark):
    plan = get_physical_plan(assign_shards(spark.range(9), 40, "id"))
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_rejects_zero_shards():
    with pytest.raises(ValueError):
        jump_hash(None, 0)

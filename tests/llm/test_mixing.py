"""Tests for weighted per-source target sizes and the systematic sampling used to reach them."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from candleflow.llm.mixing import (
    MixConfig,
    cycled_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from candleflow.llm.prefix_sums import prefix_sums
from tests.llm.corpus import documents, prose, with_conflicting_columns


def make_document_sizes_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, bytes long")


def test_prefix_sums_match_sequential_running_total(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["a", None]),
            rng.randrange(5),
            rng.randrange(3),
            n,
            rng.randrange(9),
        )
        for n in range(200)
    ]
    df = spark.createDataFrame(
        rows, "kind string, outer int, inner int, n int, amount long"
    )
    running_totals, expected = Counter(), {}
    for kind, _, _, n, amount in sorted(rows, key=lambda row: row[1:4]):
        expected[n] = running_totals[kind]
        running_totals[kind] += amount
    result_df = prefix_sums(df, "amount", "kind", ["outer", "inner"], ["n"])
    assert dict(result_df.select("n", "before").collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    # Sources sort by code point as B, a, é, null, with weights 3, 1, 2, 3 and a total target of 1,500.
    # B is capped immediately, and é after its share of B's excess. The others split the remaining 960.
    rows = [(1, "B", 50), (2, "a", 330), (3, "é", 220), (4, None, 400)]
    config = MixConfig(cycled_weights(3, 1, 2), total_ratio=1.5, max_epochs=2)
    plan_df = plan_mix(make_document_sizes_df(spark, rows), config, F.col("bytes"))
    targets = dict(plan_df.select("source", "target").collect())
    assert targets == pytest.approx({"B": 100, "a": 240, "é": 440, None: 720})


def test_sampled_size_is_within_one_document_of_source_target(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.choice("aaabc"), int(rng.lognormvariate(4, 1.2))) for n in range(3000)
    ]
    config = MixConfig(named_weights({"a": 1, "b": 1.1, "c": 0.2}))
    plan_rows = plan_mix(
        make_document_sizes_df(spark, rows), config, F.col("bytes")
    ).collect()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) < max(row.size for row in source_rows)
    repartitioned_rows = plan_mix(
        make_document_sizes_df(spark, rows[::-1]).repartition(7), config, F.col("bytes")
    ).collect()
    assert sorted(repartitioned_rows) == sorted(plan_rows)


def test_upsamples_edge_case_rows_unchanged(spark):
    rows = [
        (None, "no id", None),
        (1, None, None),
        (2, "twice over", "web"),
        (2, "twice over", "web"),
        (3, prose(100_000, 0), "web"),
        (4, " \t\n", "blank"),
        (5, "not wanted", "spam"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    config = MixConfig(
        named_weights({None: 1, "web": 1, "blank": 1}), total_ratio=9, max_epochs=3
    )
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_rows = [row for row in docs_df.collect() if row.source in (None, "web")]
    assert Counter(mixed_df.collect()) == Counter(expected_rows * 3)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), MixConfig(cycled_weights(1))).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        named_weights({"web": -1})

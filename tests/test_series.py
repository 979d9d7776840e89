"""Tests that block-partitioned computations match sequential results for any block size."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from candleflow.operators.graph import connected_components
from candleflow.operators.joins import join_lookup
from candleflow.operators.series import Series
from candleflow.schemas import DOUBLE, LONG, STRING, record
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, values

SCHEMA = record(key=STRING, place=LONG, value=DOUBLE)
SERIES_LENGTHS = {"long": 1500, "short": 3, "single": 1}


def generate_series(key: str) -> list[dict]:
    rng = random.Random(key)
    positions = sorted(rng.sample(range(-2000, 2000), SERIES_LENGTHS[key]))
    return [
        {"key": key, "place": position, "value": rng.uniform(1, 9)}
        for position in positions
    ]


def compute_expected_rows(**column_funcs) -> list[dict]:
    """Return the input rows with each given column computed from the ordered values per key."""
    rows = []
    for key in SERIES_LENGTHS:
        key_rows = generate_series(key)
        computed = {
            name: list(func([r["value"] for r in key_rows]))
            for name, func in column_funcs.items()
        }
        rows += [
            {**row, **{n: c[i] for n, c in computed.items()}}
            for i, row in enumerate(key_rows)
        ]
    return rows


@pytest.fixture(params=[0, 3, 11], ids=lambda bits: f"blocks_of_{2**bits}")
def series(spark, request) -> Series:
    df = make_dataframe(spark, SCHEMA, compute_expected_rows()).repartition(3)
    return Series(df, ["key"], "place", F.shiftright("place", request.param))


def test_running_sum(series):
    expected = compute_expected_rows(
        so_far=accumulate, total=lambda v: [sum(v)] * len(v)
    )
    assert_same_rows(series.running_sum(F.col("value"), "so_far", "total"), expected)


def test_max_before(series):
    expected = compute_expected_rows(reached=lambda v: [None, *accumulate(v, max)])
    assert_same_rows(series.max_before(F.col("value"), "reached"), expected)


@pytest.mark.parametrize(("before", "after"), [(1, 0), (3, 2)])
def test_sliding_window(series, before, after):
    result_df = series.with_neighbours(
        lambda window: {
            "near": F.sum("value").over(window.rowsBetween(-before, after))
        },
        before,
        after,
    )
    expected = compute_expected_rows(
        near=lambda v: [
            sum(v[max(0, i - before) : i + after + 1]) for i in range(len(v))
        ]
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("step", [2**12, 2**26, 2**42, 2**52])
def test_sliding_window_with_sparse_ids(spark, step):
    def scale_ids(rows: list[dict]) -> list[dict]:
        return [{**row, "place": row["place"] * step} for row in rows]

    series = Series.by_counter(
        make_dataframe(spark, SCHEMA, scale_ids(compute_expected_rows())),
        ["key"],
        "place",
    )
    result_df = series.with_neighbours(
        lambda window: {"near": F.sum("value").over(window.rowsBetween(-2, 1))}, 2, 1
    )
    expected = compute_expected_rows(
        near=lambda v: [sum(v[max(0, i - 2) : i + 2]) for i in range(len(v))]
    )
    assert_same_rows(result_df, scale_ids(expected))


@pytest.mark.parametrize("step", [2**12, 2**26, 2**52])
def test_running_sum_and_max_before_with_sparse_ids(spark, step):
    def scale_ids(rows: list[dict]) -> list[dict]:
        return [{**row, "place": row["place"] * step} for row in rows]

    series = Series.by_counter(
        make_dataframe(spark, SCHEMA, scale_ids(compute_expected_rows())),
        ["key"],
        "place",
    )
    expected_sums = compute_expected_rows(
        so_far=accumulate, total=lambda v: [sum(v)] * len(v)
    )
    assert_same_rows(
        series.running_sum(F.col("value"), "so_far", "total"), scale_ids(expected_sums)
    )
    expected_maxima = compute_expected_rows(
        reached=lambda v: [None, *accumulate(v, max)]
    )
    assert_same_rows(
        series.max_before(F.col("value"), "reached"), scale_ids(expected_maxima)
    )


@pytest.mark.parametrize("decay", [0.3, 0.999])
def test_decayed_sums(series, decay):
    expected = compute_expected_rows(
        value=lambda v: accumulate(v, lambda acc, x: decay * acc + x)
    )
    assert_same_rows(series.decayed_sums({"value": decay}), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_join_matches_standard_join(spark, how, broadcast_bytes):
    df = make_dataframe(
        spark, SCHEMA, [*compute_expected_rows(), {"key": None}]
    ).repartition(5)
    entries = [("long", 1), ("long", 2), ("single", 3), ("absent", 4), (None, 5)]
    lookup_df = make_dataframe(
        spark, record(key=STRING, n=LONG), [{"key": k, "n": n} for k, n in entries]
    )
    joined_df = join_lookup(df, lookup_df, "key", how, broadcast_bytes)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((350, n) for n in range(300, 350))]
    edges += [(400, 401), (401, 402), (402, 400), (401, 400), (500, 500)]
    edges_df = make_dataframe(
        spark, record(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    nodes_by_root = {0: range(1, 200), 300: range(301, 351), 400: (401, 402)}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert values(connected_components(edges_df), "node", "root") == expected

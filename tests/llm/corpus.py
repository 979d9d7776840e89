"""Small corpora and tokenizers for the tests. All text is synthetic."""

import random
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candleflow.llm.tiles import in_tiles
from candleflow.llm.tokenizing import tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiouü", "lmnrs", "aeo")
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """id row size block shuffled one before real origin rate expected copies target score
    version digest signature place words keywords found labels shard slot bin fill offset tokens
    content time original cell weight root node vector length group rank _salt""".split()


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(padded_rows, "doc_id long, text string, source string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"])
    )


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def unpack_token_ids(packed_tokens: bytes) -> list[int]:
    return np.frombuffer(packed_tokens, "<u4").tolist()


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def track_tile_row_counts(monkeypatch, operator_module) -> list[int]:
    """Return a list that records the output row count of each tile replication in ``operator_module``."""
    row_counts = []

    def replicate_and_count(
        members_df: DataFrame, skewed_groups_df: DataFrame
    ) -> DataFrame:
        tiles_df = in_tiles(members_df, skewed_groups_df)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(operator_module, "in_tiles", replicate_and_count)
    return row_counts

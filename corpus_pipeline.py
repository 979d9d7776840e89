"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the ``documents`` columns and any extra columns. Texts are never truncated, and every stage
accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from candleflow.llm.minhash import drop_near_duplicates
from candleflow.llm.mixing import mix_sources
from candleflow.llm.queries import (
    MIX,
    TOXIC_FROM,
    pack_for_training,
    read_input,
    toxicity_model,
)
from candleflow.llm.shingles import SimilarityConfig
from candleflow.llm.toxicity import drop_toxic
from candleflow.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``.

    Null text is scored as an empty string.
    """
    return drop_toxic(docs, toxicity_model(docs, sf_dir), TOXIC_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Documents with no words or no id are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the target source mix. Null counts as its own source."""
    return mix_sources(docs, MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its chunks into training sequences.

    Null text is encoded as just the end-of-document token.
    """
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir``, so losing an
    executor does not recompute earlier stages. Empty input produces empty output.
    """
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

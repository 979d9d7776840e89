"""Predefined jobs over the tables in a data directory. Each takes a session and that directory.

The jobs run the operators with fixed settings and report sizes and checksums instead of large outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.capture_index import index_captures
from candleflow.llm.embedding_dedup import find_similar_embeddings
from candleflow.llm.license_rules import NAME_PRIORITY, RULES, LicenseRule
from candleflow.llm.licenses import scan_licenses
from candleflow.llm.minhash import find_near_duplicates
from candleflow.llm.mixing import MixConfig, cycled_weights, plan_mix, word_count
from candleflow.llm.packing import pack_documents
from candleflow.llm.search import top_k_search
from candleflow.llm.sharding import assign_shards, shard_for_key
from candleflow.llm.shingles import SimilarityConfig
from candleflow.llm.token_files import read_token_files, write_token_files
from candleflow.llm.tokenizing import DocumentEncoder, tokenizer_path
from candleflow.llm.toxicity import SubwordClassifier, score_toxicity, train_toxicity
from candleflow.llm.vectors import is_finite
from candleflow.llm.warc import write_warc
from candleflow.workspace import new_folder

# Source weights cycle through 3, 1, 2. The mix is 1.5x the input size, with at most two epochs.
MIX = MixConfig(cycled_weights(3, 1, 2), total_ratio=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048
SHARDS = 40
# Per-row overhead in a shard, excluding the text.
ROW_BYTES = 16
TOXIC_FROM = 0.7
# Generic phrases that are reported on every match, even inside a more specific notice.
BASE_PHRASES = (
    LicenseRule("gpl", "gnu license", "gnu general public license", NAME_PRIORITY),
    LicenseRule("apache", "apache license", "apache license", NAME_PRIORITY),
    LicenseRule("cc-by", "cc", "cc by", NAME_PRIORITY),
    LicenseRule("mit", "mit license", "mit license", NAME_PRIORITY),
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbors of every 50th embedding, with vectors quantized to 1/256."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_input(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k_search(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, skip_own_id=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target size."""
    docs = read_input(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return plan_mix(sizes, MIX, F.col("words")).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the captures from their merged index."""
    archives = write_warc(
        read_input(spark, data_dir, "pages"), new_folder(spark, "warc")
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_captures(archives).select(
        *record_columns, "url_key", "range", "position"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of its base phrase matches."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(docs, BASE_PHRASES + RULES).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label, linking pairs with cosine similarity >= 0.93."""
    return find_similar_embeddings(
        read_input(spark, data_dir, "embeddings"), 0.93, "label"
    )


def tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    output_dir = new_folder(spark, "tokens")
    encoder = DocumentEncoder(spark, tokenizer_path("word_bpe_49k.json"), end_id=1)
    write_token_files(read_input(spark, data_dir, "documents"), output_dir, encoder)
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity using a model trained with a third of the labels held out."""
    docs = read_input(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot by id, and its shard after adding one more shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), SHARDS + 1)
    return assign_shards(docs, SHARDS).withColumn("grown_shard", shard_after_resize)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position."""
    return pack_for_training(read_input(spark, data_dir, "documents")).drop("tokens")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.8 on four-word shingles."""
    return find_near_duplicates(
        read_input(spark, data_dir, "documents"), SimilarityConfig(words=4)
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` with byte-level BPE and return the packed pieces with their checksums."""
    encoder = DocumentEncoder(
        docs.sparkSession, tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pack_documents(docs, encoder, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "tokens",
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> SubwordClassifier:
    """Train a classifier on ``docs`` and the labels in ``data_dir``, excluding the held-out set."""
    labels = read_input(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1

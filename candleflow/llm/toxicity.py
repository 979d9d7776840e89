"""Toxicity scoring with a bag-of-subwords classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016): subword
embeddings are averaged and passed to a linear softmax layer, and both are trained jointly.
A misspelt insult shares most of its character n-grams, and so its embeddings, with the original.

Training runs in NumPy on a bounded sample. Inference runs on full texts and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.batches import text_spans
from candleflow.llm.frames import select_id_and_text, deduplicate_by_id
from candleflow.llm.subwords import NUM_BUCKETS, SubwordBags
from candleflow.workspace import materialize

# Minimum log-likelihood ratio for a subword's association with the label to be significant.
_MIN_FEATURE_SIGNIFICANCE = 4.0
# Step size multiplier for embeddings, since each subword is only a tiny fraction of its text.
_STRIDE = 25.0
# Bytes of text tokenized at once. The subwords use roughly a hundred times as much memory.
_SLICE_BYTES = 1 << 19
_MODEL_SCHEMA = "buckets array<long>, vectors array<double>, output array<double>, bias array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample has at most ``sample_rows`` labelled documents, up to half from each class, and at
    most ``sample_bytes`` of text. Only the ``vocabulary`` subwords most associated with toxic texts
    get a trained embedding. The rest count as zero vectors in the mean, which prevents overfitting
    on a small sample. ``sparsity`` is the regularization weight on the embedding norms.
    """

    sample_rows: int = 6000
    sample_bytes: int = 24 << 20
    vocabulary: int = 2048
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.05
    sparsity: float = 2e-5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Embeddings for the selected subword ``buckets`` and a softmax layer over their mean."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Minimize the cross-entropy on binary ``labels`` using full-batch Adam."""
        buckets, log_ratios = _select_predictive_buckets(
            texts, labels, config.vocabulary
        )
        # Subwords that are more specific to toxic texts get a larger effective step size.
        feature_scales = _STRIDE * np.square(log_ratios)
        features = _bucket_frequencies(texts, buckets)
        features *= feature_scales
        vectors, output, bias = _run_gradient_descent(features, labels, config)
        return cls(buckets, vectors * feature_scales[:, None], output, bias)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        buckets, vectors, output, bias = spark.read.parquet(folder).first()
        output = np.reshape(output, (-1, 2))
        vectors = np.reshape(vectors, (len(buckets), len(output)))
        return cls(np.array(buckets, np.int64), vectors, output, np.array(bias))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as a single Parquet row."""
        row = [field.ravel().tolist() for field in astuple(self)]
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(folder)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Null and empty texts embed as zero."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        bucket_weights = np.zeros(NUM_BUCKETS, np.float32)
        bucket_weights[self.buckets] = np.diff(self.vectors @ self.output)[:, 0]
        margins = np.full(len(texts), self.bias[1] - self.bias[0], np.float64)
        for span in text_spans(texts, _SLICE_BYTES):
            margins[span] += SubwordBags(texts[span]).means(bucket_weights)
        return (1 + np.tanh(margins / 2)) / 2

    def score(self, text: Column) -> Column:
        """Apply ``predict`` to a text column through an Arrow UDF."""
        return F.arrow_udf(lambda texts: pa.array(self.predict(texts)), "double")(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> SubwordClassifier:
    """Train a classifier on a deterministic sample of the ``docs`` labelled 0 or 1.

    Labels with no matching document do not count towards the sample limits, so ``labels`` may cover
    a much larger corpus. Text is the only feature. Rows with a null id or label are dropped, and
    null text is treated as empty. Ids are deduplicated and count as toxic if any label is toxic.
    Unless both classes are present, every text gets the same score (0.5 with no examples at all).
    """
    texts = select_id_and_text(docs, id_column, text_column)
    doc_labels = (
        labels.filter(
            F.col(id_column).isNotNull() & F.col(label_column).cast("int").isin(0, 1)
        )
        .groupBy(F.col(id_column).cast("long").alias("id"))
        .agg(F.max(F.col(label_column).cast("int")).alias("label"))
        .join(texts.select("id").distinct(), "id", "semi")
    )
    model = SubwordClassifier.fit(
        *_sample_training_data(texts, doc_labels, config), config
    )
    # Otherwise Arrow retains the sample's freed memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with each row's toxicity score, from 0 to 1.

    The score depends only on the full, untruncated text, so duplicate rows get the same score.
    Null text is scored as empty text. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", model.score(F.col(text_column)))


def drop_toxic(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose toxicity score is strictly below ``threshold``."""
    return docs.filter(model.score(F.col(text_column)) < threshold)


def _sample_training_data(
    texts: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Sample training texts and labels within the row and byte limits of ``config``."""
    doc_labels = doc_labels.withColumn("draw", F.xxhash64(F.lit(config.seed), "id"))
    clean, toxic = (
        doc_labels.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(config.sample_rows // 2)
        for label in (0, 1)
    )
    texts = texts.join(F.broadcast(clean.union(toxic)), "id")
    candidates = materialize(
        deduplicate_by_id(texts, F.xxhash64("text")).fillna(""), "labelled-sample"
    )

    remaining_bytes = [config.sample_bytes // 2] * 2
    selected_ids = ["NULL"]
    sizes = candidates.select("draw", "id", "label", F.octet_length("text"))
    for _, doc_id, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(f"{doc_id}L")
    sample = (
        candidates.filter(f"id IN ({', '.join(selected_ids)})").toArrow().sort_by("id")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _iter_subword_bags(texts: pa.Array) -> Iterator[np.ndarray]:
    for span in text_spans(texts, _SLICE_BYTES):
        yield from SubwordBags(texts[span]).each()


def _select_predictive_buckets(
    texts: pa.Array, labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly more common in toxic texts and their log frequency ratios."""
    doc_counts = np.zeros((2, NUM_BUCKETS), np.int32)
    for bag, label in zip(_iter_subword_bags(texts), labels):
        doc_counts[label, bag] += 1
    total_clean, total_toxic = np.bincount(labels, minlength=2)
    buckets = np.flatnonzero(doc_counts[1] > 1)
    buckets = buckets[
        doc_counts[1, buckets] * total_clean > doc_counts[0, buckets] * total_toxic
    ]
    clean_counts, toxic_counts = doc_counts[:, buckets]
    pooled_rate = (clean_counts + toxic_counts) / max(len(labels), 1)
    significance = toxic_counts * np.log(toxic_counts / (pooled_rate * total_toxic))
    significance += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (pooled_rate * total_clean)
    )
    top_indices = np.argsort(-significance, kind="stable")[:max_buckets]
    top_indices = top_indices[significance[top_indices] >= _MIN_FEATURE_SIGNIFICANCE]
    ratios = (
        (toxic_counts + 0.5)
        / (total_toxic + 1)
        * (total_clean + 1)
        / (clean_counts + 0.5)
    )
    return buckets[top_indices], np.log(ratios[top_indices])


def _bucket_frequencies(texts: pa.Array, buckets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's subwords that falls into each of ``buckets``."""
    bucket_to_column = np.full(NUM_BUCKETS, len(buckets), np.int32)
    bucket_to_column[buckets] = range(len(buckets))
    frequencies = np.zeros((len(texts), len(buckets)), np.float32)
    for row, bag in zip(frequencies, _iter_subword_bags(texts)):
        row[:] = np.bincount(bucket_to_column[bag], minlength=len(buckets) + 1)[
            :-1
        ] / max(len(bag), 1)
    return frequencies


def _run_gradient_descent(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Run full-batch Adam and return the embeddings, output weights and bias."""
    rng = np.random.default_rng(config.seed)
    vectors = rng.normal(0, 0.01, (features.shape[1], config.dimensions))
    output = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + 1.0)
    params = [vectors, output, bias]
    if not features.size:
        return params
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, config.steps + 1):
        logits = features @ (vectors @ output).astype(np.float32) + bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(2)[labels]
        ) / len(labels)
        bucket_gradients = (errors.astype(np.float32).T @ features).T
        norms = np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-3
        gradients = [
            bucket_gradients @ output.T + config.sparsity * vectors / norms,
            vectors.T @ bucket_gradients + config.sparsity * output,
            errors.sum(axis=0),
        ]
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, gradient, (m, v) in zip(params, gradients, moments):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
            )
    return params

"""Test the subword toxicity classifier on held-out texts. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from candleflow.llm.subwords import NUM_BUCKETS, SubwordBags
from candleflow.llm.toxicity import (
    SubwordClassifier,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    words,
)

INSULTS = ["quibblewhack", "zyxxhead", "chuzzwit"]


def insulting(count: int, seed: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    tokens = words(count, seed) + rng.choices(insults, k=1 + count // 30)
    return " ".join(rng.sample(tokens, len(tokens)))


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 5 else insulting)(20 + n % 90, n)) for n in range(400)]
    edge_case_rows = [(None, "no id"), (400, None), (401, ""), rows[0]]
    label_rows = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (None, 1),
        (0, None),
        (0, 0),
        (999, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, rows + edge_case_rows)),
        labels(spark, label_rows),
    )


def test_classifies_held_out_texts(model):
    seeds = range(1000, 1200)
    assert (
        model.predict(pa.array([insulting(5 + n % 300, n) for n in seeds])).min() >= 0.7
    )
    assert model.predict(pa.array([prose(5 + n % 300, n) for n in seeds])).max() < 0.3


def test_detects_unseen_misspellings(model):
    misspellings = ["QUIBLEWHACK!", "zyxxheaad", "chuzzwitt"]
    texts = [insulting(20, seed, [word]) for seed, word in enumerate(misspellings)]
    assert model.predict(pa.array(texts)).min() >= 0.7


def test_scores_match_softmax_of_mean_embedding_logits(model):
    texts = pa.array([insulting(400, 1), prose(9, 2), "a", "漢字 😀", "... !"])
    bucket_to_index = np.zeros(NUM_BUCKETS, int)
    bucket_to_index[model.buckets] = range(1, len(model.buckets) + 1)
    embeddings = np.vstack([np.zeros(len(model.output)), model.vectors])
    for bag, score in zip(SubwordBags(texts).each(), model.predict(texts)):
        mean_embedding = embeddings[bucket_to_index[bag]].sum(axis=0) / max(len(bag), 1)
        exp_logits = np.exp(mean_embedding @ model.output + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark, model):
    text_with_toxic_suffix = prose(400_000, 3) + " zyxxhead" * 40_000
    rows = [
        (1, None),
        (2, ""),
        (None, "chuzzwit"),
        (3, "bala"),
        (3, "bala"),
        (4, text_with_toxic_suffix),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_df = score_toxicity(docs_df, model)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert 0 < scores[1] == scores[2] < 0.3 and "Exchange" not in get_physical_plan(
        scored_df
    )
    non_toxic_rows = drop_toxic(docs_df, model, 0.7).collect()
    assert sorted((row.doc_id, row.score) for row in non_toxic_rows) == [
        (n, "mine") for n in (1, 2, 3, 3)
    ]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    texts = pa.array([insulting(200, 1), prose(50, 2)])
    loaded_model = SubwordClassifier.load(spark, f"{tmp_path}/model")
    assert loaded_model.predict(texts).tolist() == model.predict(texts).tolist()


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        SubwordClassifier,
        "fit",
        lambda texts, targets, _: np.bincount(targets).tolist(),
    )
    docs_df = documents(spark, [(n, "x" * (100 if n % 2 else 10)) for n in range(100)])
    labels_df = labels(spark, [(n, n % 2) for n in range(100)])
    assert train_toxicity(
        docs_df, labels_df, TrainingConfig(sample_rows=20, sample_bytes=800)
    ) == [10, 4]
    oversized_docs_df = documents(
        spark, [(n, "x" * (10 if n < 6 else 1000)) for n in range(100)]
    )
    assert train_toxicity(
        oversized_docs_df, labels_df, TrainingConfig(sample_bytes=800)
    ) == [3, 3]


def test_unmatched_labels_do_not_count_toward_sample_limit(spark, monkeypatch):
    monkeypatch.setattr(
        SubwordClassifier,
        "fit",
        lambda texts, targets, _: np.bincount(targets).tolist(),
    )
    docs_df = documents(spark, [(n, "x") for n in range(30)])
    labels_df = labels(spark, [(n, n % 2) for n in range(3000)])
    assert train_toxicity(docs_df, labels_df, TrainingConfig(sample_rows=20)) == [
        10,
        10,
    ]


def test_empty_or_single_class_training_data_predicts_prior(spark):
    texts = pa.array(["chuzzwit", "bala", "chuzzwit"])
    empty_model = train_toxicity(documents(spark, []), labels(spark, []))
    assert empty_model.predict(texts).tolist() == [0.5] * 3
    assert score_toxicity(documents(spark, []), empty_model).count() == 0
    for label, prior in enumerate([0.2, 0.8]):
        single_class_model = SubwordClassifier.fit(texts, np.full(3, label))
        assert single_class_model.predict(texts) == pytest.approx([prior] * 3)

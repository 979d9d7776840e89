"""End-to-end tests for the predefined queries and the corpus pipeline."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candleflow.llm import queries, queries_sql
from candleflow.workspace import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    BYTE_LEVEL,
    WORD_LEVEL,
    documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "embedding_duplicates", "text_duplicates"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = collect_rows(
            connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
        )
    assert_same_rows(getattr(queries, name)(spark, folder), expected)


def test_source_mix(spark, folder):
    docs = stored(folder, "documents", "doc_id", "text", "source")
    results = sorted(queries.source_mix(spark, folder).collect())
    assert [row.size for row in results] == [
        len(text.encode().split()) for _, text, _ in docs
    ]
    assert all(row.taken in (0, row.size, 2 * row.size) for row in results)
    targets = {source: row.target for (_, _, source), row in zip(docs, results)}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in results)
    )


def test_archived_pages(spark, folder):
    expected, first_id_by_html = [], {}
    for page_id, html in stored(folder, "pages", "page_id", "html"):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        first_id = first_id_by_html.setdefault(html, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest, *record_fields))
    assert (
        sorted(row[:5] for row in queries.archived_pages(spark, folder).collect())
        == expected
    )


def test_license_notices(spark, folder):
    results = sorted(queries.license_notices(spark, folder).collect())
    for (_, text), row in zip(
        stored(folder, "documents", "doc_id", "text"), results, strict=True
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        labels_by_position = {
            i: rule.label
            for rule in queries.BASE_PHRASES
            for i in range(len(words))
            if words[i : i + len(rule.pattern.split())] == rule.pattern.split()
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *position_bounds,
            ",".join(sorted({*labels_by_position.values()})),
        )
        assert set(labels_by_position.values()) <= set(row.labels.split(","))
    assert any(row.n_base for row in results)


def test_tokenized_corpus(spark, folder):
    doc_ids, texts = zip(*stored(folder, "documents", "doc_id", "text"))
    ids = reference_token_ids(WORD_LEVEL, texts, 1)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert sorted(
        map(tuple, queries.tokenized_corpus(spark, folder).collect())
    ) == list(expected)


def test_toxicity_scores_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(stored(data_dir, "labels", "doc_id", "toxic"))
    results = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in results
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in results if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_document_shards(spark, folder):
    results = sorted(queries.document_shards(spark, folder).collect())
    texts = [text.encode() for _, text in stored(folder, "documents", "doc_id", "text")]
    assert [row[1:4] for row in results] == [
        (len(t) + 16, zlib.crc32(t), "key") for t in texts
    ]
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in results
    )


def test_packed_sequences(spark, folder):
    doc_ids, texts = zip(*stored(folder, "documents", "doc_id", "text"))
    ids = dict(zip(doc_ids, reference_token_ids(BYTE_LEVEL, texts, 0)))
    results = queries.packed_sequences(spark, folder).collect()
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start :][: row.length])
        for row in results
    )
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in results) == total_tokens
    assert len({row.sequence_id for row in results}) <= total_tokens // 2048 + 2


def test_pipeline_packs_each_retained_text_at_most_twice(spark, folder):
    texts = dict(stored(folder, "documents", "doc_id", "text"))
    first_pieces = corpus_pipeline.run(spark, folder).filter("piece = 0").collect()
    assert set(Counter(texts[row.doc_id] for row in first_pieces).values()) == {1, 2}


def test_pipeline_stages_process_edge_case_rows(spark, tmp_path):
    # The toxic term is made up for this test.
    toxic_rows = [(n, f"{prose(20, n)} chuzzwit", "a") for n in range(20)]
    clean_rows = [(n, prose(21, n), "b") for n in range(20, 40)]
    long_text = prose(5000, 0)
    edge_case_rows = [
        (40, long_text, "b"),
        (41, f"{long_text} too", "b"),
        clean_rows[0],
        (42, None, "b"),
        (None, "x", None),
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 20)) for n in range(40)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    docs_df = input_df = with_conflicting_columns(
        documents(spark, toxic_rows + clean_rows + edge_case_rows)
    )
    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.collect() if getattr(row, "piece", 0) == 0
        )
    assert id_counts_by_stage["toxicity"] == Counter([20, *range(20, 43), None])
    assert id_counts_by_stage["near_dedup"] == Counter([*range(20, 41), 42, None])
    assert (
        id_counts_by_stage["mixing"].keys() == id_counts_by_stage["near_dedup"].keys()
    )
    assert set(id_counts_by_stage["mixing"].values()) == {1, 2}
    assert id_counts_by_stage["packing"] == id_counts_by_stage["mixing"]


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{folder}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

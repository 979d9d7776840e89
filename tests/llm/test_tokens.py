"""Test word-level encoding, token files and sequence packing against full-text tokenization."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candleflow.llm import packing, tokenizing
from candleflow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from candleflow.llm.token_files import read_token_files, write_token_files
from candleflow.llm.tokenizing import DocumentEncoder, tokenizer_path
from tests.llm.corpus import (
    BYTE_LEVEL,
    WORD_LEVEL,
    documents,
    reference_token_ids,
    prose,
    unpack_token_ids,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x7f\x85\xa0 　́.,'!<7aZéßΣİж漢😀",
    *["'s", "'ll", "word", " The", "\n\n", "...", "<|endoftext|>", "<|startoftext|>"],
]
EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (None, "no id"),
    (5, "b"),
    (5, "b"),
    (-2, prose(30_000, 1)),
]


def encode_texts(encoder: DocumentEncoder, texts: list[str | None]) -> list[list[int]]:
    tokens, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    return [doc_tokens.tolist() for doc_tokens in np.split(tokens, offsets[1:])[:-1]]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 100_000)
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
            for _ in range(20_000)
        ),
    ]
    encoder = DocumentEncoder(spark, tokenizer_path(name), 1)
    expected = reference_token_ids(name, texts, 1)
    assert encoder._by_word
    assert encode_texts(encoder, texts) == encode_texts(encoder, texts) == expected
    assert encode_texts(encoder, [None]) == [[1]]


def test_other_tokenizers_fall_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    text = "One, two.\nThree"
    expected_ids = Tokenizer.from_file(f"{tmp_path}/other.json").encode(text).ids
    assert encode_texts(
        DocumentEncoder(spark, f"{tmp_path}/other.json", 0), [text]
    ) == [[*expected_ids, 0]]


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    encoder = DocumentEncoder(
        spark, tokenizer_path(BYTE_LEVEL), 0, special_as_text=True
    )
    assert 50256 not in encode_texts(encoder, ["a <|endoftext|> b"])[0]


@pytest.mark.parametrize(("end_id", "kind"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, end_id, kind):
    rows = [*EDGE_CASE_ROWS, *((n, prose(n, n)) for n in range(60, 10, -1))]
    encoder = DocumentEncoder(spark, tokenizer_path(WORD_LEVEL), end_id)
    output_dir = tmp_path / "tokens é"
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        str(output_dir),
        encoder,
        parts=3,
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = reference_token_ids(WORD_LEVEL, [text for _, text in rows], end_id)
    all_tokens = np.concatenate(
        [np.memmap(file, kind, "r") for file in sorted(output_dir.glob("*.tokens"))]
    )
    assert all_tokens.tolist() == [token for ids in expected for token in ids]
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.tokens) for row in stored_rows] == expected
    assert [
        all_tokens[row.start : row.start + row.n_tokens].tolist() for row in stored_rows
    ] == expected


def test_write_token_files_accepts_empty_input_and_rejects_existing_output(
    spark, tmp_path
):
    encoder = DocumentEncoder(spark, tokenizer_path(WORD_LEVEL), 1)
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), encoder)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_decreasing_matches_naive_implementation(sizes):
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in expected_loads if load + size <= 20]:
            expected_loads[expected_loads.index(max(candidate_loads))] += size
        else:
            expected_loads.append(size)
    bins, _, actual_loads = best_fit_decreasing(np.array(sizes), 20)
    assert sorted(dict(zip(bins, actual_loads)).values()) == sorted(expected_loads)


def test_distributed_packing_preserves_tokens_with_near_single_node_efficiency(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "GROUP_BINS", 10)
    rows = [*EDGE_CASE_ROWS, *((n, prose(n % 70, n)) for n in range(10, 400))]
    encoder = DocumentEncoder(spark, tokenizer_path(BYTE_LEVEL), 0)
    chunks_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)).repartition(6), encoder, 128
    )

    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(BYTE_LEVEL, [text for _, text in rows], 0)
    ):
        stops = range(len(ids) % 128 or 128, len(ids) + 1, 128)
        for chunk_index, stop in enumerate(stops):
            start = max(stop - 128, 0)
            expected[
                doc_id, chunk_index, start, stop - start, tuple(ids[start:stop])
            ] += 1
    packed_rows = chunks_df.orderBy("offset").collect()
    assert (
        Counter((*row[:4], tuple(unpack_token_ids(row.tokens))) for row in packed_rows)
        == expected
    )

    sequences = defaultdict(list)
    for row in packed_rows:
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += unpack_token_ids(row.tokens)
    assert max(map(len, sequences.values())) == 128
    single_node_bins, _, _ = best_fit_decreasing(
        np.array([row.length for row in packed_rows]), 128
    )
    assert len(sequences) <= 1.01 * len(set(single_node_bins))
    assembled_rows = assemble_sequences(chunks_df).collect()
    assert {
        row.sequence_id: unpack_token_ids(row.tokens) for row in assembled_rows
    } == sequences


@pytest.mark.parametrize("copies", [2, 8])
def test_duplicate_documents_are_packed_into_different_sequences(spark, copies):
    encoder = DocumentEncoder(spark, tokenizer_path(BYTE_LEVEL), 0)
    docs_df = spark.range(0, 12 * copies, 1, 1).selectExpr(
        f"id div {copies} AS doc_id", "'a' AS text"
    )
    sequences = assemble_sequences(pack_documents(docs_df, encoder, 8)).collect()
    assert [len(set(row.doc_ids)) for row in sequences] == [4] * 3 * copies


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_doc_id_does_not_increase_sequence_count(spark, monkeypatch, doc_id):
    encoder = DocumentEncoder(spark, tokenizer_path(BYTE_LEVEL), 0)
    docs_df = documents(spark, [(doc_id, "a")] * 1004)
    separated_df = pack_documents(docs_df, encoder, 8)
    assert separated_df.select("sequence_id", "offset").distinct().count() == 1004
    monkeypatch.setattr(packing, "COPIES_APART", 1)
    baseline_df = pack_documents(docs_df, encoder, 8)
    assert (
        assemble_sequences(separated_df).count()
        <= assemble_sequences(baseline_df).count()
    )


def test_underfilled_bins_are_merged_across_partitions(spark):
    encoder = DocumentEncoder(spark, tokenizer_path(BYTE_LEVEL), 0)
    docs_df = spark.range(0, 12, 1, 12).selectExpr("id AS doc_id", "'a' AS text")
    packed_rows = pack_documents(docs_df, encoder, 8).collect()
    assert sorted(Counter(row.sequence_id for row in packed_rows).values()) == [4, 4, 4]
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 12
    assert pack_documents(documents(spark, []), encoder).count() == 0

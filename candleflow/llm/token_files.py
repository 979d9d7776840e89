"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

The folder has three little-endian files per part, and the parts are ordered by document id:

- ``part-N.tokens``: the concatenated token ids of its documents, unsigned, 2 or 4 bytes each;
- ``part-N.offsets``: unsigned 64-bit; document ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``;
- ``part-N.ids``: the signed 64-bit document ids.

For each ``part``, the manifest records ``documents``, ``tokens``, ``token_bytes``, ``unnamed`` (the
number of leading documents with a null id) and ``base`` (the token count of all earlier parts).
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow import files
from candleflow.llm.batches import to_binary_array, slice_text_batches
from candleflow.llm.frames import select_id_and_text
from candleflow.llm.prefix_sums import prefix_sums
from candleflow.llm.storage import (
    MANIFEST,
    creating,
    create_output_folder,
    repartition_by_file,
    open_file,
    read_manifest,
)
from candleflow.llm.tokenizing import TOKEN, DocumentEncoder

# Target number of tokens per batch when reading documents.
TOKENS_PER_READ = 1 << 20

_PART_SCHEMA = "part int, documents long, unnamed long, tokens long, token_bytes int"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    parts: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text into a new ``folder`` on shared storage, and return the manifest.

    Tokens take 2 bytes if the vocabulary allows. If ``parts`` is omitted, Spark's shuffle settings
    determine the partition count. Each task streams its part, and retries are idempotent: they
    write the same bytes to the same paths.

    A null or empty text encodes to just the end token, and long texts are never truncated. Every
    row is written: null ids come first, and rows with the same id are adjacent, in a deterministic
    order. Other columns are ignored. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    address = create_output_folder(spark, folder)
    sort_keys = [F.col("id"), F.xxhash64("text")]
    df = select_id_and_text(docs, id_column, text_column)
    df = (
        df.repartitionByRange(parts, *sort_keys)
        if parts
        else df.repartitionByRange(*sort_keys)
    )
    write_partition = partial(_write_part, address, encoder)
    part_stats = df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _PART_SCHEMA
    )
    manifest = prefix_sums(part_stats, "tokens", None, [], ["part"])
    manifest.withColumnRenamed("before", "base").write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``tokens``.

    ``tokens`` holds little-endian unsigned 32-bit ids, regardless of their width on disk.
    """
    parts = repartition_by_file(read_manifest(spark, folder), "part")
    address = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(address, part)

    return parts.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, tokens binary"
    )


def _part_prefix(address: str, part: int) -> str:
    return f"{address}/part-{part:06d}"


def _write_part(
    address: str, encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    part = TaskContext.get().partitionId()
    token_bytes = 2 if encoder.largest_id < 2**16 else 4
    num_docs = num_null_ids = num_tokens = 0
    with (
        creating(f"{_part_prefix(address, part)}.tokens") as token_file,
        creating(f"{_part_prefix(address, part)}.offsets") as offset_file,
        creating(f"{_part_prefix(address, part)}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], slices):
            tokens, offsets = encoder.encode(batch["text"])
            token_file.write(tokens.astype(f"<u{token_bytes}"))
            offset_file.write((num_tokens + offsets[1:]).astype("<u8"))
            id_file.write(batch["id"].fill_null(0).to_numpy().astype("<i8"))
            num_docs += len(batch)
            num_null_ids += batch["id"].null_count
            num_tokens += len(tokens)
    yield pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "documents": [num_docs],
            "unnamed": [num_null_ids],
            "tokens": [num_tokens],
            "token_bytes": pa.array([token_bytes], pa.int32()),
        }
    )


def _read_part(address: str, part: dict) -> Iterator[pa.RecordBatch]:
    prefix = _part_prefix(address, part["part"])
    num_docs = part["documents"]
    with (
        open_file(f"{prefix}.tokens") as token_file,
        open_file(f"{prefix}.offsets") as offset_file,
        open_file(f"{prefix}.ids") as id_file,
    ):
        offsets = _numbers(offset_file, "<i8", 0, num_docs + 1)
        start = 0
        while start < num_docs:
            stop = min(
                num_docs,
                int(np.searchsorted(offsets, offsets[start] + TOKENS_PER_READ)),
            )
            bounds = offsets[start : stop + 1]
            tokens = _numbers(
                token_file, f"<u{part['token_bytes']}", bounds[0], bounds[-1]
            )
            is_null_id = np.arange(start, stop) < part["unnamed"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        _numbers(id_file, "<i8", start, stop), mask=is_null_id
                    ),
                    "start": part["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "tokens": to_binary_array(tokens.astype(TOKEN), bounds - bounds[0]),
                }
            )
            start = stop


def _numbers(file: pa.NativeFile, dtype: str, start: int, stop: int) -> np.ndarray:
    """Read a slice of a flat numeric file. The read is zero-copy if the file is memory-mapped."""
    itemsize = np.dtype(dtype).itemsize
    if file.size() < stop * itemsize:
        raise OSError("a token file is shorter than its manifest says")
    file.seek(start * itemsize)
    return np.frombuffer(file.read_buffer((stop - start) * itemsize), dtype)

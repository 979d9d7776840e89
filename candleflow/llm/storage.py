"""Helpers for tasks that read and write custom-format files on shared storage.

Each output folder has a Parquet manifest, which Spark commits from the output of successful
tasks. Readers use the manifest, so they never see uncommitted output from a lost executor.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from candleflow import files

MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be absent or empty, and return its qualified URI for tasks."""
    if files.list_folder(spark, folder):
        raise FileExistsError(f"output folder is not empty: {folder}")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed output folder."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def repartition_by_file(files_df: DataFrame, key: str) -> DataFrame:
    """Repartition a file listing into one partition per row."""
    return files_df.repartitionByRange(max(1, files_df.count()), key)


@contextmanager
def creating(address: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``address`` on success."""
    filesystem, path = _resolve_filesystem(address)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapped if local and with range reads otherwise."""
    filesystem, path = _resolve_filesystem(address)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", address))

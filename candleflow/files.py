"""File and folder utilities for any Hadoop-compatible file system available to Spark."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Sibling folder that holds the previous versions of an output.
REPLACED = "_replaced"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"path does not exist: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves without Spark's configuration."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing as one string: a Py4J call per entry takes seconds for a long-lived log.
    statuses = file_system.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(posixpath.basename(path) for path in listing.split("\0") if path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    file_system, target_path = _resolve_filesystem(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_filesystem(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a new hidden staging path and rename it to ``target`` if the block succeeds.

    Readers never see partial output, and a failed write leaves the previous output in place.
    Nothing is deleted: the previous output moves to ``_replaced``, from where it can be restored.
    """
    parent, name = posixpath.split(target.rstrip("/"))
    attempt_id = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = posixpath.join(parent, f"_writing-{attempt_id}")
    yield staging_path
    if exists(spark, target):
        make_folder(spark, posixpath.join(parent, REPLACED))
        move(spark, target, posixpath.join(parent, REPLACED, attempt_id))
    move(spark, staging_path, target)


@contextmanager
def scratch(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary path under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/_writing-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_filesystem(spark, path)
        file_system.delete(hadoop_path, True)


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

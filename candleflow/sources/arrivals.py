"""Incremental reads of data added to a table since a job's last successful run."""

import hashlib
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow import files
from candleflow.operators.watchlists import filter_by_symbols
from candleflow.schemas import LONG, record
from candleflow.sinks.segments import Snapshots


class PageBookmark:
    """A high-water mark: the page id up to which all pages for ``symbols`` are fully processed.

    Pages must arrive in id order. Each set of symbols has its own bookmark, so earlier pages are
    backfilled for a symbol that is added later.
    """

    def __init__(self, pages: DataFrame, symbols: Collection[str] | None, folder: str):
        symbols_key = repr(None if symbols is None else sorted(set(symbols))).encode()
        self._spark = pages.sparkSession
        self._folder = (
            f"{folder}/handled-pages/{hashlib.sha256(symbols_key).hexdigest()[:16]}"
        )
        self.unhandled = filter_by_symbols(pages, symbols)
        if bookmarks := files.list_folder(self._spark, self._folder):
            self.unhandled = self.unhandled.filter(
                F.col("page_id") > max(map(int, bookmarks))
            )

    def advance(self, waiting: DataFrame | None = None) -> None:
        """Advance past ``unhandled`` pages, stopping before the first with a ``waiting`` trade."""
        last_page_id = (
            None if waiting is None else waiting.agg(F.min("page_id") - 1).first()[0]
        )
        if last_page_id is None:
            last_page_id = self.unhandled.agg(F.max("page_id")).first()[0]
        if last_page_id is not None:
            files.make_folder(self._spark, f"{self._folder}/{last_page_id}")


@contextmanager
def unseen_files(table: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield rows from unprocessed files, and mark the files as processed if the block succeeds.

    Processed files are not opened again unless their size or modification time changes. A table
    with no input files is always yielded in full.
    """
    if not table.inputFiles():
        yield table
        return
    snapshots = Snapshots(table.sparkSession, f"{folder}/seen-files", record(file=LONG))
    processed_df, version = snapshots.latest()
    id_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    # Collecting one hash per file is safe: Spark's file index already holds far more on the driver.
    if processed_ids := ", ".join(
        f"{file_id}L" for (file_id,) in processed_df.collect()
    ):
        table = table.filter(f"{id_expr} NOT IN ({processed_ids})")
    yield table
    snapshots.save(
        processed_df.union(table.selectExpr(id_expr).distinct()), version + 1
    )

"""Parquet and CSV exports of candles.

Each export has a fixed name inside the output directory and replaces the previous export only
after it is fully written. Other files in the directory are not modified.
"""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candleflow import files
from candleflow.schemas import EXPORTED_CANDLE
from candleflow.session import empty_dataframe
from candleflow.sinks.whole_table import replace_table

PARQUET_NAME = "candles.parquet"
CSV_NAME = "candles.csv"

# Timestamp formatting shared by the CSV and JSON outputs.
TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}

_CSV_OPTIONS = {
    **TIMESTAMP_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
}
# Multiline CSV files are not splittable, so cap the size of the file each task must read.
_CSV_ROWS_PER_FILE = 2_000_000


def write_by_symbol(candles: DataFrame, folder: str) -> None:
    """Export candles as Parquet, partitioned by symbol.

    Rebalancing writes a single file for small partitions and splits skewed ones across tasks.
    """
    replace_table(
        candles.hint("rebalance", "symbol"), f"{folder}/{PARQUET_NAME}", "symbol"
    )


def read_by_symbol(
    spark: SparkSession,
    folder: str,
    schema: StructType = EXPORTED_CANDLE,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Read a Parquet export. If ``symbols`` is given, prune other partitions before file listing.

    The explicit schema prevents a symbol like ``00417`` from being inferred as a number.
    """
    root = f"{folder}/{PARQUET_NAME}"
    paths = [root]
    if symbols is not None:
        partition_dirs = {f"symbol={symbol}" for symbol in symbols}
        names = files.list_folder(spark, root)
        paths = [f"{root}/{name}" for name in names if unquote(name) in partition_dirs]
    if not paths:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)
        .select(*schema.names)
    )


def write_csv(candles: DataFrame, folder: str) -> None:
    """Export candles as CSV with a header, empty fields for nulls and whole-second timestamps."""
    with files.staged(candles.sparkSession, f"{folder}/{CSV_NAME}") as staging:
        candles.write.options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        ).csv(staging)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType = EXPORTED_CANDLE
) -> DataFrame:
    """Read a CSV export, failing on any record that does not match ``schema``."""
    # With an unused null sentinel, an empty field reads as null and a quoted one as "".
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": "\0null\0",
    }
    return spark.read.schema(schema).options(**options).csv(f"{folder}/{CSV_NAME}")

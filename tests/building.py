"""Builders for small test inputs. All symbols, prices and messages in the tests are synthetic."""

import json
import os
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2024, 1, 1)
START_MILLIS = 1_704_067_200_000


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after the start of 2024."""
    return START + timedelta(seconds=seconds)


def epoch_millis_at(seconds: float) -> int:
    """Return the same instant as :func:`timestamp_at`, in epoch milliseconds."""
    return START_MILLIS + round(seconds * 1000)


def trade(
    symbol: str, trade_id: int, seconds: float = 0, price=100.0, qty=1.0, /, **changes
) -> dict:
    return {
        "symbol": symbol,
        "trade_id": trade_id,
        "price": float(price),
        "qty": float(qty),
        "quote_qty": float(price * qty),
        "trade_time": epoch_millis_at(seconds),
        "is_buyer_maker": False,
        "ingest_time": epoch_millis_at(seconds + 1),
        **changes,
    }


def make_candle(symbol: str | None, seconds: float, close=100.0, **changes) -> dict:
    return {
        "symbol": symbol,
        "window_start": timestamp_at(seconds),
        "window_end": timestamp_at(seconds + 5),
        "trade_count": 2,
        "volume": 2.0,
        "quote_volume": 2.0 * close,
        **dict.fromkeys(
            ("vwap", "high", "low", "first_price", "last_price"), float(close)
        ),
        **changes,
    }


def make_api_trade(trade_id: int, seconds: float = 0, **changes) -> dict:
    return {
        "a": trade_id,
        "p": "100.50",
        "q": "2",
        "T": epoch_millis_at(seconds),
        "m": False,
        **changes,
    }


def make_page(
    page_id: int, symbol: str, payload: list | str | None, http_status: int | None = 200
) -> dict:
    return {
        "page_id": page_id,
        "symbol": symbol,
        "http_status": http_status,
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
        "ingest_time": epoch_millis_at(page_id),
    }


def make_message(
    offset: int, value: dict | str | bytes | None, partition: int = 0, **changes
) -> dict:
    symbol = value.get("symbol") if isinstance(value, dict) else None
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "log_partition": partition,
        "log_offset": offset,
        "log_time": START,
        "msg_key": symbol.encode() if isinstance(symbol, str) else None,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        **changes,
    }


def make_document(doc_id: str, fields: dict | str) -> dict:
    if isinstance(fields, dict):
        fields = json.dumps(
            fields, default=lambda timestamp: f"{timestamp.isoformat()}Z"
        )
    return {"doc_id": doc_id, "doc_json": fields}


def omit_fields(fields: dict, *names: str) -> dict:
    return {name: value for name, value in fields.items() if name not in names}


def make_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


class StreamInputDirectory:
    """A directory where tests write Parquet files for a streaming file source to read."""

    def __init__(self, spark: SparkSession, input_dir: Path, schema: StructType):
        input_dir.mkdir()
        self._folder = input_dir
        self._schema = schema
        self._numbers = count()
        self.stream = spark.readStream.schema(schema).parquet(str(input_dir))

    def land(self, rows: Sequence[dict]) -> None:
        staging_path = self._folder / "_landing"
        pq.write_table(make_arrow_table(self._schema, rows), staging_path)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")

    def garble(self) -> None:
        """Deliberately corrupt the input files, preserving their sizes and timestamps."""
        for file in self._folder.iterdir():
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

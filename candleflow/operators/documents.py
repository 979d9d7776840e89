"""Validate, profile and upsert candles stored as schemaless JSON documents."""

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.json_values import (
    non_null_json_fields,
    parse_json_object,
    to_json_text,
    variant_type,
    with_json_fields,
)
from candleflow.functions.reuse import evaluate_once, shared
from candleflow.functions.times import parse_iso, utc_text
from candleflow.operators.joins import allow_skew_join
from candleflow.schemas import CANDLE, DOUBLE, LONG, STRING, TIMESTAMP, record
from candleflow.workspace import materialize

# Pickle this module by value so that executors do not need candleflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATORS = re.compile(r"[\s,:]*")

# The candle schema as stored in JSON, with both timestamps as strings.
_STORED_CANDLE = record(
    **{
        field.name: STRING if field.dataType == TIMESTAMP else field.dataType
        for field in CANDLE
    }
)


def document_id() -> Column:
    """Build a candle's document id, e.g. ``AAABBB|2025-02-01T00:00:05``."""
    return F.concat("symbol", F.lit("|"), utc_text("window_start", "T"))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse documents and validate them against the candle schema.

    Returns one row per document with ``doc_id``, the typed candle columns and a ``fits`` flag.
    Invalid rows also include ``doc_json``, ``missing_fields`` (absent or null) and
    ``mistyped_fields``. Extra fields are ignored, and data quality rules are not applied.
    """
    doc_json = F.col("doc_json")
    timestamps = {
        name: parse_iso(F.col(name)) for name in ("window_start", "window_end")
    }
    return _with_validation_result(
        with_json_fields(documents, doc_json, _STORED_CANDLE).withColumns(timestamps),
        doc_json,
    )


def validate_candles(candles: DataFrame) -> DataFrame:
    """Validate a typed table like :func:`validate_documents`; only nulls and empty symbols fail."""
    return _with_validation_result(
        candles.withColumn("doc_id", document_id()), to_json_text(CANDLE)
    )


def select_conforming_candles(validated: DataFrame) -> DataFrame:
    """Return the typed candles from documents that passed schema validation."""
    return validated.filter("fits").select(*CANDLE.names)


def misfits(validated: DataFrame) -> DataFrame:
    """Return documents that failed schema validation, with their errors and original JSON."""
    error_cols = ("missing_fields", "mistyped_fields")
    return validated.filter("NOT fits").select("doc_id", *error_cols, "doc_json")


def find_id_mismatches(documents: DataFrame) -> DataFrame:
    """Find documents whose stored id differs from the id derived from their symbol and window.

    Upserts for that symbol and window never match them, regardless of their other fields. One is
    ``duplicated`` if another document has the same symbol and window or is stored under its
    ``proper_id``.
    """
    expected_id = F.when(F.col("symbol") != "", document_id()).alias("proper_id")
    id_pairs = materialize(
        validate_documents(documents).select("doc_id", expected_id), "document-ids"
    )
    all_ids = id_pairs.select(
        F.explode(F.array_distinct(F.array(*id_pairs.columns))).alias("proper_id")
    )
    duplicate_flags = all_ids.groupBy("proper_id").agg(
        (F.count("*") > 1).alias("duplicated")
    )
    mismatches = id_pairs.filter("doc_id != proper_id").join(
        allow_skew_join(duplicate_flags), "proper_id"
    )
    return mismatches.select("doc_id", "proper_id", "duplicated")


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count documents by top-level field name and JSON type to detect schema drift."""
    entries = F.col("members")
    reversed_keys = F.reverse(entries["key"])
    # If an object has duplicate keys, keep the last occurrence.
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(reversed_keys, entry["key"])
        == F.size(entries) - index,
    )
    has_unique_keys = F.size(F.array_distinct(entries["key"])) == F.size(entries)
    parsed = F.map_entries(parse_json_object(F.col("doc_json"))).alias("members")
    return (
        documents.select("doc_id", evaluate_once(parsed))
        .select(
            "doc_id", F.inline(F.when(has_unique_keys, entries).otherwise(deduplicated))
        )
        .select(
            "doc_id",
            F.col("key").alias("field"),
            variant_type("value").alias("json_type"),
        )
        .groupBy("field", "json_type")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id"))
        .withColumn("in_schema", F.col("field").isin(CANDLE.names))
    )


def get_latest_updates(batches: DataFrame) -> DataFrame:
    """Return the latest candle per document id as JSON, dropping candles with a null symbol."""
    latest_candle = F.max_by(
        F.struct(*CANDLE.names), F.struct("batch_id", "window_start")
    )
    return (
        batches.filter(F.col("symbol").isNotNull())
        .groupBy(document_id().alias("doc_id"))
        .agg(latest_candle.alias("candle"))
        .select("doc_id", "candle.*")
        .select("doc_id", to_json_text(CANDLE).alias("doc_json"))
    )


def apply_updates(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the upserted document for each update, preserving non-candle fields verbatim.

    Documents are matched by id. ``action`` is either ``inserted`` or ``updated``.
    """
    stored = documents.select("doc_id", "doc_json")
    joined = shared(
        updates.withColumnRenamed("doc_json", "update").join(stored, "doc_id", "left")
    )
    action = (
        F.when(F.col("doc_json").isNull(), "inserted")
        .otherwise("updated")
        .alias("action")
    )
    has_extra_fields = F.coalesce(F.size(_extra_field_names()) > 0, F.lit(False))
    # Spark's JSON functions reformat numbers when copying values, so use a Python UDF, but only
    # for documents that have extra fields to preserve.
    merged_json = F.udf(_merge_json_objects, "string", useArrow=True)(
        "doc_json", "update"
    )
    replacements = joined.filter(~has_extra_fields).select(
        "doc_id", action, F.col("update").alias("doc_json")
    )
    return replacements.union(
        joined.filter(has_extra_fields).select("doc_id", action, merged_json)
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Add each document's ``trade_count``, its ``vwap`` and the names of its ``extra_fields``."""
    metrics_schema = record(trade_count=LONG, vwap=DOUBLE)
    extra_fields = F.when(F.col("is_object"), F.sort_array(_extra_field_names()))
    parsed = with_json_fields(documents, F.col("doc_json"), metrics_schema)
    return parsed.withColumn("extra_fields", F.concat_ws(",", extra_fields)).drop(
        "is_object"
    )


def _merge_json_objects(stored: str, update: str) -> str:
    """Append the non-candle fields of ``stored`` verbatim to the JSON object ``update``."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    members = [update[1:-1]]
    end = stored.index("{") + 1
    try:
        while stored[start := _SEPARATORS.match(stored, end).end()] != "}":
            name, end = decoder.raw_decode(stored, start)
            _, end = decoder.raw_decode(stored, _SEPARATORS.match(stored, end).end())
            if name not in CANDLE.names:
                members.append(stored[start:end])
    except ValueError:
        return update
    return "{" + ",".join(members) + "}"


def _extra_field_names() -> Column:
    """Return a document's top-level keys that are not in the candle schema."""
    # json_object_keys is faster than a full parse, but returns null for documents containing NaN.
    doc_json = F.col("doc_json")
    keys = F.coalesce(
        F.json_object_keys(doc_json), F.map_keys(parse_json_object(doc_json))
    )
    return F.array_except(keys, F.lit(CANDLE.names))


def _with_validation_result(parsed: DataFrame, doc_json: Column) -> DataFrame:
    """Add schema validation results to rows whose unparseable fields are null.

    ``doc_json`` is only evaluated for invalid rows.
    """
    error_conditions = {name: f"{name} IS NULL" for name in CANDLE.names}
    error_conditions["symbol"] += " OR symbol = ''"
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in error_conditions.items()
    )
    invalid_fields = F.expr(f"array_except(array({checks_sql}), array(NULL))")
    is_invalid = ~F.col("fits")
    return (
        parsed.withColumn("fits", ~F.expr(" OR ".join(error_conditions.values())))
        .withColumns(
            {
                "doc_json": F.when(is_invalid, doc_json),
                "at_fault": F.when(is_invalid, invalid_fields),
            }
        )
        .withColumn(
            "filled",
            F.when(is_invalid, non_null_json_fields(F.col("doc_json"), CANDLE.names)),
        )
        .selectExpr(
            "doc_id",
            *CANDLE.names,
            "fits",
            "array_join(array_except(at_fault, filled), ',') AS missing_fields",
            "array_join(array_intersect(at_fault, filled), ',') AS mistyped_fields",
            "doc_json",
        )
    )

"""Queries that validate, export and report on stored candles."""

from pyspark.sql import DataFrame, SparkSession

from candleflow.jobs.end_to_end import run_pipeline
from candleflow.jobs.export import export_candles
from candleflow.jobs.quarantine import split_candles, split_documents
from candleflow.operators import reports
from candleflow.operators.candles import with_price_change
from candleflow.operators.documents import (
    validate_documents,
    find_id_mismatches,
    profile_fields,
)
from candleflow.operators.quality import (
    candle_rules,
    count_violations,
    evaluate_quality_gate,
)
from candleflow.operators.watchlists import get_watchlist_symbols
from candleflow.schemas import CANDLE, CANDLE_KEY
from candleflow.sinks.exports import (
    read_by_symbol,
    read_csv,
    write_by_symbol,
    write_csv,
)
from candleflow.sources.tables import read_table
from candleflow.workspace import new_folder


def export_structured_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the structured export on the document store and return the resulting Parquet table."""
    validated_docs = validate_documents(read_table(spark, data_dir, "candle_docs"))
    return export_candles(validated_docs, new_folder(spark, "export")).candles


def pages_to_report_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pages through the log, candle stream and export, and return the symbol summary."""
    export = run_pipeline(
        read_table(spark, data_dir, "trade_pages"),
        new_folder(spark, "end-to-end"),
        read_table(spark, data_dir, "ingest_cursors"),
    )
    return export.summary.drop("activity_rank")


def enforce_candle_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine documents that violate the candle schema and list their invalid fields."""
    split = split_documents(
        read_table(spark, data_dir, "candle_docs"), new_folder(spark, "schema")
    )
    return split.rejected.select("doc_id", "missing_fields", "mistyped_fields")


def profile_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each field and JSON type in the document store."""
    return profile_fields(read_table(spark, data_dir, "candle_docs"))


def audit_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that upserts would miss because their id does not match their candle key."""
    return find_id_mismatches(read_table(spark, data_dir, "candle_docs"))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of the seven constraints in the candle history."""
    return count_violations(
        read_table(spark, data_dir, "candle_history"), candle_rules()
    )


def quarantine_violating_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into valid and invalid candles, and list the constraint violations."""
    split = split_candles(
        read_table(spark, data_dir, "candle_history"), new_folder(spark, "rules")
    )
    return split.rejected.select(*CANDLE_KEY, "failed_rules", "violations")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the document store passes schema and constraint validation."""
    validated_docs = validate_documents(read_table(spark, data_dir, "candle_docs"))
    return evaluate_quality_gate(validated_docs, candle_rules()).drop("by_rule")


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the history as the SQL view ``trade_ohlc`` and rank its symbols by activity."""
    view = reports.register_view(read_table(spark, data_dir, "candle_history"))
    return reports.rank_by_activity(reports.summarize_symbols(view))


def most_volatile_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five candles in the history with the largest open-to-close price change."""
    return reports.most_volatile(read_table(spark, data_dir, "candle_history"))


def export_candles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the candle history with price changes to CSV and read it back."""
    folder = new_folder(spark, "export")
    write_csv(with_price_change(read_table(spark, data_dir, "candle_history")), folder)
    return read_csv(spark, folder)


def read_symbol_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by symbol and read back only the ``majors`` watchlist."""
    folder = new_folder(spark, "export")
    write_by_symbol(read_table(spark, data_dir, "candle_history"), folder)
    majors = get_watchlist_symbols(read_table(spark, data_dir, "watchlists"), "majors")
    return read_by_symbol(spark, folder, CANDLE, majors)

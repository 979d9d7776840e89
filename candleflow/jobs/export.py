"""Structured export: validate stored candles, write Parquet and CSV, and build reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candleflow.jobs.quarantine import require_fit
from candleflow.operators import reports
from candleflow.operators.candles import with_price_change
from candleflow.operators.documents import select_conforming_candles, misfits
from candleflow.operators.quality import Rule, candle_rules, evaluate_quality_gate
from candleflow.schemas import EXPORTED_CANDLE
from candleflow.session import empty_dataframe
from candleflow.sinks.exports import read_by_symbol, write_by_symbol, write_csv
from candleflow.sinks.whole_table import replace_and_read, replace_table
from candleflow.workspace import cached


@dataclass(frozen=True)
class QualityGateResult:
    """Quality gate metrics. ``exit_status`` is 0 if the store passes and 1 otherwise."""

    documents: int
    misfits: int
    violations: int
    bad_candles: int
    by_rule: dict[str, int]
    exit_status: int


@dataclass(frozen=True)
class ExportResult:
    """An export's quality gate result and output tables, which are empty unless ``written``."""

    verdict: QualityGateResult
    written: bool
    candles: DataFrame
    summary: DataFrame
    most_volatile: DataFrame


def run_quality_gate(
    checked: DataFrame, rules: Sequence[Rule] | None = None
) -> QualityGateResult:
    """Run the quality gate on the output of ``validate_documents`` or ``validate_candles``."""
    counts = evaluate_quality_gate(checked, rules or candle_rules()).first().asDict()
    return QualityGateResult(**{**counts, "by_rule": dict(counts["by_rule"])})


def export_candles(
    checked: DataFrame,
    output_dir: str,
    rules: Sequence[Rule] | None = None,
    strict: bool = False,
    block_on_failure: bool = False,
) -> ExportResult:
    """Export the output of ``validate_documents`` or ``validate_candles`` to ``output_dir``.

    Schema mismatches are quarantined, or raise an error if ``strict``. Candles that violate a rule
    are counted but still exported, unless ``block_on_failure`` is set, which keeps the previous
    export in place. Empty input writes nothing. The Parquet export is registered as the SQL view
    ``trade_ohlc``, from which both reports are built.
    """
    spark = checked.sparkSession
    with cached(checked):
        gate_result = run_quality_gate(checked, rules)
        if strict and gate_result.misfits:
            require_fit(checked)
        if not gate_result.documents or (block_on_failure and gate_result.exit_status):
            empty_df = empty_dataframe(spark, EXPORTED_CANDLE)
            return ExportResult(
                gate_result, False, empty_df, **_build_reports(empty_df)
            )
        replace_table(misfits(checked), f"{output_dir}/misfits.parquet")
        candles = with_price_change(select_conforming_candles(checked))
        write_by_symbol(candles, output_dir)
        write_csv(candles, output_dir)

    view = reports.register_view(read_by_symbol(spark, output_dir))
    saved_reports = {
        name: replace_and_read(report, f"{output_dir}/{name}.parquet")
        for name, report in _build_reports(view).items()
    }
    return ExportResult(gate_result, True, view, **saved_reports)


def _build_reports(candles: DataFrame) -> dict[str, DataFrame]:
    return {
        "summary": reports.rank_by_activity(reports.summarize_symbols(candles)),
        "most_volatile": reports.most_volatile(candles),
    }

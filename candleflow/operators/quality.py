"""Data quality rules and violation reports for candles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.defaults import WINDOW_SECONDS
from candleflow.functions.times import HOUR, period_start

# VWAP is a ratio of two sums, so floating-point error can put it just outside [low, high].
VWAP_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A data quality rule with a short ``name`` for lists and a ``label`` for reports.

    A row violates the rule when ``holds`` is false. A null result is not a violation.
    """

    name: str
    label: str
    holds: Column


def candle_rules(
    window_seconds: int = WINDOW_SECONDS,
    extra: Mapping[str, Column | str] | None = None,
) -> list[Rule]:
    """Return the seven built-in candle rules, followed by any custom rules.

    ``extra`` maps each custom rule's label to a Column or SQL condition.
    """
    vwap_bounds = f"low - {VWAP_TOLERANCE}D AND high + {VWAP_TOLERANCE}D"
    duration = "unix_seconds(window_end) - unix_seconds(window_start)"
    # Each entry is (name, label, condition).
    rules = [
        ("count", "trade_count > 0", "trade_count > 0"),
        ("volume", "volume > 0", "volume > 0"),
        ("vwap", "vwap within [low, high]", f"vwap BETWEEN {vwap_bounds}"),
        ("open", "open within [low, high]", "first_price BETWEEN low AND high"),
        ("close", "close within [low, high]", "last_price BETWEEN low AND high"),
        ("extremes", "high >= low", "high >= low"),
        (
            "length",
            f"window is {window_seconds} seconds",
            f"{duration} = {window_seconds:d}",
        ),
        *[(label, label, condition) for label, condition in (extra or {}).items()],
    ]
    return [
        Rule(
            name, label, F.expr(condition) if isinstance(condition, str) else condition
        )
        for name, label, condition in rules
    ]


def first_failure(**checks: str) -> Column:
    """Return the name of the first SQL condition that is false or null, or null if all pass."""
    cases = [
        f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
        for name, condition in checks.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def count_violations(candles: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``violations`` and ``total`` candles in a single scan, returning one row per rule."""
    counts = _with_rule_results(candles, rules).agg(
        _violations_by_rule(rules), F.count("*").alias("total")
    )
    return counts.select(F.inline("by_rule"), "total")


def count_hourly_violations(candles: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count checked candles, violations and null results (``undecided``) per hour and rule."""
    by_rule = F.arrays_zip(
        F.lit([rule.name for rule in rules]),
        _per_rule_array(rules, "count(*)"),
        _per_rule_array(rules, "count_if(NOT {holds})"),
        _per_rule_array(rules, "count_if({holds} IS NULL)"),
    )
    return (
        _with_rule_results(candles, rules)
        .groupBy(period_start("window_start", HOUR).alias("hour_start"))
        .agg(by_rule.alias("by_rule"))
        .selectExpr(
            "hour_start", "inline(by_rule) AS (rule, checked, violations, undecided)"
        )
    )


def with_failed_rules(candles: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` (comma-separated rule names) and a ``violations`` count."""
    failed_rules = F.concat_ws(",", *[F.when(~rule.holds, rule.name) for rule in rules])
    result_cols = {"failed_rules": failed_rules, "violations": _violation_count(rules)}
    return _with_rule_results(candles, rules).withColumns(result_cols).drop("_holds")


def evaluate_quality_gate(validated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return a single-row quality gate result for schema-validated candles.

    Rules apply only to rows where ``fits`` is true. ``exit_status`` is 1 for empty input, any
    schema failure or any rule violation. ``by_rule`` lists the violation count for each rule.
    """
    return (
        _with_rule_results(validated, rules)
        .withColumn("_holds", F.expr("if(fits, _holds, NULL)"))
        .withColumn("_broken", _violation_count(rules))
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("count_if(NOT fits) AS misfits"),
            F.expr("coalesce(sum(_broken), 0) AS violations"),
            F.expr("count_if(_broken > 0) AS bad_candles"),
            _violations_by_rule(rules),
        )
        .withColumn(
            "exit_status", F.expr("int(documents = 0 OR misfits > 0 OR violations > 0)")
        )
    )


def _with_rule_results(candles: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_holds``, an array of results in the same order as ``rules``."""
    return candles.withColumn("_holds", F.array(*[rule.holds for rule in rules]))


def _per_rule_array(rules: Sequence[Rule], template: str) -> Column:
    """Build an array from the SQL ``template``, substituting each rule's result for ``{holds}``."""
    exprs = [template.format(holds=f"_holds[{index}]") for index in range(len(rules))]
    return F.expr(f"array({', '.join(exprs)})")


def _violation_count(rules: Sequence[Rule]) -> Column:
    return F.expr(
        " + ".join(f"int(_holds[{index}] IS FALSE)" for index in range(len(rules)))
    )


def _violations_by_rule(rules: Sequence[Rule]) -> Column:
    labels = F.lit([rule.label for rule in rules])
    pairs = F.arrays_zip(labels, _per_rule_array(rules, "count_if(NOT {holds})"))
    return pairs.cast("array<struct<rule: string, violations: bigint>>").alias(
        "by_rule"
    )

"""DuckDB reference SQL for the validation, export and report queries."""

from candleflow.plans.inputs_sql import (
    CANDLE_COLUMNS,
    HISTORY,
    LIST_ENTRIES,
    PAGE_TRADES,
    PRICE_CHANGE,
    RULES,
    candles_sql,
    json_field,
    round_sql,
)
from candleflow.schemas import CANDLE

_RULE_LABELS = (
    "trade_count > 0",
    "volume > 0",
    "vwap within [low, high]",
    "open within [low, high]",
    "close within [low, high]",
    "high >= low",
    "window is 5 seconds",
)


def _iso_time(name: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)Z$"
    text = f"regexp_extract({json_field('body', name, 'VARCHAR')}, '{pattern}', 1)"
    return f"TRY_CAST({text} AS TIMESTAMP) AS {name}"


def _matching_names_sql(conditions: dict[str, str]) -> str:
    cases = [
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    ]
    return f"concat_ws(',', {', '.join(cases)})"


_NUMERIC_COLUMNS = ", ".join(
    f"{json_field('body', name, 'DOUBLE')} AS {name}" for name in CANDLE.names[4:]
)
_ABSENT = {
    name: f"coalesce(json_type(body, '$.{name}'), 'NULL') = 'NULL'"
    for name in CANDLE.names
}
_MISTYPED = {
    name: f"{name} IS NULL AND NOT ({absent})" for name, absent in _ABSENT.items()
}
_VIOLATION_COUNT = " + ".join(f"(NOT ({rule}))::INT" for rule in RULES.values())

_TYPED_DOCUMENTS = f"""
bodies AS (SELECT doc_id, TRY_CAST(doc_json AS JSON) AS body FROM candle_docs),
typed AS (
    SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in CANDLE.names)} AS fits FROM (
        SELECT doc_id, body, nullif({json_field("body", "symbol", "VARCHAR")}, '') AS symbol,
            {_iso_time("window_start")}, {_iso_time("window_end")},
            {json_field("body", "trade_count", "BIGINT")} AS trade_count, {_NUMERIC_COLUMNS}
        FROM bodies))"""

_SUMMARY_COLUMNS = f"""symbol, count(*) AS windows, sum(trade_count)::BIGINT AS trades,
    {round_sql("avg(vwap)", 2)} AS avg_vwap, {round_sql("max(high)", 2)} AS highest,
    {round_sql("min(low)", 2)} AS lowest, {round_sql("sum(quote_volume)", 2)} AS quote_volume"""

EXPORT_STRUCTURED_CANDLES = f"""
WITH {_TYPED_DOCUMENTS}
SELECT {CANDLE_COLUMNS}, {PRICE_CHANGE} AS price_change_pct FROM typed WHERE fits
"""

PAGES_TO_REPORT_END_TO_END = f"""
WITH {PAGE_TRADES}
SELECT {_SUMMARY_COLUMNS} FROM ({candles_sql("waiting")})
WHERE epoch_ms(window_end) <= (SELECT max(trade_time) - 10000 FROM waiting) GROUP BY symbol
"""

ENFORCE_CANDLE_SCHEMA = f"""
WITH {_TYPED_DOCUMENTS}
SELECT doc_id, {_matching_names_sql(_ABSENT)} AS missing_fields,
    {_matching_names_sql(_MISTYPED)} AS mistyped_fields
FROM typed WHERE NOT fits
"""

PROFILE_DOCUMENT_FIELDS = f"""
WITH {_TYPED_DOCUMENTS}
SELECT member.key AS field,
    CASE member.type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'number'
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        ELSE lower(member.type) END AS json_type,
    count(*) AS documents, min(doc_id) AS first_doc_id, field IN {tuple(CANDLE.names)} AS in_schema
FROM bodies, json_each(body) AS member WHERE json_type(body) = 'OBJECT' GROUP BY 1, 2
"""

AUDIT_DOCUMENT_IDS = f"""
WITH {_TYPED_DOCUMENTS},
named AS (
    SELECT doc_id, symbol || '|' || strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS proper_id
    FROM typed)
SELECT *, count(*) OVER (PARTITION BY proper_id) > 1
    OR proper_id IN (SELECT doc_id FROM candle_docs) AS duplicated
FROM named WHERE doc_id <> proper_id
"""

CONSTRAINT_REPORT = " UNION ALL ".join(
    f"""SELECT '{label}' AS rule, count(*) FILTER (NOT ({rule})) AS violations, count(*) AS total
    FROM candle_history"""
    for label, rule in zip(_RULE_LABELS, RULES.values())
)

QUARANTINE_VIOLATING_CANDLES = f"""
WITH {HISTORY}
SELECT symbol, window_start,
    {_matching_names_sql({name: f"NOT ({rule})" for name, rule in RULES.items()})} AS failed_rules,
    {_VIOLATION_COUNT} AS violations
FROM history WHERE violations > 0
"""

QUALITY_GATE = f"""
WITH {_TYPED_DOCUMENTS}, judged AS (SELECT fits, if(fits, {_VIOLATION_COUNT}, 0) AS broken FROM typed)
SELECT count(*) AS documents, count(*) FILTER (NOT fits) AS misfits,
    coalesce(sum(broken), 0)::BIGINT AS violations, count(*) FILTER (broken > 0) AS bad_candles,
    (count(*) = 0 OR misfits > 0 OR violations > 0)::INT AS exit_status
FROM judged
"""

SYMBOL_SUMMARY = f"""
SELECT *, (row_number() OVER (ORDER BY trades DESC, symbol))::INT AS activity_rank
FROM (SELECT {_SUMMARY_COLUMNS} FROM candle_history GROUP BY symbol)
"""

MOST_VOLATILE_WINDOWS = f"""
WITH {HISTORY}, changes AS (SELECT *, {PRICE_CHANGE} AS price_change_pct FROM history)
SELECT (row_number() OVER (ORDER BY abs(price_change_pct) DESC, symbol, window_start))::INT
        AS volatility_rank,
    symbol, window_start, trade_count, first_price, last_price, price_change_pct
FROM changes WHERE isfinite(price_change_pct) QUALIFY volatility_rank <= 5
"""

EXPORT_CANDLES_CSV = f"""
WITH {HISTORY}
SELECT * REPLACE (date_trunc('second', window_start) AS window_start,
        date_trunc('second', window_end) AS window_end),
    {PRICE_CHANGE} AS price_change_pct
FROM history
"""

READ_SYMBOL_PARTITIONS = f"""
WITH {HISTORY}, {LIST_ENTRIES}
FROM history WHERE symbol IN (SELECT symbol FROM entries WHERE list_name = 'majors')
"""

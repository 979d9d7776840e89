"""Strictly typed JSON parsing and serialization on top of ``from_json`` and ``to_json``.

By default, Spark ignores content after the first value, coerces any value into a string field,
accepts a quoted ``"NaN"`` as a number and writes NaN in quotes. These functions prevent that,
so a field either has its declared JSON type or is null.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from candleflow.functions.reuse import evaluate_once
from candleflow.functions.times import iso_text
from candleflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_SENTINEL = str(10**17 + secrets.randbelow(10**18))

# Matches arrays, numbers and booleans that Spark has coerced into a string field.
_AMBIGUOUS_STRING_PATTERN = (
    r'^([\["]|([-+.0-9eE]+|[-+]?(NaN|INF|Infinity)|true|false)$)'
)


def with_json_fields(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse the JSON object in ``text`` and add ``is_object`` and the fields of ``schema``.

    Missing or mistyped fields are null, and malformed input never raises. Most rows need only
    Spark's standard parse; ambiguous rows fall back to a second, strict parse.
    """
    raw_json = F.col("_text")
    strict_parsed = _parse_strict(_mask_mistyped_fields(raw_json, schema), schema)
    return (
        df.withColumn("_text", text)
        .withColumn("_plain", F.from_json(raw_json, schema, _STRICT_JSON_OPTIONS))
        .withColumn(
            "_exact",
            F.when(_is_unambiguous_parse(schema), F.col("_plain")).otherwise(
                strict_parsed
            ),
        )
        .select("*", evaluate_once(F.col("_exact").alias("_object")))
        .selectExpr("*", "_object IS NOT NULL AS is_object", "_object.*")
        .drop("_text", "_plain", "_exact", "_object")
    )


def parse_json_array(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as an array of ``schema``; null unless it is one complete JSON array.

    Non-object elements become null without affecting the other elements.
    """
    text = _mask_mistyped_fields(text, schema)

    def parse_element(variant: Column, raw_element: Column) -> Column:
        return F.when(
            F.schema_of_variant(variant) != "STRING", _parse_strict(raw_element, schema)
        )

    # A single non-object element fails the direct parse; only then parse element by element.
    variants, raw_elements = (
        _parse_strict(text, ArrayType(data_type))
        for data_type in (VariantType(), STRING)
    )
    return F.coalesce(
        _parse_strict(text, ArrayType(schema)),
        F.zip_with(variants, raw_elements, parse_element),
    )


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a map of variants; null for other input."""
    return _parse_strict(text, MapType(STRING, VariantType()))


def non_null_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Return the ``field_names`` that have a non-null value in a JSON object, in the given order."""
    string_schema = record(**dict.fromkeys(field_names, STRING))
    non_null_json = F.to_json(
        _parse_strict(text, string_schema), {"ignoreNullFields": "true"}
    )
    return F.json_object_keys(F.coalesce(non_null_json, F.lit("{}")))


def variant_type(column_name: str) -> Column:
    """Return a variant's JSON type: null, boolean, integer, number, text, array or object."""
    type_map = """map('VOID', 'null', 'BOOLEAN', 'boolean', 'BIGINT', 'integer',
        'STRING', 'text', 'ARRAY', 'array', 'OBJECT', 'object')"""
    spark_type = f"substring_index(schema_of_variant({column_name}), '<', 1)"
    return F.expr(f"coalesce({type_map}[{spark_type}], 'number')")


def to_json_text(
    schema: StructType, format_time: Callable[[str], Column] = iso_text
) -> Column:
    """Serialize the columns of ``schema`` as a JSON object, keeping nulls and unquoting NaN."""
    columns = [
        (
            format_time(field.name).alias(field.name)
            if field.dataType == TIMESTAMP
            else field.name
        )
        for field in schema
    ]
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    double_fields = [field.name for field in schema if field.dataType == DOUBLE]
    if not double_fields:
        return text
    has_non_finite = F.expr(
        " OR ".join(f"abs(`{name}`) >= double('inf')" for name in double_fields)
    )
    quoted_pattern = f'("(?:{"|".join(double_fields)})":)"(NaN|-?Infinity)"'
    return F.when(
        has_non_finite, F.regexp_replace(text, quoted_pattern, "$1$2")
    ).otherwise(text)


def _is_unambiguous_parse(schema: StructType) -> Column:
    """Check whether ``_plain``, the standard parse of ``_text``, can be used without reparsing.

    This holds if nothing follows the first closing brace, every field is non-null, every number
    is finite, and no string looks like a coerced value of another type.
    """
    checks_by_type = {
        DOUBLE: "abs({}) < double('inf')",
        STRING: f"NOT {{}} RLIKE r'{_AMBIGUOUS_STRING_PATTERN}'",
    }
    field_checks = [
        checks_by_type.get(f.dataType, "{} IS NOT NULL").format(f"_plain.`{f.name}`")
        for f in schema
    ]
    no_trailing_content = (
        "octet_length(substring_index(_text, '}', 1)) + 1 = octet_length(_text)"
    )
    return F.expr(" AND ".join([no_trailing_content, *field_checks]))


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; null unless it is exactly one complete JSON value.

    The text is wrapped in an array and followed by a sentinel, forcing the parser to consume all
    of it. The sentinel and the array's key are random, so input that closes the array is detected.
    """

    def unwrap(envelope: Column) -> Column:
        items = envelope[_SENTINEL]
        has_sentinel = F.get(items, 1).cast("string").contains(_SENTINEL)
        return F.when((F.size(items) == 2) & has_sentinel, F.get(items, 0))

    envelope_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{_sentinel_json(data_type)}]}}")
    )
    parsed = F.from_json(
        envelope_json, record(**{_SENTINEL: ArrayType(data_type)}), _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda argument so it can be referenced three times but parsed once.
    return F.get(F.transform(F.array(parsed), unwrap), 0)


def _sentinel_json(data_type: DataType) -> str:
    """Build JSON of ``data_type`` containing the sentinel. Structs need a string or long field."""
    match data_type:
        case ArrayType():
            return f"[{_sentinel_json(data_type.elementType)}]"
        case MapType():
            return f'{{"seal":{_SENTINEL}}}'
        case StructType():
            name = next(
                field.name for field in data_type if field.dataType in (STRING, LONG)
            )
            return f'{{"{name}":{_SENTINEL}}}'
    return _SENTINEL


def _mask_mistyped_fields(text: Column, schema: StructType) -> Column:
    """Rename unquoted string fields and quoted double fields so that they parse as missing.

    These are the only type mismatches the parser would accept. Renaming only prefixes an
    underscore, which cannot change whether the text is valid JSON.
    """
    invalid_prefixes = {STRING: '(?!")', DOUBLE: '"'}
    patterns = [
        rf'(?:{names})"\s*+:\s*+{prefix}'
        for data_type, prefix in invalid_prefixes.items()
        if (
            names := "|".join(
                field.name for field in schema if field.dataType == data_type
            )
        )
    ]
    return (
        F.regexp_replace(text, f'"(?={"|".join(patterns)})', '"_') if patterns else text
    )

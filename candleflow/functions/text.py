"""Parsers for numbers and symbol lists in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional fraction as a double; null for signs, exponents or other input."""
    return F.regexp_extract(text, r"\A[0-9]+(?:\.[0-9]+)?\z", 0).try_cast("double")


def parse_symbol_list(text: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, uppercase symbols, dropping blanks."""
    symbols = F.transform(
        F.split(text, ","),
        lambda symbol: F.upper(F.regexp_replace(symbol, r"(?U)\A\s+|\s+\z", "")),
    )
    return F.array_distinct(F.array_remove(symbols, ""))

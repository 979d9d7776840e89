"""UTC date and time functions that use epoch arithmetic to be independent of session settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleflow.functions.numbers import floor_to

# Durations in seconds, and sub-second conversion factors.
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MILLIS_PER_SECOND = 1_000
MICROS_PER_SECOND = 1_000_000

# 2000-01-01 and 2100-01-01 UTC in epoch milliseconds.
EARLIEST_MILLIS = 946_684_800_000
LATEST_MILLIS = 4_102_444_800_000


def is_plausible_millis(column_name: str) -> str:
    """Build a SQL predicate requiring epoch milliseconds in the years 2000 to 2099.

    This catches timestamps sent in seconds or microseconds. A single value in microseconds would
    advance a stream's watermark past every real window.
    """
    return f"`{column_name}` >= {EARLIEST_MILLIS} AND `{column_name}` < {LATEST_MILLIS}"


def period_start(time: Column | str, seconds: int | Column) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of ``seconds``."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(time), seconds))


def add_seconds(time: Column | str, seconds: int | Column) -> Column:
    """Add ``seconds`` to the timestamp ``time``."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def utc_text(time: Column | str, separator: str = " ") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to whole seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    text = F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")
    return text if separator == " " else F.replace(text, F.lit(" "), F.lit(separator))


def iso_text(time: Column | str) -> Column:
    """Format a timestamp like ``2025-02-01T00:00:05.000Z``, with microseconds only if needed."""
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    precision = F.when(micros % MILLIS_PER_SECOND == 0, 3).otherwise(6)
    fraction = F.left(F.lpad(micros.cast("string"), 6, "0"), precision)
    return F.concat(utc_text(time, "T"), F.lit("."), fraction, F.lit("Z"))


def parse_iso(text: Column) -> Column:
    """Parse the :func:`iso_text` format with optional fractional seconds; null for other input."""
    pattern = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))

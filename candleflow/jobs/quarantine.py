"""Validation jobs that split a table into accepted and quarantined rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.operators.documents import validate_documents, misfits
from candleflow.operators.messages import screen_messages
from candleflow.operators.quality import Rule, candle_rules, with_failed_rules
from candleflow.schemas import LOG_POSITION, TRADE
from candleflow.sinks.whole_table import replace_and_read


class SchemaMismatchError(ValueError):
    """Raised in strict mode when a document does not match the candle schema."""


@dataclass(frozen=True)
class Split:
    """The accepted and rejected output tables. Every input row is in exactly one of them."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Split":
        """Split a table on the ``verdict`` column added by :func:`with_verdict`."""
        is_accepted = F.col("verdict") == "accepted"
        return cls(
            df.filter(is_accepted).drop("verdict"),
            df.filter(~is_accepted).drop("verdict"),
        )


def with_verdict(df: DataFrame, is_valid: Column) -> DataFrame:
    """Add a ``verdict`` column with the value ``accepted`` or ``rejected``."""
    return df.withColumn("verdict", F.when(is_valid, "accepted").otherwise("rejected"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add their ``verdict``. Rejected rows keep their reason and raw bytes."""
    is_rejected = F.col("reason").isNotNull()
    raw_columns = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in ("msg_key", "msg_value")
    ]
    validated = screen_messages(messages)
    projected = validated.select(
        *LOG_POSITION.names, "log_time", *TRADE.names, "reason", *raw_columns
    )
    return with_verdict(projected, ~is_rejected)


def split_messages(messages: DataFrame, output_dir: str) -> Split:
    """Quarantine log messages that would corrupt a candle, writing to ``output_dir/messages``."""
    return _write_split(validate_messages(messages), f"{output_dir}/messages")


def split_candles(
    candles: DataFrame, output_dir: str, rules: list[Rule] | None = None
) -> Split:
    """Quarantine candles that violate a rule, along with their ``failed_rules``."""
    validated = with_failed_rules(candles, rules or candle_rules())
    split = _write_split(
        with_verdict(validated, F.col("violations") == 0), f"{output_dir}/candles"
    )
    return Split(split.accepted.select(*candles.columns), split.rejected)


def split_documents(
    documents: DataFrame, output_dir: str, strict: bool = False
) -> Split:
    """Parse documents that match the candle schema and quarantine the rest with their raw JSON.

    With ``strict``, any mismatch raises :class:`SchemaMismatchError` before anything is written.
    """
    validated = validate_documents(documents)
    if strict:
        require_fit(validated)
    return _write_split(
        with_verdict(validated, F.col("fits")), f"{output_dir}/documents"
    )


def require_fit(validated: DataFrame) -> None:
    """Raise :class:`SchemaMismatchError` with an example if any document failed validation."""
    example = misfits(validated).drop("doc_json").first()
    if example:
        raise SchemaMismatchError(
            "document {!r}: missing [{}], mistyped [{}]".format(*example)
        )


def _write_split(validated: DataFrame, path: str) -> Split:
    """Write accepted and rejected rows to ``path`` in one pass, partitioned by ``verdict``."""
    return Split.of(replace_and_read(validated, path, "verdict"))

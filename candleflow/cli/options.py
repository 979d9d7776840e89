"""Argument parser for the CLI subcommands and their options."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from candleflow import defaults
from candleflow.cli import commands, streams
from candleflow.plans.catalog import named_queries

_MONGO_ARG_SPEC = {"nargs": 3, "metavar": ("URI", "DATABASE", "COLLECTION")}
_KAFKA_ARG_SPEC = {"nargs": 2, "metavar": ("BROKERS", "TOPIC")}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsed options expose the selected command's handler as ``run``."""
    parser = ArgumentParser(
        prog="candleflow", description="Market trades to candles, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable[[ArgumentParser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(subparser)
        return subparser.add_argument

    add_arg = add_command(
        "ingest", commands.publish, _add_page_args, _add_cursor_args, _add_log_args
    )
    add_arg(
        "--quarantine",
        help="folder for unusable pages and elements (default: in the log's)",
    )
    add_arg("--kafka", **_KAFKA_ARG_SPEC, help="also send the trades to this topic")

    add_arg = add_command("poll", commands.poll, _add_page_args, _add_cursor_args)
    add_arg("--trades", required=True, help="folder of the trades taken")
    add_arg(
        "--cycle-trades",
        type=_positive_int,
        default=defaults.TRADES_PER_CYCLE,
        help="allowance per symbol",
    )
    add_arg("--kafka", **_KAFKA_ARG_SPEC, help="also send the trades to this topic")

    add_command(
        "follow",
        streams.follow_pages,
        _add_page_args,
        _add_log_or_topic_args,
        _add_run_args,
    )
    candle_option_adders = (
        _add_candle_sink_args,
        _add_tail_args,
        _add_window_args,
        _add_delay_args,
        _add_run_args,
    )
    add_command(
        "stream",
        streams.fold_candles,
        _messages,
        _add_aggregation_args,
        *candle_option_adders,
    )
    add_command(
        "live",
        streams.live_chain,
        _add_page_args,
        _add_log_or_topic_args,
        *candle_option_adders,
    )

    add_arg = add_command("archive", streams.archive_log, _messages, _add_run_args)
    add_arg("--output", required=True, help="folder of the archive")

    add_arg = add_command(
        "late",
        streams.capture_late,
        _messages,
        _add_window_args,
        _add_delay_args,
        _add_run_args,
    )
    add_arg("--output", required=True, help="folder of the late trades")

    add_command("gate", commands.gate, _add_validation_args, _add_window_args)

    add_arg = add_command(
        "export", commands.export, _add_validation_args, _add_window_args
    )
    add_arg("--output", required=True, help="folder of the export")
    add_arg(
        "--strict",
        action="store_true",
        help="abort on a misfit instead of setting it aside",
    )
    add_arg(
        "--block-on-failure",
        action="store_true",
        help="write nothing if the gate fails",
    )

    add_command("backfill", commands.backfill, _add_repair_args, _add_window_args)
    add_command(
        "refresh",
        commands.refresh,
        _add_repair_args,
        _add_cursor_args,
        _add_window_args,
    )

    add_arg = add_command("repair", commands.repair, _add_window_args)
    add_arg("--archive", required=True, help="folder written by archive")
    add_arg("--late", required=True, help="folder written by late")
    add_arg("--store", required=True, help="folder of the candle store")

    add_arg = add_command("compact", commands.compact)
    add_arg("--store", required=True, help="folder of the candle store")

    pipeline_option_adders = (
        _add_page_args,
        _add_initial_cursor_args,
        _add_tail_args,
        _add_window_args,
        _add_delay_args,
    )
    add_arg = add_command("end-to-end", commands.end_to_end, *pipeline_option_adders)
    add_arg(
        "--output",
        required=True,
        help="folder for log, cursors, checkpoint, store and export",
    )

    add_arg = add_command("sql", commands.sql)
    add_arg("statement")
    add_arg("--export", required=True, help="folder of the export")

    add_arg = add_command("query", commands.query)
    add_arg(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_arg("--data", required=True, help="folder of the input tables")
    add_arg("--output", help="new folder for the result as Parquet")
    add_arg(
        "--save-to", help="folder for the model or sketches, if the query saves any"
    )
    return parser


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _add_window_args(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--window",
        type=_positive_int,
        default=defaults.WINDOW_SECONDS,
        help="candle length in seconds",
    )


def _add_delay_args(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--delay",
        type=int,
        default=defaults.DELAY_SECONDS,
        help="seconds to wait for late trades",
    )


def _add_tail_args(parser: ArgumentParser) -> None:
    parser.add_argument("--tail", help="folder of the JSON Lines tail")
    parser.add_argument(
        "--tail-size", type=_positive_int, default=defaults.TAIL_CANDLES
    )


def _add_page_args(parser: ArgumentParser) -> None:
    parser.add_argument("--pages", required=True, help="Parquet table of landed pages")
    parser.add_argument("--symbols", help="comma-separated symbols (default: all)")


def _add_initial_cursor_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--initial-cursors", help="Parquet table used until cursors are saved"
    )


def _add_cursor_args(parser: ArgumentParser) -> None:
    parser.add_argument("--cursors", required=True, help="folder of the saved cursors")
    _add_initial_cursor_args(parser)


def _add_log_args(parser: ArgumentParser) -> None:
    parser.add_argument("--log", required=True, help="folder of the trade log")
    parser.add_argument(
        "--log-partitions", type=_positive_int, default=defaults.LOG_PARTITIONS
    )


def _add_log_or_topic_args(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--log", help="folder of the trade log")
    target.add_argument("--kafka", **_KAFKA_ARG_SPEC)
    parser.add_argument(
        "--log-partitions", type=_positive_int, default=defaults.LOG_PARTITIONS
    )


def _messages(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--log", help="folder of a trade log written by ingest or follow"
    )
    source.add_argument(
        "--messages", help="folder in which Parquet files of messages land"
    )
    source.add_argument("--kafka", **_KAFKA_ARG_SPEC)


def _add_run_args(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg("--checkpoint", required=True, help="folder for read positions and state")
    add_arg(
        "--trigger",
        type=float,
        default=defaults.TRIGGER_SECONDS,
        help="seconds between batches",
    )
    add_arg("--once", action="store_true", help="work off what is there and end")
    add_arg(
        "--batch-size",
        type=_positive_int,
        help="most files, or messages of a topic, in one batch",
    )
    add_arg(
        "--state-on-heap",
        action="store_true",
        help="keep state in memory instead of RocksDB",
    )
    add_arg(
        "--name",
        default=parser.prog.replace(" ", "-"),
        help="name of the streaming query",
    )
    add_arg("--stop-file", help="stop when this path appears, as on SIGINT or SIGTERM")


def _add_candle_sink_args(parser: ArgumentParser) -> None:
    sink = parser.add_mutually_exclusive_group(required=True)
    sink.add_argument("--store", help="folder of the candle store")
    sink.add_argument("--mongo", **_MONGO_ARG_SPEC)
    parser.add_argument(
        "--progress", help="folder for a table with one row per micro-batch"
    )


def _add_aggregation_args(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--strict", action="store_true", help="ignore messages with any damaged field"
    )
    add_arg = parser.add_mutually_exclusive_group().add_argument
    add_arg(
        "--distinct",
        action="store_true",
        help="count each trade once; implies --strict",
    )
    add_arg(
        "--provisional",
        action="store_true",
        help="also write open windows, and revise them",
    )


def _add_validation_args(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--documents", help="Parquet table of JSON documents")
    source.add_argument("--store", help="folder of a candle store")
    source.add_argument("--mongo", **_MONGO_ARG_SPEC)
    parser.add_argument(
        "--rule",
        nargs=2,
        action="append",
        metavar=("LABEL", "SQL"),
        help="a further constraint",
    )


def _add_repair_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trades", required=True, help="Parquet table of archived trades"
    )
    parser.add_argument("--store", required=True, help="folder of the candle store")
    parser.add_argument(
        "--hourly",
        action="store_true",
        help="partition a new store by hour, as the stream does",
    )

"""Command-line interface with one subcommand per schedulable job."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from candleflow.cli.options import build_parser
from candleflow.jobs.quarantine import SchemaMismatchError
from candleflow.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, 1 for a failed data check and 2 for a bad argument."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("candleflow").setLevel(logging.INFO)
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except SchemaMismatchError as schema_error:
        print(f"schema check failed: {schema_error}", file=sys.stderr)
        return 1
    except (AnalysisException, FileExistsError, FileNotFoundError) as error:
        print(f"candleflow: {error}", file=sys.stderr)
        return 2

"""Command-line interface: ``python -m wardlake <command>`` or ``spark-submit wardlake/__main__.py <command>``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from wardlake.cli import inspection, lake, source
from wardlake.cli.options import Site, json_file
from wardlake.plans.catalog import describe_jobs
from wardlake.session import lake_settings, create_session
from wardlake.sources.store import WriteConflict

COMMANDS = (*source.COMMANDS, *lake.COMMANDS, *inspection.COMMANDS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Change data on Spark."
    )
    parser.add_argument(
        "--list-jobs",
        action="store_true",
        help="say what each job of the run command does",
    )
    parser.add_argument(
        "--s3-endpoint", help="address of an S3-compatible object store"
    )
    parser.add_argument(
        "--s3-credentials",
        type=json_file,
        help="JSON file with its access_key and secret_key",
    )
    subparsers = parser.add_subparsers(metavar="command")
    for handler, options in COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__,
            help=handler.__doc__.partition("\n")[0],
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser

"""Command-line interface with one subcommand per job, callable from any scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.cli import batch, streams
from tillwatch.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Payment analytics and fraud detection jobs."
    )
    subcommands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for jobs in (streams.jobs, batch.jobs):
        jobs.add_to(subcommands)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the process exit code: 1 if a quality check failed, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    succeeded = args.run(spark or build_session(f"tillwatch {args.job}"), args)
    return 1 if succeeded is False else 0

"""Command-line interface. Each command is also a plain function that a scheduler can call."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from spokeline.cli import ingestion, models, reports, streams
from spokeline.cli.arguments import CheckFailed, add_command
from spokeline.scratch import scratch_scope
from spokeline.session import build_session

log = logging.getLogger(__name__)

COMMANDS = (
    ingestion.check_quality,
    ingestion.clean,
    ingestion.load_newest,
    ingestion.ingest,
    ingestion.merge,
    ingestion.validate,
    ingestion.register_table,
    ingestion.backfill,
    ingestion.update_stations,
    models.build_features,
    models.train,
    models.tune,
    models.challenge,
    models.adopt,
    models.score,
    models.forecast,
    streams.score_live,
    streams.load_live,
    streams.dedupe_live,
    streams.count_live,
    streams.alert_live,
    reports.explore,
    reports.dashboard,
    reports.summarize_load,
    reports.list_plans,
    reports.run_plan,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "spokeline", description="Bike-share analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a data check fails."""
    return run_command(**vars(build_parser().parse_args(argv)))


def run_command(command: Callable, **kwargs) -> int:
    """Run a command with a Spark session and its own scratch space, and return the exit code."""
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(f"spokeline-{command.__name__}")
    _configure_logging(spark)
    try:
        with scratch_scope(spark):
            command(spark, **kwargs)
    except CheckFailed as exc:
        log.error("%s", exc)
        return 1
    finally:
        if owns_session:
            spark.stop()
    return 0


def _configure_logging(spark: SparkSession) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spokeline").setLevel(logging.INFO)
    # Suppress Spark's header warnings: batch jobs read whole lines and validate headers themselves.
    log4j = spark._jvm.org.apache.logging.log4j
    logger_name = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"
    log4j.core.config.Configurator.setLevel(logger_name, log4j.Level.ERROR)

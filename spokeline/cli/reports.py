"""Commands that produce reports."""

from __future__ import annotations

import inspect
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from spokeline.cli.arguments import (
    CheckFailed,
    open_predictions_table,
    open_quarantine,
    open_warehouse,
)
from spokeline.jobs.cleaning import CleanedFolder
from spokeline.jobs.dashboard import DashboardPipeline, LoadValidationError
from spokeline.jobs.maintenance import StationDaySummary
from spokeline.jobs.reporting import write_exploration
from spokeline.ml.model_store import load_model
from spokeline.operators.load_checks import filter_by_load_date
from spokeline.plans import find_plans
from spokeline.sources.landing import CsvLandingZone
from spokeline.sources.parquet_table import publish


def explore(spark: SparkSession, cleaned: str, output: str) -> None:
    """Write the tables used for exploratory charts of the cleaned trips."""
    write_exploration(CleanedFolder(spark, cleaned).read(), output)


def summarize_load(
    spark: SparkSession, warehouse: str, load_date: date, output: str
) -> None:
    """Add a completed daily load to the station-day summary. Each date is applied only once."""
    trips = filter_by_load_date(open_warehouse(spark, warehouse).read(), load_date)
    if trips.isEmpty():
        raise CheckFailed(f"No trips were loaded on {load_date}")
    StationDaySummary(spark, output).refresh(trips, load_date.isoformat())


def dashboard(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    model: str,
    predictions: str,
    output: str,
    quarantine: str | None = None,
    load_time: datetime | None = None,
) -> None:
    """Clean, load, derive features, score, and publish <output>/dashboard.

    To retry an interrupted run, pass the same load time.
    """
    source = CsvLandingZone(spark, landing, open_quarantine(spark, quarantine, output))
    tables = open_warehouse(spark, warehouse), open_predictions_table(
        spark, predictions
    )
    pipeline = DashboardPipeline(
        *tables, load_model(spark, model), source.quarantine, output
    )
    file_names = source.names()
    try:
        pipeline.run(
            source.trips(file_names), load_time or datetime.now(UTC), file_names
        )
    except LoadValidationError as exc:
        raise CheckFailed(str(exc)) from exc


def list_plans(_spark: SparkSession) -> None:
    """Print the name and description of every plan."""
    for name, plan in find_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def run_plan(
    spark: SparkSession, plan: str, dataset: str, output: str | None = None
) -> None:
    """Run a plan on a dataset directory and write the result as Parquet or print its first rows."""
    plans = find_plans()
    if plan not in plans:
        raise ValueError(f"There is no plan named {plan}; see list-plans.")
    result = plans[plan](spark, dataset)
    if output:
        publish(result, output)
    else:
        result.show(truncate=False)

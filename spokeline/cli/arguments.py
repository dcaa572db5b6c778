"""Shared CLI arguments and helpers for opening the tables they refer to."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokeline import schemas
from spokeline.sources.database import Database, DatabaseTable
from spokeline.sources.parquet_table import ParquetTable
from spokeline.sources.quarantine import Quarantine
from spokeline.sources.table import Table
from spokeline.sources.warehouse import database_warehouse, parquet_warehouse
from spokeline.streaming.live_scoring import predictions_table

DATABASE_PREFIX = "db:"


class CheckFailed(Exception):
    """Raised when a command runs but its data fails validation."""


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. A value without an offset stays naive and is assumed UTC."""
    timestamp = datetime.fromisoformat(text)
    return timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp


def year_and_month(text: str) -> date:
    """Parse YYYY-MM into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


HELP = {
    "alert_minutes": "how long a station must stay empty or full",
    "cleaned": "folder of cleaned outputs",
    "console": "also print every scored row; each batch must fit in this process's memory",
    "console_interval": "time between the batches of the console feed",
    "csv_copy": "folder that gets the cleaned outputs as CSV as well",
    "current": "dashboard table of current forecasts to merge the new ones into",
    "dataset": "folder with a <table>.parquet for each table",
    "features": "feature table: a Parquet folder or, for reading, db:<table>",
    "files_per_batch": "most files in one batch, or 0 for all that have arrived",
    "forecasts": "table of issued forecasts",
    "forest": "saved RandomForestRegressionModel over the four features",
    "interval": "time between batches",
    "landing": "folder of delivered CSV files",
    "lateness": "how far trips must have moved past an hour before it is closed",
    "load_date": "date of the load in UTC; as an option, by default today",
    "load_time": "time to stamp on the rows, by default now",
    "min_clean_percent": "share of a file's rows that must be usable",
    "model": "model store, saved pipeline, or Parquet table of forest nodes",
    "models": "folder of model versions",
    "month": "month as YYYY-MM",
    "multi_line": "allow line breaks inside quoted fields; each file is then read by one task",
    "name": "name of the table in the catalog",
    "once": "process what has arrived and stop",
    "only_changed": "skip the files that an earlier run with this option has finished",
    "only_new": "skip the rides that already have a prediction",
    "output": "folder to write to",
    "plan": "a name from list-plans",
    "predictions": "predictions table: a Parquet folder or db:<table>",
    "quarantine": "folder for what cannot be used, by default beside the output",
    "state": "folder for the job's checkpoints; it must outlive the job",
    "stations": "Parquet table of registered stations",
    "status": "Parquet folder to which the stations' reports are appended",
    "strict_header": "refuse files that lack a trip column or have them in another order",
    "time_formats": "further formats to accept, such as 'Y/m/d H:M:S.f'",
    "today": "date to take for today",
    "warehouse": "table of trips: a Parquet folder or db:<table>",
    "warehouse_folder": "Parquet table of trips",
}
TYPES = {
    "alert_minutes": float,
    "files_per_batch": int,
    "load_date": date.fromisoformat,
    "load_time": utc_time,
    "min_clean_percent": float,
    "month": year_and_month,
    "today": date.fromisoformat,
}


def add_command(
    subparsers,
    func: Callable,
    help_texts: Mapping[str, str] = HELP,
    arg_types: Mapping[str, Callable] = TYPES,
) -> None:
    """Register ``func(spark, ...)`` as a subcommand. Parameters with defaults become options."""
    description = inspect.getdoc(func)
    parser = subparsers.add_parser(
        func.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(command=func)
    for name, parameter in list(inspect.signature(func).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        help_text = help_texts[name]
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name, type=arg_types.get(name), help=help_text)
        elif default is False:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif default == ():
            parser.add_argument(flag, nargs="+", default=(), help=help_text)
        else:
            help_text += "" if default is None else f" (default: {default})"
            parser.add_argument(
                flag, type=arg_types.get(name), default=default, help=help_text
            )


def open_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    split_by: str | Sequence[str] = (),
) -> Table:
    """Open a Parquet directory, or a ``db:<name>`` table read in parallel by ``split_by``."""
    if not location.startswith(DATABASE_PREFIX):
        return ParquetTable(spark, location, schema)
    table_name = location.removeprefix(DATABASE_PREFIX)
    return DatabaseTable(
        spark, Database.from_environment(), table_name, schema, split_by
    )


def open_predictions_table(spark: SparkSession, location: str) -> Table:
    """Open the predictions table with the schema shared by batch and live scoring."""
    if not location.startswith(DATABASE_PREFIX):
        return predictions_table(spark, location)
    return open_table(spark, location, schemas.LIVE_PREDICTIONS, "predicted_duration")


def open_warehouse(spark: SparkSession, location: str) -> Table:
    """Open the warehouse from a ``db:<name>`` database table or a Parquet directory."""
    if not location.startswith(DATABASE_PREFIX):
        return parquet_warehouse(spark, location)
    table_name = location.removeprefix(DATABASE_PREFIX)
    return database_warehouse(spark, Database.from_environment(), table_name)


def open_quarantine(
    spark: SparkSession, folder: str | None, output_location: str
) -> Quarantine:
    """Open the quarantine at ``folder``, defaulting to ``<output_location>.quarantine``."""
    if not folder and output_location.startswith(DATABASE_PREFIX):
        raise ValueError(
            "Give a quarantine folder when the output is a database table."
        )
    return Quarantine(spark, folder or f"{output_location.rstrip('/')}.quarantine")

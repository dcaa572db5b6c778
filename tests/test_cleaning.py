"""Tests for cleaning directories of CSV files on disk. The corrupt records are synthetic."""

from __future__ import annotations

import csv
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from spokeline import schemas
from spokeline.jobs.cleaning import CleanedFolder
from spokeline.sources.landing import read_csv_text
from tests.comparison import get_physical_plan
from tests.rows import raw_trip, values, write_csv

HEADER = ",".join(schemas.TRIP_COLUMNS)


@pytest.fixture
def cleaned(spark, tmp_path) -> CleanedFolder:
    return CleanedFolder(spark, str(tmp_path / "cleaned"))


def line(**overrides) -> str:
    return ",".join(str(raw_trip(**overrides)[name]) for name in schemas.TRIP_COLUMNS)


def test_multi_line_files_are_scanned_for_headers_once_and_parsed_once(spark, inbox):
    write_csv(inbox / "a.csv", [raw_trip(start_station_name="Elm,\nNorth")])
    csv_text = read_csv_text(spark, [str(inbox / "a.csv")], multi_line=True)
    assert "Scan text" not in get_physical_plan(csv_text.headers) + get_physical_plan(
        csv_text.body
    )
    assert values(csv_text.headers, "line_text") == [HEADER]
    assert tuple(csv_text.body.selectExpr("line_text", "fields[4]").first()) == (
        None,
        "Elm,\nNorth",
    )

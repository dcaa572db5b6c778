"""Tests for physical plan properties that matter at scale but do not show up in small results."""

from __future__ import annotations

import re

import pytest

from spokeline.operators.cleaning import clean_trips, has_oversized_text
from spokeline.plans import find_plans
from spokeline.plans.sandbox import load_saved_model
from spokeline.session import using_settings
from spokeline.sources.dataset import read_table
from tests.comparison import get_physical_plan

PLANS = find_plans()


@pytest.fixture
def cleaned(spark, awkward_data):
    return clean_trips(read_table(spark, awkward_data, "raw_trips"))


def test_cleaning_avoids_shuffle_and_parses_each_timestamp_once(cleaned):
    plan = get_physical_plan(cleaned)
    assert "Exchange" not in plan
    assert plan.count("as timestamp)") == 2


def test_oversized_text_filter_runs_before_timestamp_parsing(cleaned):
    plan = get_physical_plan(cleaned.filter(has_oversized_text()))
    assert plan.index("octet_length") < plan.index("as timestamp)")


def test_saved_model_scores_without_shuffle_join_or_python_udf(spark, sample_data):
    rides = read_table(spark, sample_data, "processed_rides")
    plan = get_physical_plan(load_saved_model(spark, sample_data).predict(rides))
    assert not re.search("Exchange|Python|Join", plan)


def test_daily_load_validation_pushes_down_date_filter_and_prunes_columns(
    spark, awkward_data
):
    plan = get_physical_plan(PLANS["validate_daily_load"](spark, awkward_data))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(created_at", plan)
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


@pytest.mark.parametrize(
    "name",
    [
        "audit_warehouse",
        "check_load_constraints",
        "double_recorded_trips",
        "duration_density",
        "duration_outliers",
        "estimate_lost_departures",
        "feature_drift",
        "fill_missing_coordinates",
        "fill_missing_stations",
        "forecast_accuracy",
        "forecast_bike_availability",
        "prediction_error_by_segment",
        "station_availability",
        "station_demand_features",
        "station_outages",
        "station_utilization",
        "top_destinations",
    ],
)
def test_plan_has_no_forced_broadcast_or_cartesian_product(spark, awkward_data, name):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(PLANS[name](spark, awkward_data))
    assert not re.search("Broadcast|CartesianProduct", plan)

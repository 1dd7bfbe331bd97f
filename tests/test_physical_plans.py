"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from spokewise.operators import routes, usage, weather_impact
from spokewise.plans.catalog import QUERIES
from spokewise.plans.inputs import read_rides, read_weather


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan: str) -> list[str]:
    """Return the plan's operator names in order from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, odd_tables, plan_of
):
    plan = plan_of(usage.aggregate_by_hour_of_day(read_rides(spark, odd_tables)))
    assert "IsNotNull(ride_id)" in plan and "GreaterThanOrEqual(start_lat,40.4)" in plan
    assert "station_name" not in plan and "end_lat" not in plan


def test_weather_report_pushes_down_month_filter_and_broadcasts_weather(
    spark, odd_tables, plan_of
):
    rides = read_rides(spark, odd_tables)
    weather = read_weather(spark, odd_tables)
    plan = plan_of(weather_impact.compute_rain_impact(rides, weather))
    assert (
        "GreaterThanOrEqual(started_at,2024-09-30T00:00)" in plan
        and "EqualTo(month,10)" in plan
    )
    assert get_operator_names(plan).count("BroadcastHashJoin") == 1


def test_durations_are_ranked_only_for_top_routes(spark, odd_tables, plan_of):
    operators = get_operator_names(
        plan_of(routes.get_top_routes(read_rides(spark, odd_tables)))
    )
    top_n_index = operators.index("TakeOrderedAndProject")
    join_index = operators.index("BroadcastHashJoin")
    assert top_n_index < join_index < operators.index("Window")

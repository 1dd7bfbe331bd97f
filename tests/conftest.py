"""Shared fixtures for local Spark sessions and input table directories."""

import os
from pathlib import Path

import pytest

from spokewise.primitives.joins import BROADCAST_LIMIT_SETTING
from spokewise.session import build_session
from tests.made_up import (
    format_csv_line,
    time_after_start,
    reading,
    make_trip,
    write_lines,
    write_trip_file,
)
from tests.odd_tables import write_invalid_tables, write_edge_case_tables

pytest.register_assert_rewrite("tests.sql_comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # As on a cluster, executors must not import this package from their working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session that mimics large-data plans: no broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def barren_tables(tmp_path_factory) -> str:
    return write_invalid_tables(tmp_path_factory.mktemp("barren"))


@pytest.fixture(scope="session")
def delivered_files(tmp_path_factory) -> tuple[str, str]:
    """Write a trip directory and weather file for five hours of commutes plus Saturday rides."""
    input_dir = tmp_path_factory.mktemp("delivered")
    commutes = [
        make_trip("B", "A", at=time_after_start(hours=hour)) for hour in range(5)
    ] * 120
    weekend_trips = [
        make_trip("A", "A", at=time_after_start(days=3), member_casual="casual")
    ] * 500
    write_trip_file(
        input_dir / "trips" / "weekdays.csv", commutes + [make_trip(seconds=5)] * 100
    )
    write_trip_file(input_dir / "trips" / "weekend.csv", weekend_trips)

    records = [
        reading(time_after_start(hours=4 + hour), temp=5.0 * (hour % 5), prcp=hour % 2)
        for hour in (0, 1, 2, 3, 4, 72)
    ]
    lines = [
        format_csv_line(records[0]),
        *(format_csv_line(record.values()) for record in records),
    ]
    return str(input_dir / "trips"), write_lines(input_dir / "weather.csv", lines)

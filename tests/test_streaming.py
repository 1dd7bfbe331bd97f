"""Streaming jobs handle late data and recover from restarts without losing or duplicating rows."""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise.errors import InputError
from spokewise.operators.features import to_rides
from spokewise.plans.streams import (
    stream_trip_features,
    stream_trip_upsert,
    stream_weather_join,
)
from spokewise.sources import schemas
from spokewise.streaming import ingest, reports, update_feed
from spokewise.streaming.job import StreamJob
from spokewise.streaming.replay import replay
from tests.made_up import (
    collect_row_counts,
    make_df,
    time_after_start,
    collect_sorted,
    reading,
    make_trip,
    update,
    write_parquet,
)


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    spark: SparkSession
    folder: Path
    schema: StructType

    def deliver(self, *rows: dict) -> None:
        file_index = len(list(self.folder.glob("*.parquet")))
        write_parquet(self.folder / f"{file_index}.parquet", rows, self.schema)

    def stream(self) -> DataFrame:
        self.folder.mkdir(exist_ok=True)
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


@pytest.fixture
def trips(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "trips.parquet", schemas.TRIPS)


@pytest.fixture
def updates(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "updates", schemas.TRIP_UPDATES)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def restart_after_uncommitted_batch(build_job: Callable[[], StreamJob]) -> DataFrame:
    """Fail the job after a batch is written but before it is committed, then restart it."""
    job = build_job()

    def handle_batch_then_fail(batch: DataFrame, batch_id: int) -> None:
        job.handle_batch(batch, batch_id)
        raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, handle_batch=handle_batch_then_fail).catch_up()
    return build_job().catch_up()


def test_enriched_trips_and_quality_metrics_are_written_exactly_once(trips, output):
    def build_job() -> StreamJob:
        return ingest.enrich_trips(trips.stream(), output)

    trips.deliver(make_trip(), make_trip(seconds=5))
    assert collect_sorted(build_job().catch_up(), "duration_minutes") == [10.0]
    trips.deliver(make_trip(), make_trip(at=time_after_start(days=-400), seconds=90))
    assert collect_sorted(
        restart_after_uncommitted_batch(build_job), "duration_minutes"
    ) == [1.5, 10.0, 10.0]
    batch_metrics = [
        json.loads(path.read_text())
        for path in sorted(Path(output).glob("quality/*.json"))
    ]
    assert [
        (metrics["original_count"], metrics["removed_count"])
        for metrics in batch_metrics
    ] == [(2, 1), (2, 0)]


def test_deduplication_state_persists_across_restarts(spark, trips, output):
    def build_job() -> StreamJob:
        return ingest.deduplicate_trips(trips.stream(), output)

    first = make_trip(end_lat=None, end_lng=1.0)
    second = make_trip(end_lat=1.0, end_lng=None)
    trips.deliver(first, first, make_trip(ride_id=None))
    assert collect_row_counts(build_job().catch_up()) == collect_row_counts(
        make_df(spark, [first])
    )
    trips.deliver(first, second, second)
    assert collect_row_counts(
        restart_after_uncommitted_batch(build_job)
    ) == collect_row_counts(make_df(spark, [first, second]))


def test_duplicates_are_partially_aggregated_before_state_store(trips, output, capsys):
    trips.deliver(*[make_trip()] * 50_000)
    job = ingest.deduplicate_trips(trips.stream(), output)
    query = job.start()
    query.awaitTermination()
    query.explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "partial_min" in pre_shuffle_plan and "Arrow" not in pre_shuffle_plan
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 1
    assert job.result().count() == 1


def test_weather_join_matches_regardless_of_arrival_order(
    spark, trips, tmp_path, output
):
    weather = FileStreamSource(spark, tmp_path / "weather", schemas.WEATHER)

    def build_job() -> StreamJob:
        return ingest.join_weather(trips.stream(), weather.stream(), output)

    trips.deliver(make_trip(ride_id="early", at=time_after_start(minutes=59)))
    assert build_job().catch_up().isEmpty()
    weather.deliver(reading(time_after_start(hours=4), temp=1.0))
    assert collect_sorted(build_job().catch_up(), "ride_id", "temp") == [("early", 1.0)]
    trips.deliver(
        make_trip(ride_id="late"),
        make_trip(ride_id="unmatched", at=time_after_start(hours=1)),
    )
    weather.deliver(reading(time_after_start(hours=4), temp=2.0))
    assert collect_sorted(
        restart_after_uncommitted_batch(build_job), "ride_id", "temp"
    ) == [(ride_id, temp) for ride_id in ("early", "late") for temp in (1.0, 2.0)]


def test_late_rides_update_months_old_hourly_aggregates(trips, output):
    def build_job() -> StreamJob:
        return reports.hourly_usage(to_rides(trips.stream()), output)

    trips.deliver(
        make_trip(member_casual=None),
        make_trip(),
        make_trip(at=time_after_start(days=90)),
    )
    assert collect_sorted(build_job().catch_up(), "total_rides") == [1, 1, 1]
    trips.deliver(make_trip("A", "A", seconds=300, member_casual=None))
    assert collect_sorted(restart_after_uncommitted_batch(build_job)) == [
        (time_after_start(), None, 2, 1, 450.0),
        (time_after_start(), "member", 1, 0, 600.0),
        (time_after_start(days=90), "member", 1, 0, 600.0),
    ]


def test_drain_alert_is_retracted_when_late_rides_reduce_net_flow(trips, output):
    def build_job() -> StreamJob:
        return reports.monitor_station_drain(to_rides(trips.stream()), output)

    trips.deliver(*[make_trip("A", "B")] * 3)
    assert collect_row_counts(build_job().catch_up(), "station_id", "net_flow") == {
        ("A", -3): 4,
        ("B", 3): 4,
    }
    trips.deliver(make_trip("B", "A"))
    assert restart_after_uncommitted_batch(build_job).isEmpty()


def test_rain_report_is_updated_after_each_batch(spark, trips, output):
    weather = make_df(
        spark, [reading(time_after_start(hours=4), prcp=0.3)], schemas.WEATHER
    )

    def build_job() -> StreamJob:
        return reports.track_rain_impact(to_rides(trips.stream()), weather, output)

    assert build_job().result().isEmpty()
    trips.deliver(make_trip())
    assert collect_sorted(build_job().catch_up()) == [
        ("Radni dan", "member", "Rainy", 1, 10.0)
    ]
    trips.deliver(make_trip(seconds=300))
    assert collect_sorted(restart_after_uncommitted_batch(build_job)) == [
        ("Radni dan", "member", "Rainy", 2, 7.5)
    ]


def test_late_ride_merges_bursts_across_month_boundary(trips, output):
    def build_job() -> StreamJob:
        return reports.station_bursts(to_rides(trips.stream()), output)

    def time_from_midnight(minutes: int):
        return time_after_start(days=29, hours=16, minutes=minutes)

    trips.deliver(
        *(make_trip(at=time_from_midnight(minutes)) for minutes in (-9, -8, -4, 6))
    )
    assert collect_sorted(build_job().catch_up()) == [
        ("A", time_from_midnight(-9), time_from_midnight(-4), 3)
    ]
    trips.deliver(make_trip(at=time_from_midnight(1)))
    assert collect_sorted(restart_after_uncommitted_batch(build_job)) == [
        ("A", time_from_midnight(-9), time_from_midnight(6), 5)
    ]


def test_upsert_keeps_latest_update_when_messages_arrive_out_of_order(
    spark, updates, output
):
    def build_job() -> StreamJob:
        return update_feed.upsert_rides(updates.stream(), output)

    latest_update = update(1, time_after_start(days=2), ride_id="a")
    null_id_update = update(2, time_after_start(), ride_id=None)
    updates.deliver(
        latest_update, null_id_update, update(3, time_after_start(), ride_id="b")
    )
    build_job().catch_up()
    stale_update = update(4, time_after_start(), ride_id="a")
    null_start_update = update(5, time_after_start(), ride_id="b", started_at=None)
    updates.deliver(latest_update, null_id_update, stale_update, null_start_update)
    rides = restart_after_uncommitted_batch(build_job)
    assert collect_sorted(rides, "ride_id", "update_id", "messages") == [
        ("a", 1, 2),
        ("b", 5, 2),
    ]
    assert collect_sorted(spark.read.parquet(f"{output}/quarantine"), "update_id") == [
        2
    ]


def test_redeliveries_count_as_deliveries_but_not_as_messages(updates, output):
    def build_job() -> StreamJob:
        return update_feed.monitor_delivery_lag(updates.stream(), output)

    late_update = update(1, time_after_start(seconds=4201))
    on_time_update = update(2, time_after_start(seconds=4200))
    updates.deliver(late_update, on_time_update)
    build_job().catch_up()
    updates.deliver(
        late_update, late_update, update(3, time_after_start(), ended_at=None)
    )
    assert collect_sorted(restart_after_uncommitted_batch(build_job)) == [
        (time_after_start().date(), 5, 3, 1, 1, 3601)
    ]


def test_local_stream_defaults_to_one_state_store_per_core(spark, trips, output):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    session.conf.unset(config_key)
    trips.deliver(make_trip())
    reports.hourly_usage(
        to_rides(replace(trips, spark=session).stream()), output
    ).catch_up()
    state_stores = list(Path(output).glob("progress/state/0/[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism
    assert session.conf.get(config_key, None) is None


@pytest.mark.parametrize(("files", "is_copied"), [(1, True), (6, False)])
def test_table_is_replayed_in_batches_exactly_once(
    spark, trips, tmp_path, output, files, is_copied
):
    for _ in range(files):
        trips.deliver(*[make_trip()] * (6 // files))
    for _ in range(2):
        assert stream_trip_features(spark, str(tmp_path), output).count() == 6
    assert len(list(Path(output).glob("rides/batch=*"))) == 3
    assert Path(output, "replay", "trips", "pieces").exists() == is_copied


def test_replay_picks_up_files_added_between_runs(spark, trips, tmp_path):
    updates = FileStreamSource(
        spark, tmp_path / "trip_updates.parquet", schemas.TRIP_UPDATES
    )
    weather = FileStreamSource(spark, tmp_path / "weather.parquet", schemas.WEATHER)
    for file_count in range(1, 5):
        trips.deliver(make_trip())
        weather.deliver(reading(time_after_start(hours=4)))
        updates.deliver(update(file_count, time_after_start(), ride_id=str(file_count)))
        assert (
            stream_weather_join(spark, str(tmp_path), str(tmp_path / "a")).count()
            == file_count**2
        )
        assert (
            stream_trip_upsert(spark, str(tmp_path), str(tmp_path / "b")).count()
            == file_count
        )


def test_replay_retries_interrupted_file_split(spark, trips, tmp_path, output):
    trips.deliver(make_trip(), make_trip())
    replay(spark, str(tmp_path), "trips", output)
    replay_dir = Path(output, "replay", "trips")
    for path in (
        replay_dir / "0-done.json",
        next(replay_dir.glob("pieces/0/*.parquet")),
    ):
        path.unlink()
    trips.deliver(make_trip())
    assert stream_trip_features(spark, str(tmp_path), output).count() == 3


def test_replay_rejects_file_modified_after_split(spark, tmp_path, output):
    write_parquet(tmp_path / "trips.parquet", [make_trip()], schemas.TRIPS)
    replay(spark, str(tmp_path), "trips", output)
    write_parquet(tmp_path / "trips.parquet", [make_trip(), make_trip()], schemas.TRIPS)
    with pytest.raises(InputError, match="has changed"):
        replay(spark, str(tmp_path), "trips", output)


@pytest.mark.parametrize("report", [reports.hourly_usage, reports.station_bursts])
def test_late_ride_appends_one_row_without_rewriting_files(
    spark, trips, output, report
):
    trips.deliver(*(make_trip(at=time_after_start(hours=hour)) for hour in range(100)))
    report(to_rides(trips.stream()), output).catch_up()
    files_before = set(Path(output).rglob("*.parquet"))
    trips.deliver(make_trip())
    report(to_rides(trips.stream()), output).catch_up()
    files_after = set(Path(output).rglob("*.parquet"))
    assert (
        files_before < files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 1
    )

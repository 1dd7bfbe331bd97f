"""Late and corrected rides are applied to the stored tables exactly once, even after failures."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import date

import pytest
from spokewise.jobs.corrections import TripStore
from spokewise.jobs.station_summary import StationSummary
from spokewise.sources import filesystem
from spokewise.sources.change_log import ChangeLog
from spokewise.sources.schemas import TRIP_UPDATES, WEATHER
from tests.made_up import (
    make_df,
    time_after_start,
    collect_sorted,
    reading,
    make_trip,
    update,
)

EXPORTED_TRIPS = [
    make_trip(ride_id="moved"),
    make_trip(ride_id="moved", seconds=700),
    make_trip(ride_id="spoiled", at=time_after_start(days=1)),
    make_trip(ride_id="undated", started_at=None),
    *[make_trip(ride_id="untouched", at=time_after_start(days=5))] * 2,
    make_trip(ride_id=None, at=time_after_start(days=1)),
]
UPDATES = [
    update(9, time_after_start(days=6), ride_id="moved", at=time_after_start(days=3)),
    update(1, time_after_start(days=7), ride_id="moved", at=time_after_start(days=4)),
    update(2, time_after_start(days=7), ride_id="moved", at=time_after_start(days=2)),
    update(3, time_after_start(days=7), ride_id="spoiled", started_at=None),
    update(
        4,
        time_after_start(days=7),
        ride_id="undated",
        at=time_after_start(days=2),
        seconds=100,
    ),
    *[update(5, time_after_start(days=7), ride_id=None)] * 2,
    *[
        update(
            6,
            time_after_start(days=7),
            ride_id="new",
            start="C",
            at=time_after_start(days=2),
        )
    ]
    * 2,
]
CORRECTED_SUMMARY = [
    (date(2024, 10, 4), "A", 2, 700),
    (date(2024, 10, 4), "C", 1, 600),
    (date(2024, 10, 7), "A", 2, 1200),
]


@pytest.fixture
def store(spark, tmp_path) -> TripStore:
    store = TripStore(spark, str(tmp_path))
    store.create(make_df(spark, EXPORTED_TRIPS))
    return store


def apply(store: TripStore, updates: list[dict]) -> None:
    store.apply(make_df(store.spark, updates, TRIP_UPDATES))


def assert_fully_corrected(store: TripStore) -> None:
    assert collect_sorted(store.current(), "ride_id", "update_id") == [
        (None, None),
        ("moved", 2),
        ("new", 6),
        ("spoiled", 3),
        ("undated", 4),
        *[("untouched", None)] * 2,
    ]
    assert collect_sorted(store.quarantine.read(), "update_id") == [5]


@contextmanager
def stopped_before_completing(table: str):
    """Simulate a failure after a change to the table is written but before it is committed."""
    original_write_note = filesystem.write_note

    def write_or_fail(spark, path: str, content: dict) -> None:
        if f"/{table}/" in path:
            raise InterruptedError
        original_write_note(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_note", write_or_fail)
        yield


def test_updates_are_append_only_and_idempotent(store, tmp_path):
    for _ in range(2):
        files_before = set(tmp_path.rglob("*.parquet"))
        apply(store, UPDATES)
        assert_fully_corrected(store)
        assert files_before < set(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize(
    "batches", [(UPDATES[:2], UPDATES[2:]), (UPDATES[2:], UPDATES[:2])]
)
def test_merge_is_independent_of_batch_order(store, batches):
    for batch in batches:
        apply(store, batch)
    assert_fully_corrected(store)


def test_interrupted_merge_is_not_visible_until_retried(store):
    with stopped_before_completing("corrections"):
        apply(store, UPDATES)
    assert collect_sorted(store.current(), "update_id") == [None] * len(EXPORTED_TRIPS)
    apply(store, UPDATES)
    assert_fully_corrected(store)


def test_merge_without_broadcast_gives_same_result(shuffling_spark, store):
    apply(TripStore(shuffling_spark, store.folder), UPDATES)
    assert_fully_corrected(store)


def test_new_export_preserves_corrections(spark, store):
    apply(store, UPDATES)
    store.create(make_df(spark, EXPORTED_TRIPS))
    assert_fully_corrected(store)


def test_snapshots_limit_change_log_replay(spark, tmp_path):
    change_df = spark.range(1, 2)
    log = ChangeLog(
        spark,
        str(tmp_path),
        change_df.schema,
        lambda df: df.selectExpr("sum(id) id"),
        2,
    )
    for version in (0, 1, 2, 2, 3, 4):
        log.append(change_df, version)
        assert collect_sorted(log.read(), "id") == [version + 1]
    assert collect_sorted(log.unresolved(), "id") == [1, 4]
    assert collect_sorted(log.read(before=3), "id") == [3]


def test_noop_update_creates_version_when_older_update_arrives_late(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    store.create(
        make_df(spark, [make_trip(end_lat=0.0), make_trip(ride_id="untouched")])
    )

    def collect_versions() -> list[tuple]:
        validity_cols = "valid_from", "valid_to"
        return collect_sorted(
            store.history(), "ride_id", "version_no", "update_id", *validity_cols
        )

    apply(
        store,
        [
            update(5, time_after_start(days=2), end_lat=-0.0),
            update(4, time_after_start(days=2), seconds=70),
        ],
    )
    assert collect_versions() == [
        ("R1", 1, None, None, None),
        ("untouched", 1, None, None, None),
    ]
    apply(
        store,
        [update(9, time_after_start(days=1), end_lat=None)] * 2
        + [update(1, time_after_start(), ride_id="new")],
    )
    assert collect_versions() == [
        ("R1", 1, None, None, time_after_start(days=1)),
        ("R1", 2, 9, time_after_start(days=1), time_after_start(days=2)),
        ("R1", 3, 5, time_after_start(days=2), None),
        ("new", 1, 1, time_after_start(), None),
        ("untouched", 1, None, None, None),
    ]


@pytest.fixture
def summary(spark, tmp_path) -> StationSummary:
    summary = StationSummary(make_df(spark, EXPORTED_TRIPS), str(tmp_path))
    summary.create()
    return summary


@pytest.mark.parametrize(
    "batches", [(UPDATES[:2], UPDATES[2:]), (UPDATES[2:], UPDATES[:2])]
)
def test_disjoint_batches_refresh_only_affected_summary_dates(
    spark, summary, tmp_path, batches
):
    initial_files = set(tmp_path.glob("station_days/*/*.parquet"))
    for batch in batches:
        summary.refresh(make_df(spark, batch, TRIP_UPDATES))
    files = set(tmp_path.glob("station_days/*/*.parquet"))
    changes = spark.read.parquet(*map(str, files - initial_files))
    assert initial_files < files and date(2024, 10, 7) not in collect_sorted(
        changes, "start_date"
    )

    assert summary.refresh(make_df(spark, UPDATES, TRIP_UPDATES)) == 0
    assert set(tmp_path.glob("station_days/*/*.parquet")) == files
    assert collect_sorted(summary.read()) == CORRECTED_SUMMARY


def test_summary_reflects_new_export_and_preserves_corrections(spark, summary):
    summary.refresh(make_df(spark, UPDATES, TRIP_UPDATES))
    replace(
        summary,
        trips=make_df(spark, [*EXPORTED_TRIPS, make_trip(at=time_after_start(days=9))]),
    ).create()
    assert collect_sorted(summary.read()) == [
        *CORRECTED_SUMMARY,
        (date(2024, 10, 11), "A", 1, 600),
    ]


def test_interrupted_refresh_recovers_on_retry(spark, summary):
    updates = make_df(spark, UPDATES, TRIP_UPDATES)
    rows_before = collect_sorted(summary.read())
    with stopped_before_completing("winning_updates"):
        summary.refresh(updates)
    assert collect_sorted(summary.read()) == rows_before
    summary.refresh(updates)
    assert collect_sorted(summary.read()) == CORRECTED_SUMMARY

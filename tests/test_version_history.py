"""Version history resolves stored corrections once and compares versions column by column."""

import re

from spokewise.jobs.corrections import TripStore
from spokewise.sources.schemas import TRIP_COLUMNS, TRIP_UPDATES
from tests.made_up import make_df, time_after_start, collect_sorted, make_trip, update
from tests.work_done import work_done


def create_trip_store(
    spark, store_dir, trips: list[dict], *batches: list[dict]
) -> TripStore:
    store = TripStore(spark, str(store_dir))
    store.create(make_df(spark, trips))
    for batch in batches:
        store.apply(make_df(spark, batch, TRIP_UPDATES))
    return store


def test_corrected_ride_lookup_does_not_resolve_corrections(spark, tmp_path):
    updates = [
        update(update_id, time_after_start(), ride_id=f"R{update_id}")
        for update_id in range(500)
    ]
    store = create_trip_store(spark, tmp_path, [make_trip()], updates)
    with work_done() as metrics:
        store.history()
    assert 0 < metrics.rows_shuffled <= len(updates)


def test_version_comparison_does_not_shuffle_duplicate_columns(spark, tmp_path, capsys):
    create_trip_store(
        spark, tmp_path, [make_trip()], [update(1, time_after_start())]
    ).history().explain()
    plan = capsys.readouterr().out
    assert "lag(started_at" in plan and not re.search(r"AS _w\d", plan)


def test_edge_case_values_and_duplicate_batches_create_no_spurious_versions(
    spark, tmp_path
):
    null_trip = dict.fromkeys(TRIP_COLUMNS)
    nan = float("nan")
    trips = [
        make_trip(end_lat=nan, end_lng=0.0),
        null_trip | {"ride_id": ""},
        null_trip,
    ]
    updates = [
        update(2, time_after_start(days=1), end_lat=nan, end_lng=-0.0),
        update(3, time_after_start(days=2), end_lat=None, end_lng=0.0),
        update(4, time_after_start(days=1), **null_trip | {"ride_id": ""}),
        update(5, time_after_start(days=1), **null_trip | {"ride_id": "new"}),
        update(6, time_after_start(days=1), **null_trip),
    ]
    superseded_updates = [update(1, time_after_start(days=1), seconds=70)]
    history = create_trip_store(
        spark, tmp_path, trips, updates, superseded_updates, updates * 2
    ).history()
    assert collect_sorted(
        history, "ride_id", "version_no", "update_id", "valid_to"
    ) == [
        (None, 1, None, None),
        ("", 1, None, None),
        ("R1", 1, None, time_after_start(days=2)),
        ("R1", 2, 3, None),
        ("new", 1, 5, None),
    ]


def test_store_without_corrections_has_only_initial_versions(spark, tmp_path):
    history = create_trip_store(spark, tmp_path, [make_trip()]).history()
    assert collect_sorted(history, "ride_id", "version_no", "valid_to") == [
        ("R1", 1, None)
    ]

"""Clean trips are exported as standard gzip-compressed JSON Lines."""

import gzip
import json

from spokewise.plans.trips import trip_json_export
from spokewise.sources.schemas import TRIP_COLUMNS
from tests.made_up import make_df, collect_sorted, make_trip


def test_export_writes_gzip_compressed_json_lines(spark, tmp_path):
    ids = [f"R{i:04}" for i in range(1000)]
    trips = make_df(spark, [make_trip(ride_id=ride_id) for ride_id in ids])
    trips.write.parquet(str(tmp_path / "trips.parquet"))
    assert (
        collect_sorted(trip_json_export(spark, str(tmp_path), str(tmp_path)), "ride_id")
        == ids
    )

    gzip_parts = [
        path.read_bytes() for path in (tmp_path / "clean_trips_json").glob("part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, gzip_parts))
    records = [json.loads(line) for line in decompressed.splitlines()]
    assert sorted(record["ride_id"] for record in records) == ids
    assert {tuple(record) for record in records} == {
        (*TRIP_COLUMNS, "trip_duration_seconds")
    }
    assert 4 * sum(map(len, gzip_parts)) < len(decompressed)

"""Tests for CSV ingestion, auditing, archive restoration and export round trips."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokewise.errors import EmptyInputError, InputError, MissingColumnError
from spokewise.jobs import loading
from spokewise.operators.inspection import audit_trip_lines
from spokewise.sources import csv_files, line_archive, schemas
from spokewise.sources.exports import FORMATS, write_export
from spokewise.sources.tables import write_partitions
from spokewise.streaming import ingest
from tests.made_up import (
    TRIP_HEADER,
    collect_row_counts,
    format_csv_line,
    make_df,
    collect_sorted,
    make_rides_df,
    make_trip,
    write_lines,
    write_trip_file,
)

EDGE_CASE_NAMES = [
    *[
        "",
        " ",
        " padded\t",
        "#1",
        "null",
        "東駅 🚲",
        "\ufeff",
        "\uffff",
        "zero\x00byte",
    ],
    *['a "b", c', '"', '""', "back\\slash\\", "two\nlines", "two\r\nlines", "return\r"],
]


def test_reads_only_top_level_csv_files(spark, tmp_path):
    input_dir = tmp_path / "drop [2024] 100%"
    for name in [
        "a.csv",
        "b.CSV",
        "c.csv.tmp",
        "old/d.csv",
        "year=2023/e.csv",
        "f.csv/g.csv",
    ]:
        write_trip_file(input_dir / name, [make_trip(ride_id=name)])
    trips = csv_files.load_trip_csv(spark, str(input_dir))
    assert trips.schema == schemas.TRIPS
    assert collect_sorted(trips, "ride_id") == ["a.csv"]


def test_malformed_field_becomes_null_and_other_fields_are_preserved(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    lines = [
        TRIP_HEADER,
        '1,,soon,2024-03-10T02:30:00.25," Pier, ""A"" ",4155.10,,,north,-74',
        "",
        "2" + "," * 30_000,
    ]
    write_lines(tmp_path / "rides.csv", lines)
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    assert collect_sorted(csv_files.load_trip_csv(spark, str(tmp_path))) == [
        (
            "1",
            None,
            None,
            dst_gap_time,
            ' Pier, "A" ',
            "4155.10",
            *[None] * 3,
            -74,
            *[None] * 3,
        ),
        ("2", *[None] * 12),
    ]


def test_loader_nulls_values_flagged_by_audit(spark, tmp_path):
    # Synthetic values, deliberately malformed.
    bad_values = {
        "start_lat": "40.7d",
        "end_lng": "-74f",
        "end_lat": "NaN",
        "ended_at": "2024-10-02",
    }
    lines = [
        TRIP_HEADER,
        *(
            format_csv_line(make_trip(**{name: bad_values[name]}).values())
            for name in bad_values
        ),
    ]
    write_lines(tmp_path / "rides.csv", lines)
    expected = make_df(spark, [make_trip(**{name: None}) for name in bad_values])
    assert collect_row_counts(
        csv_files.read_trip_csv(spark, str(tmp_path))
    ) == collect_row_counts(expected)
    archive = [("rides.csv", *line) for line in enumerate(lines, start=1)]
    file_stats, _ = audit_trip_lines(make_df(spark, archive, schemas.TRIP_LINES))
    assert collect_sorted(file_stats, "bad_value_lines") == [len(bad_values)]


def test_blank_first_line_does_not_drop_rides(spark, tmp_path):
    input_dir = tmp_path / "drop"
    for name, first_line in {"a": TRIP_HEADER, "b c": "", "d": " \t"}.items():
        write_lines(
            input_dir / f"{name}.csv",
            [first_line, format_csv_line(make_trip(ride_id=name).values()), ""],
        )
    trip_stream = csv_files.stream_trip_csv(spark, str(input_dir), files_per_batch=10)
    for trips in (
        csv_files.read_trip_csv(spark, str(input_dir)),
        loading.load_new_files(spark, str(input_dir), str(tmp_path / "loaded")),
        ingest.deduplicate_trips(trip_stream, str(tmp_path / "streamed")).catch_up(),
    ):
        assert collect_sorted(trips, "ride_id") == ["a", "b c", "d"]


@pytest.mark.parametrize("name", ["_x.csv", ".x.csv"])
def test_rejects_file_names_ignored_by_spark(spark, tmp_path, name):
    write_trip_file(tmp_path / name, [make_trip()])
    with pytest.raises(InputError, match=f"Rename {name}"):
        csv_files.read_trip_csv(spark, str(tmp_path))


def test_malformed_weather_fields_and_whitespace_lines_become_null(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    lines = [
        "year,month,day,hour,temp,prcp,wspd",
        "2024,10,1.5,3,12f,1d,-.5e1",
        "",
        " \t",
        " ",
    ]
    records = csv_files.read_weather_csv(
        spark, write_lines(tmp_path / "site.csv", lines)
    )
    assert collect_sorted(records) == [
        (None,) * 7,
        (None,) * 7,
        (2024, 10, None, 3, None, None, -5.0),
    ]


def test_volumes_are_stored_under_original_file_name(spark, tmp_path):
    lines = [("_a b.csv", line_no, "R1") for line_no in range(1, 8)]
    folder = line_archive.restore_files(
        make_df(spark, lines, schemas.TRIP_LINES), lines_per_volume=3
    )
    loading.load_new_files(
        spark, folder, str(tmp_path), stored_name=line_archive.archived_name
    )
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "trips")), "file_path")
        == ["_a b.csv"] * 6
    )


def test_trip_columns_are_read_by_position_regardless_of_header(spark, tmp_path):
    header = format_csv_line(reversed(schemas.TRIP_COLUMNS))
    write_lines(tmp_path / "rides.csv", [header, format_csv_line(make_trip().values())])
    assert csv_files.load_trip_csv(spark, str(tmp_path)).first().asDict() == make_trip()


def test_rejects_missing_or_empty_trip_input(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        csv_files.load_trip_csv(spark, str(tmp_path / "absent"))
    with pytest.raises(EmptyInputError):
        csv_files.load_trip_csv(spark, str(tmp_path))
    write_trip_file(tmp_path / "header only.csv", [])
    with pytest.raises(EmptyInputError):
        csv_files.load_trip_csv(spark, str(tmp_path))


def test_weather_columns_are_matched_by_exact_name(spark, tmp_path):
    lines = [
        '\ufeffwspd,Temp,hour,day,month,year,"prcp",temp',
        "7.5,99,24,1,10,2024,,warm",
    ]
    records = csv_files.read_weather_csv(
        spark, write_lines(tmp_path / "site.csv", lines)
    )
    assert collect_sorted(records) == [(2024, 10, 1, 24, None, None, 7.5)]


def test_rejects_weather_file_missing_required_columns(spark, tmp_path):
    path = write_lines(tmp_path / "site.csv", ["year,month,day,hour,temp,PRCP"])
    with pytest.raises(MissingColumnError, match="prcp, wspd"):
        csv_files.read_weather_csv(spark, path)


def test_audit_quarantines_malformed_lines_with_reason(spark):
    # Synthetic lines, deliberately malformed wherever a reason is given.
    reasons = {
        format_csv_line(
            make_trip(start_station_name='Pier, "A"', ended_at=None).values()
        ): None,
        format_csv_line(make_trip(start_lat="-.5e1", end_lat="").values()): None,
        format_csv_line(
            make_trip(ended_at="2023-02-29 10:00:00").values()
        ): "bad_value",
        format_csv_line(make_trip(started_at="2024-10-02").values()): "bad_value",
        format_csv_line(make_trip(end_lng="NaN").values()): "bad_value",
        format_csv_line(make_trip(end_lng="1,5").values()): "bad_value",
        format_csv_line(
            list(make_trip(rideable_type="a,b").values())[1:]
        ): "wrong_width",
        "," * 13: "wrong_width",
        '"",' * 200_000: "wrong_width",
    }
    lines = [
        ("a.csv", *line) for line in enumerate([TRIP_HEADER, "", *reasons], start=1)
    ]
    file_stats, malformed = audit_trip_lines(make_df(spark, lines, schemas.TRIP_LINES))
    assert collect_sorted(file_stats) == [("a.csv", True, True, 9, 3, 4)]
    assert collect_sorted(malformed) == [
        (path, line_no, reasons[text], text)
        for path, line_no, text in lines
        if reasons.get(text)
    ]


def test_restore_splits_long_file_into_volumes_with_headers(spark):
    lines = [("a.csv", line_no, f"line {line_no}") for line_no in range(7, 0, -1)]
    folder = line_archive.restore_files(
        make_df(spark, lines, schemas.TRIP_LINES), lines_per_volume=3
    )
    assert sorted(
        path.read_text().splitlines() for path in Path(folder).glob("*.csv")
    ) == [
        ["line 1", "line 2", "line 3"],
        ["line 1", "line 4", "line 5", "line 6"],
        ["line 1", "line 7"],
    ]


def test_archives_are_restored_to_separate_folders_even_if_empty(spark):
    contents = [[("a.csv", 1, "first")], [], [("a.csv", 1, "third")]]
    archives = [make_df(spark, lines, schemas.TRIP_LINES) for lines in contents]
    folders = map(Path, line_archive.restore_archives(*archives))
    restored = [
        [path.read_text() for path in folder.iterdir() if path.suffix == ".csv"]
        for folder in folders
    ]
    assert restored == [["first\n"], [], ["third\n"]]


def test_restore_prevents_path_traversal(spark):
    lines = [
        (path, 1, "header")
        for path in ["../up.csv", "/top.csv", "a/../../b.csv", "c:d.csv"]
    ]
    folder = line_archive.restore_files(make_df(spark, lines, schemas.TRIP_LINES))
    assert len(list(Path(folder).rglob("*.csv"))) == len(lines)


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_overwrites_existing_output_and_is_lossless(
    spark, tmp_path, file_format
):
    write_export(
        make_df(spark, [make_trip(ride_id="earlier")]),
        str(tmp_path / "out"),
        file_format,
    )
    start = datetime(2024, 3, 10, 2, 30, 1, 123_456)
    rows = [
        make_trip(at=start, start_station_name=name, end_lat=0.1 + 0.2)
        for name in EDGE_CASE_NAMES
    ]
    trips = make_df(
        spark, [*rows, make_trip(ride_id="#007"), dict.fromkeys(make_trip())]
    )
    assert collect_row_counts(
        write_export(trips, str(tmp_path / "out"), file_format)
    ) == collect_row_counts(trips)


def test_rejects_unknown_export_format(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown export format"):
        write_export(make_df(spark, []), str(tmp_path), "xlsx")


def test_files_are_loaded_exactly_once_after_interruption(spark, tmp_path):
    input_dir = tmp_path / "drop"
    output_dir = tmp_path / "output"

    def load() -> list[str]:
        return collect_sorted(
            loading.load_new_files(spark, str(input_dir), str(output_dir)), "file_path"
        )

    write_trip_file(input_dir / "a b+c.csv", [make_trip()])
    assert load() == load() == ["a b+c.csv"]

    os.utime(write_trip_file(input_dir / "old.csv", [make_trip(), make_trip()]), (0, 0))
    assert load() == ["a b+c.csv", "old.csv", "old.csv"]

    # Simulate a failure after the batch is written but before it is committed to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "progress" / "commits" / commit_file).unlink(missing_ok=True)
    assert load() == ["a b+c.csv", "old.csv", "old.csv"]


def test_reload_month_leaves_other_partitions_untouched(spark, tmp_path):
    def make_rides(ride_id: str):
        starts = [
            datetime(2024, 11, 30, 23, 59),
            datetime(2024, 12, 31),
            datetime(2025, 1, 1),
        ]
        return make_rides_df(
            spark, [make_trip(at=start, ride_id=ride_id) for start in starts]
        )

    table_path = tmp_path / "rides"
    loading.store_by_date(make_rides("old"), str(table_path))
    files_before = set(table_path.glob("start_date=2024-11-30/*"))
    stored = loading.reload_month(make_rides("new"), str(table_path), 2024, 12)
    assert [row.ride_id for row in stored.orderBy("start_date").collect()] == [
        "old",
        "new",
        "old",
    ]
    assert set(table_path.glob("start_date=2024-11-30/*")) == files_before


def test_write_partitions_limits_records_per_file_for_duplicate_rows(spark, tmp_path):
    duplicates = spark.range(4_500_000).selectExpr(
        "'R1' AS ride_id", "DATE '2024-10-02' AS start_date"
    )
    write_partitions(
        duplicates, str(tmp_path / "rides"), "start_date", keep_others=False
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 4_500_000 and max(row_counts) <= 2_000_000

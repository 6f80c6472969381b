"""Tests for CSV exports, read back with Spark and Python's csv module."""

import csv
import json
from datetime import date

import pytest
from pyspark.sql.functions import lit

from playlog.plans import exports, extract, flat_exports
from playlog.sources.quarantine import Quarantine
from tests.support.builders import (
    parse_timestamp,
    found,
    marker,
    page,
    page_body,
    track,
    unknown,
    omit_keys,
)
from tests.support.frames import table, values
from tests.support.stub_service import StubService

WHITESPACE_CASES = ("", " ", " edge ", "\t", "a\nb", "a\r\nb", "\r")
EDGE_CASE_TITLES = (
    *WHITESPACE_CASES,
    "\\",
    '\\"',
    '"',
    '""',
    '"\0"',
    '",',
    "a,b",
    "null",
    "#",
    "Я🎸",
)


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "export"


def read_csv_records(folder):
    """Read the records of all CSV files under a folder with Python's csv module."""
    records = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def export_plays(quarantine, folder, *responses):
    spark = quarantine.spark
    exports.export_plays(
        table(spark, "history_responses", responses), str(folder), quarantine, "test"
    )
    return values(exports.read_plays_export(spark, str(folder)), "song_name")


def test_special_characters_round_trip_with_spark_and_csv_module(quarantine, folder):
    assert export_plays(
        quarantine, folder, page(list(map(track, EDGE_CASE_TITLES)))
    ) == sorted(EDGE_CASE_TITLES)
    assert sorted(record["song_name"] for record in read_csv_records(folder)) == sorted(
        EDGE_CASE_TITLES
    )


def test_markers_are_skipped_and_incomplete_tracks_quarantined(quarantine, folder):
    incomplete = [track(image=[]), omit_keys(track(), "album")]
    tracks = [marker(time="31 Mar 2024, 10:00"), track("Bad time", "soon"), *incomplete]
    assert export_plays(quarantine, folder, page(tracks)) == ["Bad time"]
    assert values(quarantine.read("incomplete_tracks"), "reason") == [
        "missing_field",
        "no_image",
    ]


def test_rerun_overwrites_only_days_with_successful_responses(quarantine, folder):
    untouched, failed, replaced, emptied = (
        date(2024, 3, day) for day in (28, 29, 30, 31)
    )
    first_run = [
        page([track(f"Old {day.day}")], day=day)
        for day in (untouched, failed, replaced, emptied)
    ]
    rerun = [
        page(None, day=failed, status=None),
        page([track("New")], day=replaced),
        page([], day=emptied),
    ]
    assert export_plays(quarantine, folder, page([])) == []
    export_plays(quarantine, folder, *first_run)
    assert export_plays(quarantine, folder, *rerun) == ["New", "Old 28", "Old 29"]


def test_exports_latest_non_empty_run_per_listener_without_leading_marker(
    spark, quarantine, folder
):
    bodies = [
        page_body([track("Superseded")]),
        page_body([marker("Leading"), track("Kept"), marker("Later")]),
        page_body([marker("Alone")]),
        "<html>",
    ]
    run = {"user_name": "ann", "logical_time": parse_timestamp("2024-04-01 09:00")}
    runs = table(
        spark,
        "export_runs",
        [{**run, "run_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    exports.export_trailing_days(
        runs.withColumn("page", lit(1)), str(folder), quarantine, "test"
    )
    exported = exports.read_trailing_export(spark, str(folder))
    assert values(exported, "file_stamp", "song_name") == [
        ("20240401", "Kept"),
        ("20240401", "Later"),
    ]
    assert values(quarantine.read("export_runs"), "run_id", "raw") == [(3, "<html>")]


def test_trailing_day_is_exported_only_when_all_pages_succeed(
    spark, quarantine, folder, tmp_path
):
    def run_export(responses):
        runs = [
            {
                "run_id": n,
                "user_name": user,
                "logical_time": parse_timestamp("2024-04-01"),
            }
            for n, user in enumerate("abc")
        ]
        pages = extract.fetch_trailing_days(
            StubService(tmp_path, responses).service, table(spark, "export_runs", runs)
        )
        failed_pages = exports.export_trailing_days(
            pages, str(folder), quarantine, "test"
        ).failed_pages
        return values(failed_pages, "user_name", "page")

    assert (
        run_export(
            {(user, 1): [(200, page_body([track("Earlier")]))] for user in "abc"}
        )
        == []
    )
    songs = [f"Song {i:03}" for i in range(250)]
    page_1, page_2 = (
        [(200, page_body(list(map(track, chunk)), "2"))]
        for chunk in (songs[:200], songs[200:])
    )
    rerun = {
        ("a", 1): page_1,
        ("a", 2): page_2,
        ("b", 1): page_1,
        ("c", 1): [(200, page_body([]))],
    }
    assert (
        run_export(rerun)
        == values(quarantine.read("export_runs"), "user_name", "page")
        == [("b", 2)]
    )
    exported = values(
        exports.read_trailing_export(spark, str(folder)), "user_name", "song_name"
    )
    assert exported == [
        *(("a", song) for song in songs),
        ("b", "Earlier"),
        ("c", "Earlier"),
    ]


def export_and_read_cells(spark, folder, *responses):
    export = flat_exports.export_tracks(
        table(spark, "history_responses", responses), str(folder)
    )
    return values(
        flat_exports.read_cells(spark, export),
        "track_index",
        "column_name",
        "cell",
        "n_items",
    )


def test_array_like_strings_are_distinguished_from_arrays(spark, folder):
    assert export_and_read_cells(
        spark, folder, page([{"name": "[1] Intro"}, {"name": "[]"}, {"name": [1, 2]}])
    ) == [
        (0, "name", "[1] Intro", None),
        (1, "name", "[]", None),
        (2, "name", None, 2),
    ]


def test_wide_track_adds_columns_only_to_its_own_partition(spark, folder):
    wide_track = {f"key{i:05}": str(i) for i in range(21_000)}
    other_pages = page([{"name": "One"}], day=date(2024, 3, 30)), page(
        [{}], day=date(2024, 3, 29)
    )
    cells = export_and_read_cells(spark, folder, page([wide_track]), *other_pages)
    assert cells == [(0, *item, None) for item in {**wide_track, "name": "One"}.items()]
    (record,) = read_csv_records(folder / "origin__window_day=2024-03-30")
    assert [
        name for name in record if not name.startswith(flat_exports.SOURCE_PREFIX)
    ] == ["name"]


def test_flat_export_flattens_all_track_fields_into_dotted_columns(spark, folder):
    tracks = [
        {"name": "[]", "Name": "upper", "loved": {"by": "me"}},
        {"name": " b ", "image": [{"a": 1}]},
    ]
    export = flat_exports.export_tracks(
        table(spark, "history_responses", [page(tracks)]), str(folder)
    )
    cells = flat_exports.read_cells(spark, export)
    assert values(cells, "track_index", "column_name", "cell", "n_items") == [
        (0, "Name", "upper", None),
        (0, "loved.by", "me", None),
        (0, "name", "[]", None),
        (1, "image", None, 1),
        (1, "name", " b ", None),
    ]
    assert list(read_csv_records(folder)[0])[-4:] == [
        "Name",
        "image",
        "loved.by",
        "name",
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_read_cells_ignores_partitions_from_exports_with_other_schemas(spark, folder):
    def export_track(fields, day):
        responses = table(spark, "history_responses", [page([fields], day=day)])
        return flat_exports.export_tracks(responses, str(folder))

    first = export_track({"name": "One"}, date(2024, 3, 30))
    second = export_track({"mbid": "m1"}, date(2024, 3, 31))
    assert values(flat_exports.read_cells(spark, first), "column_name", "cell") == [
        ("name", "One")
    ]
    assert values(flat_exports.read_cells(spark, second), "column_name", "cell") == [
        ("mbid", "m1")
    ]


def test_flat_export_without_tracks_is_empty(spark, folder):
    export = flat_exports.export_tracks(
        table(spark, "history_responses", [page([])]), str(folder)
    )
    assert flat_exports.read_cells(spark, export).isEmpty()


def test_artist_export_preserves_all_leaf_fields(spark, folder):
    bio = '<a href="x">Да</a>,\r\n '
    responses = [
        found("Alpha", tags=["rock"], story=bio, label={"name": "Own"}),
        unknown("Beta"),
    ]
    export = flat_exports.export_artists(
        table(spark, "artist_responses", responses), str(folder)
    )
    profiles = flat_exports.read_artist_profiles(spark, export)
    assert values(profiles, "name", "mbid", "bio_content", "tags") == [
        ("Alpha", "", bio, ["rock"])
    ]
    (record,) = read_csv_records(folder)
    assert record["label.name"] == "Own"
    assert json.loads(record["tags.tag"]) == [{"name": "rock"}]

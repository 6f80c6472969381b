"""Test report boundary conditions, row ordering and physical plans."""

import re
from datetime import date

import pytest

from playlog import queries
from playlog.operators.plays import (
    with_key_columns,
    filter_days,
    filter_load_day,
    find_new_plays,
)
from playlog.plans.load_plays import staged_days
from playlog.reports import audience, charts, landing_audit, listeners, listening
from tests.support.builders import NOW, parse_timestamp, play
from tests.support.frames import in_order, get_physical_plan, table, values

# Fully lazy queries, whose physical plans show all the work they perform.
LAZY_QUERIES = (
    "catalog_play_totals",
    "daily_request_windows",
    "days_to_refetch",
    "landed_tracks",
    "latest_plays_per_listener",
    "listening_clock",
    "listening_streaks",
    "lookup_outcomes",
    "monthly_artist_discovery",
    "tag_cooccurrence",
    "top_artists_per_listener",
    "unsaved_plays",
    "weekday_profile_from_raw",
)


def make_plays_df(spark, *times, **columns):
    return table(spark, "plays", [play(time=time, **columns) for time in times])


@pytest.fixture
def plan(spark, sample_tables):
    return lambda name: get_physical_plan(
        queries.by_name()[name](spark, sample_tables("sf0.001"))
    )


def test_weekday_profile_filters_on_local_time_and_sorts_by_count_year_and_day(spark):
    boundary_times = [
        f"2024-03-31 {time}" for time in ("02:59", "03:00", "16:59", "17:00")
    ]
    plays_df = make_plays_df(
        spark,
        *boundary_times,
        "2024-03-25 12:00",
        "2024-03-29 12:00",
        "2023-12-27 12:00",
        None,
    )
    assert in_order(listening.weekday_profile(plays_df)) == [
        (2023, "Wednesday", 1),
        (2024, "Friday   ", 1),
        (2024, "Monday   ", 1),
        (2024, "Sunday   ", 2),
    ]


def test_weekday_profile_groups_without_timezone_offset(spark):
    profile_df = listening.weekday_profile(
        make_plays_df(spark, "2023-12-31 23:00"), offset_hours=12
    )
    assert in_order(profile_df) == [(2023, "Sunday   ", 1)]


def test_latest_plays_sorts_null_timestamps_first_and_breaks_ties_by_key(spark):
    rows = [play(str(key), surrogate_key=key) for key in ("b", None, "a")]
    rows += [play("Older", "2024-03-30"), play("Undated", None)]
    local_time = parse_timestamp("2024-03-31 15:00")
    assert in_order(
        listening.latest_plays(table(spark, "plays", rows), n=4), "song", "dt_local"
    ) == [
        ("Alpha :: First :: Undated", None),
        ("Alpha :: First :: a", local_time),
        ("Alpha :: First :: b", local_time),
        ("Alpha :: First :: None", local_time),
    ]


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    plays_df = make_plays_df(
        spark, "2024-03-30 23:45", "2024-03-31 00:15", "2024-03-31 00:46", artist=""
    )
    sessions_df = listeners.listening_sessions(plays_df)
    assert values(sessions_df, "session_no", "n_plays", "top_artist") == [
        (1, 2, None),
        (2, 1, None),
    ]


def test_weekly_chart_reports_previous_rank_outside_top_n(spark):
    songs_by_week = {"2024-03-18": "AAABBC", "2024-03-25": "CCA"}
    plays_df = table(
        spark,
        "plays",
        [
            play(song, monday)
            for monday, songs in songs_by_week.items()
            for song in songs
        ],
    )
    chart_df = charts.weekly_track_chart(plays_df, length=1)
    assert values(chart_df, "song_name", "previous_place") == [("A", None), ("C", 3)]


def test_rolling_active_listeners_includes_days_without_plays(spark):
    active_df = audience.rolling_active_listeners(
        make_plays_df(spark, "2024-03-01", "2024-03-04"), windows=(1, 2)
    )
    expected_counts = [(1, 1, 1), (0, 0, 1), (0, 0, 0), (1, 1, 1)]
    assert values(active_df) == [
        (date(2024, 3, day), *row) for day, row in enumerate(expected_counts, start=1)
    ]


def test_file_audit_detects_duplicates_and_missing_columns(spark):
    header = (
        ',artist.mbid,"artist.#text",streamable,mbid,album.mbid,album.#text,name,url'
    )
    undated_csv = f'{header}\r\n0,,"two\nlines"\r\n'
    deliveries = [
        ("ann", undated_csv),
        ("bob", undated_csv),
        ("ann", undated_csv),
        ("ann", f"{header},date.#text\n"),
    ]
    files = [
        {
            "file_id": file_id,
            "user_name": user,
            "file_name": "plays_240331.csv",
            "csv_text": text,
        }
        for file_id, (user, text) in enumerate([*deliveries, ("ann", "")])
    ]
    audit_df = landing_audit.flat_file_audit(table(spark, "flat_files", files))
    *rows, empty_file_row = values(
        audit_df, "file_id", "n_records", "repeats_file_id", "missing_columns"
    )
    missing_date = ["date.#text"]
    assert rows == [
        (0, 1, None, missing_date),
        (1, 1, None, missing_date),
        (2, 1, 0, missing_date),
        (3, 0, None, []),
    ]
    assert (empty_file_row[1], len(empty_file_row[3])) == (0, 9)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan(name))


def test_weekday_profile_prunes_unused_columns(plan):
    assert "ReadSchema: struct<dt_listen:timestamp_ntz>" in plan("weekday_profile")


def test_limits_apply_before_any_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("latest_plays")
    assert "row_number(), 10, Partial" in plan("latest_plays_per_listener")
    assert "row_number(), 1, Partial" in plan("weekday_profile_from_raw")


def test_loads_and_views_prune_date_partitions(spark, warehouse):
    warehouse.append(
        "plays", with_key_columns(make_plays_df(spark, "2024-03-30", "2024-03-31"))
    )
    warehouse.stage("plays_stage", make_plays_df(spark, "2024-03-31"))
    warehouse.publish_views()
    for df in (
        filter_load_day(warehouse.read("plays"), NOW.date()),
        find_new_plays(
            warehouse.read("plays_stage"),
            filter_days(warehouse.read("plays"), staged_days(warehouse)),
        ),
        spark.table(f"{warehouse.namespace}.unsaved_plays"),
    ):
        assert re.search(
            r"PartitionFilters: .*(2024-03-31|array_contains)", get_physical_plan(df)
        )

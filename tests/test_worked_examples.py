"""Tests for report and audit queries on small synthetic datasets with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from playlog import queries
from tests.support.builders import (
    DAY,
    EARLIER,
    NOW,
    artist_response,
    artist,
    artist_body,
    parse_timestamp,
    found,
    marker,
    page,
    page_body,
    play,
    track,
    unknown,
)
from tests.support.frames import add_parquet_file, sort_nulls_first, values

TEN_AM = parse_timestamp("2024-03-31 10:00")
FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (2, 3, 4))
MINUTES_PER_DAY = 1440


@pytest.fixture
def result(spark, tmp_path):
    """Provide a helper that queries the given tables and returns sorted rows, optionally selecting columns."""

    def run_query(query_name, *columns, **tables):
        for name, rows in tables.items():
            add_parquet_file(tmp_path, name, rows)
        return values(queries.by_name()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def key(row: dict) -> str:
    return row["surrogate_key"]


def listener(
    name: str, first_day: date | None = None, offset: int | None = None
) -> dict:
    return {"user_name": name, "first_day": first_day, "utc_offset_hours": offset}


def timestamp_after_minutes(minutes: int) -> datetime:
    return EARLIER + timedelta(minutes=minutes)


def test_response_health(result):
    failed = [
        page(None, status=None),
        page([track()], number=2, status=503),
        page("", number=2, status=500),
    ]
    unreadable = [
        page(body, "bob")
        for body in (None, '{"error":8}', page_body([track()]) + ',"error":8')
    ]
    readable = [page([]), page(track()), page([marker()])]
    assert result(
        "response_health", history_responses=failed + unreadable + readable
    ) == [(DAY, 9, 3, 3, 1, 2, 3, 1)]


def test_track_field_census(result):
    nested = {"a": {"b": {"c": {"d": {"e": {"f": ""}}}}}}
    tracks = [
        {"name": "x", "image": [], "empty": {}},
        {"name": None, "Name": "[]", "image": [{"in": 1}]},
        nested,
    ]
    responses = [page(tracks), page([nested]), page([{"refused": 1}], status=503)]
    assert result("track_field_census", history_responses=responses) == [
        (DAY, "Name", 1, 0, 3),
        (DAY, "a.b.c.d.e.f", 2, 2, 2),
        (DAY, "image", 2, 1, 2),
        (DAY, "name", 2, 1, 2),
    ]


def test_days_to_refetch(result):
    listeners = [
        listener(name, DAY)
        for name in ("empty", "failed", "never", "partial", "spoiled")
    ]
    responses = [
        page(page_body([], "0"), "empty"),
        page(None, "failed", status=None),
        page([], "failed", number=2),
        page(page_body([], "4"), "partial"),
        page([], "partial", number=3),
        page("<html>", "partial", number=4),
        page([], "spoiled"),
        page("", "spoiled", minute=1),
        page(None, "unlisted", status=503),
    ]
    assert result(
        "days_to_refetch",
        listeners=[*listeners, listener("late", APRIL)],
        history_responses=responses,
    ) == [
        ("failed", DAY, "failed", [1], 2),
        ("never", DAY, "never_fetched", [1], 0),
        ("partial", DAY, "missing_pages", [2, 4], 3),
        ("spoiled", DAY, "unreadable", [1], 2),
    ]


def test_reconcile_history(result):
    responses = [
        page(list(map(track, ["Same", "Twice", "Twice", "Rekeyed"]))),
        page("<html>", "bob"),
    ]
    saved = [
        play("Same"),
        play("Twice"),
        play("Rekeyed", surrogate_key="old"),
        play(album_name=None),
    ]
    out_of_scope = [play(user="bob"), play(time="2024-03-30 23:59")]
    assert result(
        "reconcile_history", history_responses=responses, plays=saved + out_of_scope
    ) == sort_nulls_first(
        [
            ("ann", DAY, key(play("Twice")), 2, 1, "count_differs"),
            ("ann", DAY, key(play("Rekeyed")), 1, 0, "not_saved"),
            ("ann", DAY, "old", 0, 1, "not_in_source"),
        ]
    )


def test_late_play_report(result):
    late_cutoff = datetime(2024, 4, 3, tzinfo=UTC)
    on_time = [play(dt_insert=late_cutoff - timedelta(seconds=1))] * 98
    late = [
        play(dt_insert=late_cutoff + timedelta(days=days), user="bob")
        for days in (0, 7)
    ]
    edge_cases = [play(dt_insert=None), play(time=None), play(time="2024-04-02 00:00")]
    assert result("late_play_report", plays=on_time + late + edge_cases) == [
        (DAY, 100, 2, 1, 3, 10),
        (date(2024, 4, 2), 1, 0, 0, -1, -1),
    ]


def test_repeated_play_keys(result):
    duplicates = [
        play(album_name=None, surrogate_key="r", dt_insert=time)
        for time in (NOW, None, EARLIER)
    ]
    collisions = [
        play(album_name=name, surrogate_key="c", dt_insert=None) for name in (None, "")
    ]
    unflagged = [play(surrogate_key="r", user="bob"), play(time=None), play(time=None)]
    assert result("repeated_play_keys", plays=duplicates + collisions + unflagged) == [
        ("ann", "c", 2, 2, "collision", None, None),
        ("ann", "r", 3, 1, "repeat", EARLIER, NOW),
    ]


def test_artist_coverage_gaps(result):
    plays = [
        play(artist=name)
        for name in ("Alpha", "alpha", "alpha", "Down", "Obscure", "", None)
    ]
    plays += [play(artist=name, time=None, user="bob") for name in ("alpha", "New")]
    responses = [
        artist_response("alpha", artist_body()),
        unknown("alpha", 1),
        artist_response("Down", artist_body(), 503),
    ]
    responses += [artist_response("Obscure", None, None), unknown("Obscure")]
    assert result(
        "artist_coverage_gaps",
        plays=plays,
        artists=[artist()],
        artist_responses=responses,
    ) == [
        ("Down", 1, 1, TEN_AM, "failed"),
        ("New", 1, 1, None, "never_requested"),
        ("Obscure", 1, 1, TEN_AM, "not_found"),
        ("alpha", 3, 2, TEN_AM, "found_not_saved"),
    ]


def test_trailing_window_plays(result):
    ends = [
        ("ann", "1970-01-02 00:10"),
        ("ann", "1970-01-02 00:10:00.5"),
        ("bob", "1970-01-02"),
    ]
    runs = [
        {"run_id": n, "user_name": user, "logical_time": parse_timestamp(end)}
        for n, (user, end) in enumerate(ends)
    ]
    start = parse_timestamp("1970-01-01 00:10")
    noon = parse_timestamp("1970-01-01 12:00")
    end = parse_timestamp("1970-01-02 00:10")
    plays = [play(time=time) for time in (start, noon, noon, end, None)]
    assert result("trailing_window_plays", export_runs=runs, plays=plays) == [
        (0, "ann", 600, 87_000, "19700102", 3, start, noon),
        (1, "ann", 600, 87_000, "19700102", 3, noon, end),
        (2, "bob", 0, 86_400, "19700102", 0, None, None),
    ]


def test_artists_to_refresh(result):
    fetched_at = parse_timestamp("2024-04-01 12:00")
    after_fetch = parse_timestamp("2024-04-01 12:01")
    times = {
        "Current": [fetched_at],
        "Stale": [fetched_at, after_fetch, after_fetch],
        "Unknown": [TEN_AM],
        "Undated": [None],
    }
    plays = [play(artist=name, time=time) for name in times for time in times[name]]
    responses = [
        found("Current"),
        found("Stale"),
        unknown("Stale", 9),
        unknown("Unknown"),
    ]
    columns = ("requested_name", "last_found", "n_plays", "first_play", "last_play")
    assert result(
        "artists_to_refresh", *columns, plays=plays, artist_responses=responses
    ) == [
        ("Stale", EARLIER, 2, after_fetch, after_fetch),
        ("Unknown", None, 1, TEN_AM, TEN_AM),
    ]


def test_artists_in_stage(result):
    urls = {
        "Old name": "u",
        "Older name": "u",
        "Other case": "U",
        "No address": "",
        "Same name": "v",
    }
    saved = [artist(name, ["kept"], artist_url=url) for name, url in urls.items()]
    staged = [artist("Same name", artist_url=url) for url in ("u", "u", "")]
    assert result(
        "artists_in_stage", "artist_name", "tags", artists=saved, artists_stage=staged
    ) == [
        ("No address", ["kept"]),
        ("Old name", ["kept"]),
        ("Older name", ["kept"]),
    ]


def test_duplicate_artist_keys(result):
    versions = [artist("A", tags) for tags in ("xy", "yx", "Xy", "xy")] + [
        artist("A", "xy", "2024-01-01")
    ]
    collisions = [
        artist("ab", artist_url="c"),
        artist("a", artist_mbid="b", artist_url="c", dt_insert=NOW),
    ]
    assert result(
        "duplicate_artist_keys", artists_stage=[*versions, *collisions, artist("Once")]
    ) == sort_nulls_first(
        [(key(artist("A")), 5, 4), ("900150983cd24fb0d6963f7d28e17f72", 2, 1)]
    )


def test_plays_with_artist_tags(result):
    artists = [
        artist("A", ["by id"], artist_mbid="m", surrogate_key="1", dt_insert=None),
        artist("A", ["older"], surrogate_key="2"),
        artist("A", [], artist_mbid="n", surrogate_key="3", dt_insert=NOW),
        artist("A", ["greater key"], artist_mbid="o", surrogate_key="4", dt_insert=NOW),
        artist("", ["nameless"]),
    ]
    join_keys = [
        ("A", "m"),
        ("A", "m"),
        ("A", ""),
        ("A", None),
        ("a", "m"),
        ("", ""),
        (None, "m"),
    ]
    plays = [play(artist=name, artist_mbid=mbid) for name, mbid in join_keys]
    assert result(
        "plays_with_artist_tags",
        "artist_name",
        "artist_key",
        "tags",
        plays=plays,
        artists=artists,
    ) == [
        (None, None, None),
        ("", None, None),
        *[("A", "1", ["by id"])] * 2,
        *[("A", "3", [])] * 2,
        ("a", None, None),
    ]


def test_artist_tag_history(result):
    tag_snapshots = [(5, "xy"), (0, "xy"), (2, "xy"), (3, "yx"), (3, "")]
    responses = [
        *(found("A", minute, tags=tags) for minute, tags in tag_snapshots),
        unknown("A", 1),
    ]
    assert result("artist_tag_history", artist_responses=responses) == [
        ("A", 1, ["x", "y"], timestamp_after_minutes(0), timestamp_after_minutes(3), 2),
        ("A", 2, ["y", "x"], timestamp_after_minutes(3), timestamp_after_minutes(3), 1),
        ("A", 3, [], timestamp_after_minutes(3), timestamp_after_minutes(5), 1),
        ("A", 4, ["x", "y"], timestamp_after_minutes(5), None, 1),
    ]


def test_monthly_tag_share(result):
    artists = [
        artist("A", ["Rock", " rock ", "", None]),
        artist("A", ["ROCK", "pop"], artist_mbid="m"),
    ]
    artists += [artist("B", ["pop"]), artist("", ["nameless"])]
    march_plays = [
        play(artist="A"),
        play(artist="A"),
        play(artist="B", user="bob"),
        play(artist=""),
    ]
    plays = [
        *march_plays,
        play(artist="B", time="2024-02-29 23:59"),
        play(artist="A", time=None),
    ]
    assert result("monthly_tag_share", plays=plays, artists=artists) == [
        (FEBRUARY, "pop", 1, 1, 1.0),
        (MARCH, "pop", 3, 2, 0.75),
        (MARCH, "rock", 2, 1, 0.5),
    ]


def test_tag_cooccurrence(result):
    tag_lists = [
        ["Rock", "pop", "rock"],
        [" POP ", "rock", "jazz"],
        ["rock"],
        ["folk"],
        ["", None],
        [],
    ]
    artists = [artist(str(index), tags) for index, tags in enumerate(tag_lists)]
    assert result("tag_cooccurrence", artists=artists) == [
        ("pop", "rock", 2, 2, 3, 8 / 6)
    ]


def make_transition_plays() -> list[dict]:
    """Build two sessions per user: A, B, A, B then C for Ann, and A, B then A, C for Bob."""
    ann_plays = [("B", 0), ("A", 0), ("A", 0), ("", 5), ("A", 30), ("B", 31), ("C", 62)]
    bob_plays = [("A", 0), ("B", 1), ("A", 100), ("C", 101)]
    events = [
        (user, *event)
        for user, user_plays in (("ann", ann_plays), ("bob", bob_plays))
        for event in user_plays
    ]
    return [
        play(time=None),
        *(
            play("One", TEN_AM + timedelta(minutes=n), name, user)
            for user, name, n in events
        ),
    ]


def test_artist_transitions(result):
    assert result("artist_transitions", plays=make_transition_plays()) == [
        ("A", "B", 3, 2, 0.75),
        ("A", "C", 1, 1, 0.25),
        ("B", "A", 1, 1, 1.0),
    ]


def test_next_track_suggestions(result):
    tied_plays = [
        play("One", artist="A", user="eve"),
        play("Two", artist="A", user="eve"),
    ]
    assert result(
        "next_track_suggestions", plays=make_transition_plays() + tied_plays
    ) == [
        ("A", "One", 1, "B", "One", 2, 3),
        ("A", "One", 2, "A", "Two", 1, 1),
        ("A", "One", 3, "C", "One", 1, 1),
        ("B", "One", 1, "A", "One", 1, 1),
    ]


def test_resolved_artist_totals(result):
    responses = [
        found("Alpha"),
        found("alpha"),
        artist_response("alpha", artist_body(), minute=1),
        unknown("alpha", 2),
    ]
    plays = [
        play(),
        play(artist="alpha"),
        play(artist="alpha", time=None, user="bob"),
        play(artist="Unasked"),
    ]
    assert result(
        "resolved_artist_totals", plays=plays, artist_responses=responses
    ) == [(key(artist()), "Alpha", 2, 3, 2)]


def test_artist_popularity_trend(result):
    # The last two responses fall in April in UTC, although it is still March in the session time zone.
    counts = [
        (-50 * MINUTES_PER_DAY, "5"),
        (-40 * MINUTES_PER_DAY, "9"),
        (-721, "many"),
        (-720, "6"),
        (-720, 7),
    ]
    responses = [
        found("A", minute, stats={"listeners": count}) for minute, count in counts
    ]
    assert result("artist_popularity_trend", artist_responses=responses) == [
        ("A", FEBRUARY, 9, None),
        ("A", APRIL, 7, -2),
    ]


def test_listening_clock(result):
    plays = [
        play(time=f"2024-03-31 {time_of_day}")
        for time_of_day in ("03:00", "03:59", "16:59", "19:00")
    ]
    plays += [
        play(time=None),
        play(user="bob"),
        play(time="2024-03-31 02:59", user="unlisted"),
    ]
    assert result(
        "listening_clock",
        plays=plays,
        listeners=[listener("ann"), listener("bob", offset=-12)],
    ) == [
        ("ann", 1, 0, 1, 0.25, False),
        ("ann", 7, 8, 2, 0.5, True),
        ("ann", 7, 21, 1, 0.25, True),
        ("bob", 6, 22, 1, 1.0, False),
        ("unlisted", 7, 7, 1, 1.0, False),
    ]


def test_listening_streaks(result):
    times = [
        "2024-02-29 18:59",
        "2024-02-29 19:00",
        "2024-02-29 19:00",
        "2024-03-31 10:00",
        None,
    ]
    plays = [play(time=time, user=user) for time in times for user in ("ann", "utc")]
    leap_day = date(2024, 2, 29)
    assert result(
        "listening_streaks", plays=plays, listeners=[listener("utc", offset=0)]
    ) == [
        ("ann", leap_day, MARCH, 2, 3, None),
        ("ann", DAY, DAY, 1, 1, 29),
        ("utc", leap_day, leap_day, 1, 3, None),
        ("utc", DAY, DAY, 1, 1, 30),
    ]


def test_top_artists_per_listener(result):
    top_artist_plays = [
        play(artist="z", time=time)
        for time in (TEN_AM, TEN_AM, "2024-01-01 00:00", "2023-12-31 23:59", None)
    ]
    plays = top_artist_plays + [play(artist=name) for name in ("", None, *"jihgfedcbZ")]
    assert result("top_artists_per_listener", plays=plays) == [
        ("ann", 2023, 1, "z", 1, 1, 1.0),
        ("ann", 2024, 1, "z", 3, 2, 3 / 13),
        *(
            ("ann", 2024, rank, name, 1, 1, 1 / 13)
            for rank, name in enumerate("Zbcdefghi", start=2)
        ),
    ]


def test_latest_plays_per_listener(result):
    plays = [
        play("Undated", None),
        play(album_name=None),
        play(" B", surrogate_key="1"),
        play("A", surrogate_key="2"),
    ]
    plays += [play("Old", "2024-03-01 00:00")] * 9
    columns = ("place", "song", "dt_local")
    local_time = parse_timestamp("2024-03-31 09:00")
    assert result(
        "latest_plays_per_listener",
        *columns,
        plays=plays,
        listeners=[listener("ann", offset=-1)],
    ) == [
        (1, "Alpha :: First :: Undated", None),
        (2, "Alpha :: First ::  B", local_time),
        (3, "Alpha :: First :: A", local_time),
        (4, None, local_time),
        *(
            (rank, "Alpha :: First :: Old", parse_timestamp("2024-02-29 23:00"))
            for rank in range(5, 11)
        ),
    ]


def test_monthly_artist_discovery(result):
    february_plays = [play(artist="A", time="2024-02-29 23:59", dt_insert=NOW)]
    march_plays = [play(artist=name) for name in ("A", "a", "a", "B", "", None)]
    other_plays = [
        play(artist="B", time="2024-04-01 00:00"),
        play(artist="C", time=None),
    ]
    assert result(
        "monthly_artist_discovery", plays=february_plays + march_plays + other_plays
    ) == [
        ("ann", FEBRUARY, 1, 1, 1, 1.0, 1),
        ("ann", MARCH, 4, 3, 2, 0.75, 3),
        ("ann", APRIL, 1, 1, 0, 0.0, 3),
    ]


def test_listener_retention(result):
    times = {
        "ann": ["03-04 00:00", "03-18 00:00", "03-18 00:00"],
        "bob": ["03-10 23:59"],
        "eve": ["03-24 23:59"],
    }
    plays = [
        play(time=f"2024-{time}", user=user) for user in times for time in times[user]
    ]
    first_cohort_week = date(2024, 3, 4)
    assert result(
        "listener_retention", plays=[*plays, play(time=None, user="undated")]
    ) == [
        (first_cohort_week, 0, 2, 2, 1.0),
        (first_cohort_week, 1, 2, 0, 0.0),
        (first_cohort_week, 2, 2, 1, 0.5),
        (date(2024, 3, 18), 0, 1, 1, 1.0),
    ]


def test_catalog_play_totals(result):
    noon = parse_timestamp("2024-03-31 12:00")
    plays = [
        play(album_name=None),
        play(album_name="", time=noon, user="bob"),
        play("Two", None, album_name=""),
    ]
    assert result("catalog_play_totals", plays=[*plays, play(None, None, None)]) == [
        ("album", "", "First", "", 1, 1, None, None),
        ("album", "Alpha", "", "", 3, 2, TEN_AM, noon),
        ("all", "", "", "", 4, 2, TEN_AM, noon),
        ("artist", "", "", "", 1, 1, None, None),
        ("artist", "Alpha", "", "", 3, 2, TEN_AM, noon),
        ("song", "", "First", "", 1, 1, None, None),
        ("song", "Alpha", "", "One", 2, 2, TEN_AM, noon),
        ("song", "Alpha", "", "Two", 1, 1, None, None),
    ]

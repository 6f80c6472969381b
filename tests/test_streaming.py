"""Tests for the streaming jobs across micro-batch boundaries, restarts and batch replays."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playlog.sources.tables import stream_table
from playlog.streaming import ingest, play_reports
from tests.support.builders import (
    DAY,
    EARLIER,
    NOW,
    artist,
    parse_timestamp,
    found,
    marker,
    page,
    play,
    track,
    unknown,
)
from tests.support.frames import add_parquet_file, table, values


class StreamHarness:
    """Feed a streaming job one file at a time, restarting it from its checkpoint on each run."""

    def __init__(self, spark, folder: Path, name: str, start):
        self._spark = spark
        self._folder = folder
        self._name = name
        self._start = start

    def deliver(self, *rows):
        add_parquet_file(self._folder, self._name, rows)
        self._run()

    def replay_last_batch(self):
        """Simulate a crash between the last batch's write and its checkpoint commit, then restart."""
        last_commit = max(
            self._folder.rglob("commits/[0-9]*"), key=lambda path: int(path.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        assert self._run().lastProgress.numInputRows > 0

    def _run(self):
        query = self._start(stream_table(self._spark, str(self._folder), self._name))
        query.awaitTermination()
        return query


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    def make_harness(name, start, *args):
        return StreamHarness(
            spark, tmp_path, name, lambda stream_df: start(stream_df, warehouse, *args)
        )

    return make_harness


def test_history_ingest_deduplicates_plays_and_refreshes_artists(
    spark, warehouse, feed
):
    lookups_df = table(
        spark, "artist_responses", [found("Alpha"), found("Beta"), found("Unplayed")]
    )
    harness = feed(
        "history_responses", ingest.start_history_ingest, lookups_df, lambda: NOW
    )
    harness.deliver(
        page([track("One"), track("One"), track("Deleted later")]),
        page(None, status=503),
    )
    harness.deliver(page([track("One"), track("Late", by="Beta"), marker()], minute=5))
    harness.replay_last_batch()
    assert values(warehouse.read("plays"), "song_name") == [
        "Deleted later",
        "Late",
        "One",
    ]
    assert values(warehouse.read("artists"), "artist_name") == ["Alpha", "Beta"]
    assert values(warehouse.quarantine.read("history"), "reason") == [
        "failed",
        "undated",
    ]


def test_artist_upsert_ignores_late_arriving_stale_lookup(spark, warehouse, feed):
    warehouse.publish(
        "artists", table(spark, "artists", [artist("Alpha", ["saved"], dt_insert=NOW)])
    )
    harness = feed("artist_responses", ingest.start_artist_upsert)
    harness.deliver(
        found("Alpha", 5, tags=["newer"]),
        found("Beta", 1, tags=["older"]),
        unknown("Gamma"),
    )
    harness.deliver(found("Alpha", 1, tags=["older"]), found("Beta", 5, tags=[]))
    harness.replay_last_batch()
    fetched_at = EARLIER + timedelta(minutes=5)
    assert values(warehouse.read("artists"), "artist_name", "tags", "dt_insert") == [
        ("Alpha", ["newer"], fetched_at),
        ("Beta", [], fetched_at),
    ]


def test_lookups_without_artist_are_quarantined_once(warehouse, feed):
    harness = feed("artist_responses", ingest.start_lookup_quarantine)
    harness.deliver(found("Alpha"), unknown("Gamma"))
    harness.replay_last_batch()
    assert values(warehouse.quarantine.read("lookups"), "requested_name", "reason") == [
        ("Gamma", "unknown")
    ]


def test_now_playing_uses_fetch_time_not_arrival_order(warehouse, feed):
    harness = feed("history_responses", ingest.start_now_playing)
    harness.deliver(
        page([marker("Newer")], minute=5),
        page([], "bob", minute=9),
        page([marker("Kept")], "eve"),
    )
    harness.deliver(
        page([marker("Older")], minute=1),
        page("<html>", minute=9),
        page([marker("Over")], "bob", minute=1),
        page([track(), marker("Not first")], "joe"),
    )
    harness.replay_last_batch()
    assert values(
        warehouse.read("now_playing"), "user_name", "song_name", "still_playing"
    ) == [
        ("ann", "Newer", True),
        ("bob", "Over", False),
        ("eve", "Kept", True),
    ]


def test_weekday_profile_counts_each_batch_once(warehouse, feed):
    harness = feed("plays", play_reports.start_weekday_profile)
    harness.deliver(
        play(time="2024-03-31 03:00"), play(time="2024-03-31 17:00"), play(time=None)
    )
    harness.deliver(play(time="2024-03-24 16:59"), play(time="2018-01-01 12:00"))
    harness.replay_last_batch()
    assert values(warehouse.read("weekday_profile")) == [
        (2018, "Monday   ", 1),
        (2024, "Sunday   ", 2),
    ]


def test_late_play_updates_aggregate_for_its_event_date(warehouse, feed):
    older_time = parse_timestamp("2020-01-01 12:00")
    newer_time = parse_timestamp("2021-01-01 12:00")
    harness = feed("plays", play_reports.start_daily_artist_plays)
    harness.deliver(
        play(time="2024-03-31 10:00"), play(time=older_time), play(artist="")
    )
    harness.deliver(play(time=None))
    harness.deliver(play(time="2024-03-31 00:00"), play(time="2024-03-31 00:00"))
    harness.replay_last_batch()
    harness.deliver(play(time="2024-03-31 05:00"), play(time=newer_time))
    harness.replay_last_batch()
    assert values(play_reports.read_daily_artist_plays(warehouse)) == [
        (older_time.date(), "Alpha", 1, older_time, older_time),
        (newer_time.date(), "Alpha", 1, newer_time, newer_time),
        (
            DAY,
            "Alpha",
            4,
            parse_timestamp("2024-03-31 00:00"),
            parse_timestamp("2024-03-31 10:00"),
        ),
    ]


def test_late_play_merges_sessions_across_midnight(warehouse, feed):
    midnight = parse_timestamp("2024-03-31")
    evening, night, after_gap = (
        midnight + timedelta(minutes=minutes) for minutes in (-30, 30, 61)
    )
    harness = feed("plays", play_reports.start_sessions)
    harness.deliver(play(time=evening), play(time=night), play(time=after_gap))
    assert values(play_reports.read_sessions(warehouse), "first_play") == [
        evening,
        night,
        after_gap,
    ]
    harness.deliver(play(time=midnight), play(time=midnight, user="bob"))
    harness.replay_last_batch()
    assert values(play_reports.read_sessions(warehouse)) == [
        ("ann", evening, night, 3),
        ("ann", after_gap, after_gap, 1),
        ("bob", midnight, midnight, 1),
    ]


@pytest.mark.parametrize(
    ("name", "source", "start", "rows"),
    [
        (
            "artists",
            "artist_responses",
            ingest.start_artist_upsert,
            [found(name) for name in "abca"],
        ),
        (
            "now_playing",
            "history_responses",
            ingest.start_now_playing,
            [page([marker()], u) for u in "abca"],
        ),
    ],
)
def test_single_row_upsert_writes_only_one_row(
    warehouse, feed, tmp_path, name, source, start, rows
):
    harness = feed(source, start)
    table_dir = tmp_path / "warehouse" / name
    harness.deliver(*rows[:3])
    files_before = set(table_dir.rglob("*.parquet"))
    harness.deliver(rows[3])
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(table_dir.rglob("*.parquet")) - files_before
        )
        == 1
    )
    assert warehouse.read(name).count() == 3

"""Test loading plays from API responses, CSV files and typed batches, and maintaining the history table."""

import csv
import io
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from playlog.plans import catch_up, load_plays, maintenance
from playlog.plans.batches import RejectedInputError
from playlog.queries.play_loads import load_flat_csv
from playlog.schemas import PLAY_COLUMNS, PLAY_PATHS, TABLES
from playlog.sources.tables import table_path
from tests.support.builders import (
    DAY,
    NOW,
    compute_content_hash,
    marker,
    page,
    play,
    track,
)
from tests.support.frames import sort_nulls_first, table, values
from tests.support.odd_tables import EdgeCaseTableGenerator


def load(warehouse, *responses, **options):
    batch_df = table(warehouse.spark, "history_responses", responses)
    return values(
        load_plays.load_responses(warehouse, batch_df, NOW, **options), "song_name"
    )


def load_batch(warehouse, *rows, **options):
    return load_plays.load_batch(
        warehouse, table(warehouse.spark, "plays_stage", rows), NOW, **options
    )


def test_load_keeps_in_batch_duplicates_and_rerun_appends_only_new_plays_per_listener(
    warehouse,
):
    assert load(warehouse, page([track("One"), track("One")])) == ["One", "One"]
    assert load(warehouse, page([track("One"), track("One")])) == []
    assert load(
        warehouse, page([track("One"), track("Late")]), page(track("One"), "bob")
    ) == ["Late", "One"]
    assert values(warehouse.read("plays"), "user_name", "song_name", "dt_insert") == [
        ("ann", "Late", NOW),
        ("ann", "One", NOW),
        ("ann", "One", NOW),
        ("bob", "One", NOW),
    ]


def test_midnight_play_is_deduplicated_across_windows(warehouse):
    midnight_tracks = [track("Midnight", "31 Mar 2024, 00:00")]
    assert load(
        warehouse, page(midnight_tracks, day=date(2024, 3, 30)), page(midnight_tracks)
    ) == ["Midnight"]


def test_empty_day_succeeds_and_clears_staging(warehouse):
    load(warehouse, page([track()]))
    assert load(warehouse, page([]), page([marker()], "bob"), strict=True) == []
    assert warehouse.read("plays_stage").isEmpty()


def test_quarantines_invalid_input_once_and_loads_valid_rows(warehouse):
    responses = (
        page([track("Good"), track(time="soon"), track(streamable="")]),
        page("<html>", "bob"),
        page("busy", "eve", status=503),
    )
    assert load(warehouse, *responses) == ["Good"]
    load(warehouse, *responses)
    assert values(warehouse.quarantine.read("history"), "user_name", "reason") == [
        ("ann", "bad_streamable"),
        ("ann", "bad_time"),
        ("bob", "unreadable"),
        ("eve", "failed"),
    ]


@pytest.mark.parametrize(
    ("response", "reason"),
    [
        (page(None, status=None), "failed"),
        (page([track(time="soon")]), "bad_time"),
        (page([track(streamable="n/a")]), "bad_streamable"),
    ],
)
def test_strict_load_fails_before_modifying_tables(warehouse, response, reason):
    with pytest.raises(RejectedInputError, match=reason):
        load(warehouse, response, page([track()], "bob"), strict=True)
    assert warehouse.read("plays_stage").isEmpty()
    assert warehouse.read("plays").isEmpty()


def test_null_key_never_matches_existing_rows(warehouse):
    for _ in range(2):
        assert values(
            load_batch(warehouse, play(album_name=None)), "surrogate_key"
        ) == [None]


def test_distinct_load_deduplicates_by_key_and_quarantines_null_keys(warehouse):
    colliding_plays = [play("c", album_name="ab"), play("bc", album_name="a")]
    batch = [play("One"), play("One"), *colliding_plays, play("Keyless", None)]
    appended_df = load_batch(warehouse, *batch, distinct=True)
    assert values(appended_df, "song_name", "n_staged") == [("One", 2), ("bc", 2)]
    assert load_batch(warehouse, *batch, distinct=True).isEmpty()
    assert values(warehouse.quarantine.read("keyless_plays"), "song_name") == [
        "Keyless"
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, warehouse):
    csv_texts = [
        ',name,streamable,date.#text\n0," null\n",0,"31 Mar 2024, 10:00"\n1,Marker,0,\n2,Bad,0,soon\n',
        "date.#text,extra,streamable,name\r\n31 Mar 2024 11:00,x,1,Two\r\n31 Mar 2024 12:00,x\r\n",
        ",name,streamable\n0,No date column,0\n",
        '""\n',
        "",
    ]
    files = [
        {"file_id": index, "user_name": "ann", "csv_text": text}
        for index, text in enumerate(csv_texts)
    ]
    appended_df = load_plays.load_csv_files(
        warehouse, table(spark, "flat_files", files), NOW
    )
    assert values(appended_df, "song_name", "streamable", "artist_name") == [
        (" null\n", 0, ""),
        ("Two", 1, ""),
    ]
    assert values(warehouse.quarantine.read("csv_records"), "reason", "raw") == [
        ("bad_streamable", "31 Mar 2024 12:00,x"),
        ("bad_time", "2,Bad,0,soon"),
    ]


def parse_csv_plays(text):
    for record in csv.DictReader(io.StringIO(text, newline="")):
        row = {column: record.get(path) or "" for column, path in PLAY_PATHS.items()}
        try:
            time = datetime.strptime(
                row["dt_listen"].replace(",", ""), "%d %b %Y %H:%M"
            )
        except ValueError:
            continue
        if re.fullmatch(r" *[+-]?\d{1,4} *", row["streamable"]):
            yield {**row, "dt_listen": time, "streamable": int(row["streamable"])}


@pytest.mark.parametrize("odd", [False, True])
def test_csv_load_matches_python_csv_reader(spark, sample_tables, tmp_path, odd):
    folder = (
        EdgeCaseTableGenerator(seed=2).write(tmp_path)
        if odd
        else sample_tables("sf0.01")
    )
    history, files = (
        pq.read_table(table_path(folder, name)).to_pylist()
        for name in ("plays", "flat_files")
    )
    existing_keys = {(row["user_name"], row["surrogate_key"]) for row in history}
    expected = []
    for file in files:
        for row in parse_csv_plays(file["csv_text"]):
            key = compute_content_hash(row, PLAY_COLUMNS)
            if (file["user_name"], key) not in existing_keys:
                expected.append(
                    (
                        key,
                        file["user_name"],
                        *(row[column] for column in PLAY_COLUMNS),
                        NOW,
                    )
                )
    assert expected
    assert values(load_flat_csv(spark, folder)) == sort_nulls_first(expected)


def make_three_day_responses(spark):
    ok_responses = [
        page([track(f"Day {n}", f"{n} Mar 2024, 10:00")] * 2, day=date(2024, 3, n))
        for n in (29, 31)
    ]
    return table(
        spark,
        "history_responses",
        [*ok_responses, page(None, day=date(2024, 3, 30), status=None)],
    )


def test_catch_up_retries_interrupted_day_idempotently(spark, warehouse):
    def crash_on_last_day(day):
        if day == DAY:
            raise InterruptedError
        return True

    responses_df = make_three_day_responses(spark)
    with pytest.raises(InterruptedError):
        catch_up.catch_up(
            warehouse, responses_df, NOW, days_per_step=2, keep_going=crash_on_last_day
        )
    assert catch_up.pending_days(warehouse, responses_df) == [DAY]
    assert catch_up.catch_up(warehouse, responses_df, NOW) == [DAY]
    assert catch_up.catch_up(warehouse, responses_df, NOW) == []
    assert values(warehouse.read("plays"), "song_name") == [
        "Day 29",
        "Day 29",
        "Day 31",
        "Day 31",
    ]
    assert values(warehouse.read("loaded_days"), "window_day", "n_staged") == [
        (date(2024, 3, 29), 2),
        (date(2024, 3, 30), 0),
        (DAY, 2),
    ]


def test_history_can_be_bootstrapped_only_once(spark, warehouse):
    staging_df = table(spark, "plays_stage", [play(), play(), play(time=None)])
    maintenance.bootstrap_history(warehouse, staging_df, NOW)
    with pytest.raises(ValueError, match="has rows already"):
        maintenance.bootstrap_history(warehouse, staging_df, NOW)
    assert values(warehouse.read("plays"), "listen_date") == [None, DAY, DAY]


def test_rekeying_updates_only_keys_and_is_idempotent(spark, warehouse):
    expected = [
        play("Right"),
        play("Outdated"),
        play("Lost"),
        play("Keyless", None),
        play("Void", None),
    ]
    stored_keys = [expected[0]["surrogate_key"], "old", None, None, "old"]
    stored_rows = [
        {**row, "surrogate_key": key} for row, key in zip(expected, stored_keys)
    ]
    maintenance.import_table(warehouse, "plays", table(spark, "plays", stored_rows))

    assert values(maintenance.rekey_history(warehouse), "old_key", "new_key") == [
        (None, expected[2]["surrogate_key"]),
        ("old", None),
        ("old", expected[1]["surrogate_key"]),
    ]
    assert values(warehouse.read("plays"), *TABLES["plays"]) == values(
        table(spark, "plays", expected)
    )
    assert maintenance.rekey_history(warehouse).isEmpty()
    assert load_batch(warehouse, play("Outdated")).isEmpty()

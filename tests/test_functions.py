"""Tests for the key, timestamp, text, JSON and CSV column expressions."""

import csv
import io
import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size, transform

from playlog.functions import csv_text, json_text, keys, text, times
from tests.support.builders import artist, parse_timestamp, page_body, play, track
from tests.support.frames import make_df, in_order, table


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function to each input, preserving input order."""

    def apply(column_fn, inputs, data_type="string"):
        return in_order(
            make_df(spark, f"value {data_type}", zip(inputs)).select(
                column_fn(col("value"))
            )
        )

    return apply


@pytest.fixture(scope="module")
def check(evaluate):
    """Return a helper that checks a column function against an ``{input: expected}`` mapping."""

    def assert_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, evaluate(column_fn, cases, data_type))) == cases

    return assert_cases


def test_play_keys_match_known_digests(spark):
    ids = {"artist_mbid": "a1", "mbid": "t1", "album_mbid": "b1"}
    plays = [
        play("One", "2024-04-01 03:00", song_url="https://music.example/1", **ids),
        play(
            "Two",
            "2024-04-01 16:59",
            'Бета, "B"',
            album_name="",
            song_url="https://music.example/2",
        ),
        play(album_name=None),
    ]
    assert in_order(table(spark, "plays", plays).select(keys.play_key())) == [
        "f4a03e9df4398476cb0b16ce4161fc04",
        "d3dda46f9ca580fe8933c089f0d99206",
        None,
    ]


def test_play_key_preserves_timestamp_in_session_time_zone_dst_gap(spark):
    row = play(time="2024-03-10 02:30")
    assert in_order(table(spark, "plays", [row]).select(keys.play_key())) == [
        row["surrogate_key"]
    ]


def test_artist_keys_match_known_digests(spark):
    artists = [
        artist("Alpha", artist_mbid="a1", artist_url="https://music.example/alpha"),
        artist('Бета, "B"', artist_url="https://music.example/beta"),
    ]
    assert in_order(table(spark, "artists", artists).select(keys.artist_key())) == [
        "72bac3d1202f97eaebc4c190b03a34b0",
        "5a0816141281d7cdd5ae7cfc900ffbf9",
    ]


def test_parse_time_accepts_all_supported_formats(check):
    variants = (
        "09 Feb 2024, 18:05",
        "9 Feb 2024, 18:05",
        "09 FEB 2024 18:05",
        "9 feb 2024 18:05",
    )
    check(
        times.parse_time, dict.fromkeys(variants, parse_timestamp("2024-02-09 18:05"))
    )
    check(times.parse_time, {"10 Mar 2024, 02:30": parse_timestamp("2024-03-10 02:30")})


def test_parse_time_returns_null_for_invalid_input(check):
    out_of_range = (
        "31 Feb 2024, 10:00",
        "29 Feb 2023, 10:00",
        "01 Jan 2024, 24:00",
        "01 Jan 2024, 10:60",
    )
    unsupported_formats = (
        "",
        None,
        "2024-02-09 18:05",
        "9 February 2024, 18:05",
        "09 Foo 2024, 18:05",
    )
    padded = (" 9 Feb 2024, 18:05", "09 Feb 2024, 18:05\n", "09 Feb 2024, 18:05:00")
    check(
        times.parse_time, dict.fromkeys((*out_of_range, *unsupported_formats, *padded))
    )


def test_epoch_seconds_round_down(check):
    cases = {
        parse_timestamp("2024-03-10 02:30"): 1_710_037_800,
        parse_timestamp("1970-01-01 00:00:00.900"): 0,
        parse_timestamp("1969-12-31 23:59:59.900"): -1,
        None: None,
    }
    check(times.epoch_seconds, cases, "timestamp_ntz")
    check(times.epoch_seconds, {date(2018, 1, 1): 1_514_764_800}, "date")


def test_converts_between_timestamp_and_timestamp_ntz_in_utc(check):
    wall_time = parse_timestamp("2024-03-10 02:30:00.000001")
    check(
        times.utc_instant, {wall_time: wall_time.replace(tzinfo=UTC)}, "timestamp_ntz"
    )
    check(times.utc_wall_time, {wall_time.replace(tzinfo=UTC): wall_time}, "timestamp")


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2024, 4, 2))


def test_calendar_parts(check):
    sunday = parse_timestamp("2024-03-10 02:30")
    check(
        times.local_time, {parse_timestamp("2024-03-09 21:30"): sunday}, "timestamp_ntz"
    )
    check(
        times.week_start,
        {sunday: date(2024, 3, 4), parse_timestamp("2024-03-11"): date(2024, 3, 11)},
        "timestamp_ntz",
    )
    check(times.month_start, {sunday: date(2024, 3, 1)}, "timestamp_ntz")
    check(
        times.weekday_name,
        {sunday: "Sunday   ", parse_timestamp("2024-03-13"): "Wednesday"},
        "timestamp_ntz",
    )
    check(times.day_stamp, {sunday: "240310"}, "timestamp_ntz")
    check(
        lambda ts: times.day_stamp(ts, century=True),
        {sunday: "20240310"},
        "timestamp_ntz",
    )


def test_parse_integer_allows_only_sign_and_surrounding_spaces(check):
    invalid = ("", " ", "n/a", "1.0", "1e2", "1 1", "\t1", "1\n", "32768", "٣", None)
    cases = {"0": 0, " +1 ": 1, "-32768": -32768, "007": 7, **dict.fromkeys(invalid)}
    check(lambda value: text.parse_integer(value, "smallint"), cases)


def test_song_label_is_null_if_any_part_is_null(check):
    check(
        lambda album: text.song_label(lit("A"), album, lit("S")),
        {"": "A ::  :: S", None: None},
    )


def test_tag_normalization_preserves_order(evaluate):
    tag_lists = [[" Rock ", None, "", "ДЖАЗ", "rock"], [" "], []]
    assert evaluate(text.normalized_tags, tag_lists, "array<string>") == [
        ["rock", "джаз"],
        [],
        [],
    ]
    assert evaluate(text.main_tag, tag_lists, "array<string>") == ["rock", None, None]


@pytest.mark.parametrize(
    "count",
    [json_text.track_count, lambda body: size(json_text.extract_track_json(body))],
)
def test_track_parsing_requires_valid_json_with_track_array_or_object(check, count):
    body = page_body([track(), track()])
    valid_cases = {
        body: 2,
        page_body([], indent=2): 0,
        page_body(track()): 1,
        page_body([track(), 5, None]): 3,
    }
    # These response bodies are intentionally malformed.
    malformed = (
        None,
        "",
        "<html>",
        body[:-1],
        body + "}",
        body + body,
        body.replace('"', "'"),
    )
    wrong_schema = (
        f"[{body}]",
        "null",
        '{"error":8}',
        page_body(None),
        page_body("[]"),
        page_body("{}"),
    )
    check(count, {**valid_cases, **dict.fromkeys((*malformed, *wrong_schema))})


def test_total_pages_is_at_least_one_for_valid_response(check):
    page_counts = {"3": 3, 2: 2, "0": 1, "-4": 1, "2.5": 1, "many": 1, None: 1}
    cases = {
        page_body([], declared): expected for declared, expected in page_counts.items()
    }
    check(json_text.total_pages, {**cases, page_body(None, "3"): None})


def test_extracts_item_names_and_first_image(check):
    mixed_items = json.dumps(
        [{"name": "b"}, {"name": None}, {}, 5, {"name": 80}, {"name": "b"}]
    )
    check(
        json_text.item_names,
        {mixed_items: ["b", "80", "b"], '{"name":"lone"}': ["lone"], "": [], None: []},
    )
    check(
        json_text.first_image,
        {json.dumps(track()["image"]): "small.png", "[]": None, None: None},
    )


def test_has_path_treats_null_value_as_present(check):
    cases = {
        '{"a":{"b":null}}': True,
        '{"a":{"c":1}}': False,
        '{"a":"b"}': False,
        "{}": False,
        None: False,
    }
    check(lambda value: json_text.has_path(value, "a.b"), cases)


CSV_RECORDS = st.lists(
    st.lists(st.text(',"\r\n\\ aя🎸', max_size=6), min_size=2, max_size=4), max_size=4
)


def csv_cells(document):
    def parse_record(record):
        return transform(csv_text.split_csv_fields(record), csv_text.unquote)

    return transform(csv_text.csv_records(document), parse_record)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    documents=st.lists(CSV_RECORDS, min_size=10, max_size=10),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_parser_round_trips_csv_writer_output(evaluate, documents, line_end):
    def serialize_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(records)
        return buffer.getvalue()

    assert evaluate(csv_cells, map(serialize_csv, documents)) == documents


def test_csv_parser_handles_bom_and_very_long_fields(evaluate):
    document = '\ufeffa,b\n\n"' + 'x""\n' * 50_000 + '",'
    assert evaluate(csv_cells, [document]) == [[["a", "b"], ['x"\n' * 50_000, ""]]]

"""Tests for parsing response bodies into tracks, plays, artists and flattened fields."""

import json

from playlog.operators import flatten, lookups, tracks
from playlog.operators.responses import get_latest_pages
from playlog.schemas import ARTIST_COLUMNS, TABLES
from playlog.sources.scratch import materialize_with_total
from tests.support.builders import (
    DAY,
    artist_response,
    artist_body,
    parse_timestamp,
    found,
    marker,
    page,
    play,
    track,
    unknown,
    omit_keys,
)
from tests.support.frames import make_df, in_order, table, values


def pages(spark, *responses):
    return table(spark, "history_responses", responses)


def test_selects_latest_successful_response_per_page_even_if_unreadable(spark):
    responses_df = pages(
        spark,
        page("early", minute=0),
        page("tied, arrived first", minute=5),
        page("tied, arrived last", minute=5),
        page("arrived later but fetched earlier", minute=1),
        page("failed", status=503, minute=9),
        page(None, status=None, minute=9),
        page("second page", number=2),
    )
    assert values(get_latest_pages(responses_df), "body") == [
        "second page",
        "tied, arrived last",
    ]


def test_parses_track_into_typed_play(spark):
    plays_df = tracks.extract_plays_from_responses(
        pages(spark, page([track(" Один\n", streamable=" 1")]))
    )
    expected = play(" Один\n", streamable=1)
    assert values(plays_df) == [
        tuple(expected[column] for column in TABLES["plays_stage"])
    ]


def test_malformed_fields_do_not_invalidate_track(spark):
    malformed_track = track(
        1979, artist="not an object", album=None, mbid=True, image=[]
    )
    plays_df = tracks.extract_plays_from_responses(
        pages(spark, page(omit_keys(malformed_track, "url")))
    )
    columns = ("song_name", "artist_name", "album_name", "mbid", "song_url")
    assert values(plays_df, *columns) == [("1979", "", "", "true", "")]


def test_assigns_first_matching_rejection_reason(spark):
    cases = [
        (track(), None),
        (marker(time="31 Mar 2024, 00:00"), None),
        (marker(), "undated"),
        (track(time="", streamable=""), "undated"),
        (7, "undated"),
        (track(time="31 Feb 2024, 10:00", streamable=""), "bad_time"),
        (track(time="01 Apr 2024, 00:00", streamable="n/a"), "bad_streamable"),
        (track(time="01 Apr 2024, 00:00"), "outside_window"),
    ]
    validated_df = tracks.validate_pages(
        pages(spark, page([case for case, _ in cases]))
    )
    assert values(validated_df, "track_index", "reason") == [
        (index, case[1]) for index, case in enumerate(cases)
    ]


def test_rejected_records_preserve_raw_payload(spark):
    validated_df = tracks.validate_pages(
        pages(spark, page([track(), marker()]), page("<html>", number=2))
    )
    (_, undated_json), unreadable_row = values(
        tracks.filter_rejected(validated_df), "reason", "raw"
    )
    assert json.loads(undated_json) == marker()
    assert unreadable_row == ("unreadable", "<html>")


def test_completeness_check_requires_all_keys_and_an_image(spark):
    cases = [
        (track(), "small.png", None),
        (track(album={"mbid": None, "#text": None}, image=[{"#text": None}]), "", None),
        (track(image=[{"#text": "first.png"}, "not an object"]), "first.png", None),
        (track(album={"mbid": ""}), "small.png", "missing_field"),
        (track(album=None), "small.png", "missing_field"),
        (omit_keys(track(), "image"), "", "missing_field"),
        (track(image=[{"size": "small"}]), "", "missing_field"),
        (track(image=[]), "", "no_image"),
    ]
    tracks_df = tracks.explode_tracks(
        tracks.split_pages(pages(spark, page([case[0] for case in cases])))
    )
    validated_df = tracks.check_completeness(tracks_df).orderBy("track_index")
    assert in_order(validated_df, "song_name", "image_url", "reason") == [
        ("One", *case[1:]) for case in cases
    ]


def test_classifies_lookups_into_four_outcomes(spark):
    responses = [
        found("found"),
        artist_response("empty", '{"artist":{}}'),
        unknown("unknown"),
        artist_response("scalar", '{"artist":"Alpha"}'),
        artist_response("cut", artist_body()[:-1]),
        artist_response("list", "[]"),
        artist_response("refused", artist_body(), status=503),
        artist_response("timeout", None, status=None),
    ]
    parsed_df = lookups.parse_lookups(
        table(spark, "artist_responses", responses)
    ).orderBy("response_id")
    outcomes = in_order(parsed_df, "outcome")
    assert (
        outcomes[::2] == outcomes[1::2] == ["found", "unknown", "unreadable", "failed"]
    )


def test_parses_artist_from_latest_found_lookup(spark):
    body = artist_body(
        "Alpha", ["Rock", "rock", "Rock"], published="05 Jun 2022, 21:56", mbid="a1"
    )
    responses = [
        found("alpha"),
        artist_response("alpha", body, minute=1),
        unknown("alpha", minute=2),
    ]
    responses.append(
        artist_response("bare", '{"artist":{"tags":"","bio":{"published":"never"}}}')
    )
    assert values(
        lookups.get_latest_found(table(spark, "artist_responses", responses)),
        *ARTIST_COLUMNS
    ) == [
        ("", "", "", [], None),
        (
            "Alpha",
            "a1",
            "https://music.example/Alpha",
            ["Rock", "rock", "Rock"],
            parse_timestamp("2022-06-05 21:56"),
        ),
    ]


def flatten_objects(spark, *objects):
    rows = [(index, DAY, json.dumps(obj)) for index, obj in enumerate(objects)]
    fields_df = flatten.flatten_fields(
        make_df(spark, "id int, day date, raw string", rows)
    )
    (paths,) = flatten.discover_schemas(fields_df, "day")
    return (
        flatten.flatten(fields_df, paths, "lists")
        .orderBy("id")
        .drop("id", "day", "lists")
        .toArrow()
        .to_pylist()
    )


def test_flatten_uses_union_of_all_object_fields(spark):
    first = {"a": {"b": "{}", "c": [1, {"d": None}]}, "empty": {}}
    second = {"a": True, "n": None}
    assert flatten_objects(spark, first, second) == [
        {"a": None, "a.b": "{}", "a.c": '[1,{"d":null}]', "n": None},
        {"a": "true", "a.b": None, "a.c": None, "n": None},
    ]


def test_flatten_preserves_number_format_and_key_order_in_arrays(spark):
    assert flatten_objects(spark, {"n": 7.0, "l": [{"b": 1, "a": 2}]}) == [
        {"n": "7.0", "l": '[{"b":1,"a":2}]'}
    ]


def test_flattens_deeply_nested_object_without_reprocessing_other_rows(
    spark, monkeypatch
):
    def materialize_spy(df, amount):
        materialized_df, total = materialize_with_total(df, amount)
        rows_per_pass.append(materialized_df.count())
        return materialized_df, total

    nested, rows_per_pass = "leaf", []
    for _ in range(100):
        nested = {"k": nested}
    monkeypatch.setattr(flatten, "materialize_with_total", materialize_spy)
    path = ".".join("k" * 100)
    assert flatten_objects(spark, {"a": "{}", **nested}, {"a": 1}) == [
        {"a": "{}", path: "leaf"},
        {"a": "1", path: None},
    ]
    assert rows_per_pass == [2] + [1] * 19


def test_flatten_keeps_first_field_on_path_collision(spark):
    assert flatten_objects(spark, {"a.b": 1, "a": {"b": 2, "c": 3}}) == [
        {"a.b": "1", "a.c": "3"}
    ]


def test_body_with_trailing_content_is_unreadable(spark):
    # These suffixes deliberately make the JSON malformed.
    suffixes = (',"error":8', ',"whole":true}', ",{}", "]", "} ")
    responses = [
        artist_response("Alpha", artist_body() + suffix)
        for suffix in (" \n", *suffixes)
    ]
    parsed_df = lookups.parse_lookups(
        table(spark, "artist_responses", responses)
    ).orderBy("response_id")
    assert in_order(parsed_df, "outcome") == ["found"] + ["unreadable"] * len(suffixes)

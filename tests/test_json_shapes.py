"""Compare Spark JSON parsing with a pure Python reference, with arbitrary value types at any path.

All response bodies are synthetic and deliberately corrupted.
"""

import json
import random

import pytest

from playlog.operators import flatten, lookups, tracks
from playlog.schemas import PLAY_PATHS
from tests.support.builders import (
    artist_response,
    artist_body,
    marker,
    page,
    page_body,
    track,
)
from tests.support.frames import sort_nulls_first, table, values

N_BODIES = 3000
EDGE_CASE_VALUES = (
    None,
    "",
    "text",
    7,
    -2.5,
    7.0,
    False,
    [],
    {},
    [1, [2]],
    [{}],
    [None],
    {"name": {"x": [3]}},
)
ABSENT = object()


def corrupt_value(value, rng: random.Random):
    """Return a copy with a few values randomly dropped or replaced at any depth."""
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(value, dict):
        keys = rng.sample(list(value), len(value))
        return {
            key: corrupt_value(value[key], rng) for key in keys if rng.random() > 0.02
        }
    if isinstance(value, list):
        items = [corrupt_value(item, rng) for item in value]
        return items[0] if items and rng.random() < 0.1 else items
    return value


def generate_corrupt_bodies(valid_body: str) -> list[str]:
    rng = random.Random(0)
    documents = (corrupt_value(json.loads(valid_body), rng) for _ in range(N_BODIES))
    texts = (
        json.dumps(document, indent=rng.choice([None, 1])) for document in documents
    )
    return [
        text[: rng.randrange(len(text))] if rng.random() < 0.1 else text
        for text in texts
    ]


def try_parse_json(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return ABSENT


def get_value_at_path(value, path: str):
    for key in path.split("."):
        value = value.get(key, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def to_text(value) -> str | None:
    if value is None or value is ABSENT:
        return None
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def to_list(value) -> list | None:
    return (
        [value]
        if isinstance(value, dict)
        else value if isinstance(value, list) else None
    )


@pytest.fixture(scope="module")
def pages():
    return [
        page(body)
        for body in generate_corrupt_bodies(
            page_body([marker(), track(loved={"by": {"me": "1"}})])
        )
    ]


@pytest.fixture(scope="module")
def plain_tracks(pages):
    """Return (response_id, track_index, value) for each track, parsed in pure Python."""
    track_lists = (
        (
            row,
            to_list(
                get_value_at_path(try_parse_json(row["body"]), "recenttracks.track")
            ),
        )
        for row in pages
    )
    return [
        (row["response_id"], *item)
        for row, items in track_lists
        for item in enumerate(items or [])
    ]


@pytest.fixture(scope="module")
def spark_tracks(spark, pages):
    return tracks.explode_tracks(
        tracks.split_pages(table(spark, "history_responses", pages))
    )


def extract_play_fields(value) -> list[str]:
    return [
        to_text(get_value_at_path(value, path)) or "" for path in PLAY_PATHS.values()
    ]


@pytest.mark.parametrize("read", [tracks.read_fields, tracks.check_completeness])
def test_track_fields_match_reference(spark_tracks, plain_tracks, read):
    assert values(
        read(spark_tracks), "response_id", "track_index", *PLAY_PATHS, "is_marker"
    ) == [
        (
            *track_key,
            *extract_play_fields(value),
            to_text(get_value_at_path(value, "@attr")) is not None,
        )
        for *track_key, value in plain_tracks
    ]


def test_fully_parsed_page_fields_match_reference(spark, pages, plain_tracks):
    parsed_df = tracks.explode_parsed_tracks(
        tracks.parse_pages(table(spark, "history_responses", pages))
    )
    expected = sort_nulls_first(
        (response_id, *extract_play_fields(value))
        for response_id, _, value in plain_tracks
    )
    assert values(parsed_df, "response_id", *PLAY_PATHS) == expected


def test_track_completeness_matches_reference(spark_tracks, plain_tracks):
    def get_image_url_and_reason(value):
        images = get_value_at_path(value, "image")
        url = (
            get_value_at_path(images[0], "#text")
            if isinstance(images, list) and images
            else ABSENT
        )
        if any(
            get_value_at_path(value, path) is ABSENT for path in PLAY_PATHS.values()
        ):
            reason = "missing_field"
        else:
            reason = (
                "no_image"
                if images == []
                else "missing_field" if url is ABSENT else None
            )
        return to_text(url) or "", reason

    checked_df = tracks.check_completeness(spark_tracks)
    actual = values(checked_df, "response_id", "track_index", "image_url", "reason")
    assert actual == [
        (*track_key, *get_image_url_and_reason(value))
        for *track_key, value in plain_tracks
    ]


def test_flattened_track_fields_match_reference(spark_tracks, plain_tracks):
    def iter_leaves(value, *keys):
        if isinstance(value, dict):
            for key, child in value.items():
                yield from iter_leaves(child, *keys, key)
        elif keys:
            yield ".".join(keys), to_text(value), (
                len(value) if isinstance(value, list) else None
            )

    fields_df = flatten.explode_fields(flatten.flatten_fields(spark_tracks))
    actual = values(
        fields_df,
        "response_id",
        "track_index",
        "field.path",
        "field.text",
        "field.n_items",
    )
    assert actual == sort_nulls_first(
        (*track_key, *leaf)
        for *track_key, value in plain_tracks
        for leaf in iter_leaves(value)
    )


def test_artist_lookups_match_reference(spark):
    def parse_artist(document):
        artist = get_value_at_path(document, "artist")
        is_object = [isinstance(value, dict) for value in (document, artist)]
        text_fields = (
            to_text(get_value_at_path(artist, path)) or ""
            for path in ("name", "url", "bio.content")
        )
        tags = (
            to_text(get_value_at_path(item, "name"))
            for item in to_list(get_value_at_path(artist, "tags.tag")) or []
        )
        return (
            ("unreadable", "unknown", "found")[sum(is_object)],
            *text_fields,
            [tag for tag in tags if tag is not None],
        )

    responses = [
        artist_response("Alpha", body)
        for body in generate_corrupt_bodies(artist_body(tags="abc", story="Once"))
    ]
    columns = (
        "response_id",
        "outcome",
        "artist_name",
        "artist_url",
        "biography",
        "tags",
    )
    actual = values(
        lookups.parse_lookups(table(spark, "artist_responses", responses)), *columns
    )
    assert actual == [
        (row["response_id"], *parse_artist(try_parse_json(row["body"])))
        for row in responses
    ]

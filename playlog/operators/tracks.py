"""Parse JSON pages into tracks and convert tracks to typed plays.

There are two parsing paths. `split_pages` and `explode_tracks` preserve each track's raw JSON for jobs that
quarantine or flatten it. `parse_pages` and `explode_parsed_tracks` omit it and take a third less time.
"""

from functools import reduce
from operator import and_, getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    get,
    posexplode,
    size,
    when,
)

from playlog.functions.json_text import (
    has_path,
    member,
    parse_tracks,
    extract_track_json,
)
from playlog.functions.text import coalesce_to_empty, parse_integer
from playlog.functions.times import to_local_date, parse_time
from playlog.operators.columns import with_columns_no_pushdown
from playlog.operators.responses import get_latest_pages
from playlog.schemas import PLAY_PATHS, TABLES, TRACK_FIELDS, TRACK_FIELDS_WITH_IMAGES


def is_marker(track: Column) -> Column:
    """Return whether a parsed track is a now-playing marker, which usually comes first and has no timestamp."""
    return track["@attr"].isNotNull()


def _extract_play_fields(track: Column) -> dict[str, Column]:
    return {
        column: reduce(getitem, path.split("."), track)
        for column, path in PLAY_PATHS.items()
    }


def play_text_columns(track: Column) -> dict[str, Column]:
    """Return the nine play columns of a parsed track as strings, using ``''`` for missing values."""
    return {
        column: coalesce_to_empty(value)
        for column, value in _extract_play_fields(track).items()
    }


def drop_leading_marker(tracks: Column) -> Column:
    """Drop a page's first parsed track if it is a now-playing marker. Later markers are kept."""
    return when(is_marker(get(tracks, 0)), F.slice(tracks, 2, size(tracks))).otherwise(
        tracks
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``tracks``, parsed from ``body`` using the track schema; null if the body is unreadable."""
    return with_columns_no_pushdown(
        pages, tracks=parse_tracks(col("body"), TRACK_FIELDS)
    )


def explode_parsed_tracks(pages: DataFrame) -> DataFrame:
    """Explode the output of `parse_pages` into one row per track, with its `play_text_columns`."""
    tracks = pages.withColumn("track", explode("tracks"))
    return tracks.withColumns(play_text_columns(col("track"))).drop(
        "body", "tracks", "track"
    )


def split_pages(pages: DataFrame) -> DataFrame:
    """Add ``tracks``, the raw JSON of each track in ``body``; null if the body is unreadable."""
    return with_columns_no_pushdown(pages, tracks=extract_track_json(col("body")))


def explode_tracks(pages: DataFrame) -> DataFrame:
    """Explode the output of `split_pages` into one row per track, with ``track_index`` and ``raw`` JSON."""
    return pages.select("*", posexplode("tracks").alias("track_index", "raw")).drop(
        "body", "tracks"
    )


def _parse_raw(tracks: DataFrame, fields: str) -> DataFrame:
    track = col("track")
    parsed = with_columns_no_pushdown(
        tracks, track=from_json("raw", f"struct<{fields}>")
    )
    return parsed.withColumns(
        {**play_text_columns(track), "is_marker": is_marker(track)}
    )


def read_fields(tracks: DataFrame) -> DataFrame:
    """Parse each ``raw`` track and add its `play_text_columns` and ``is_marker``."""
    return _parse_raw(tracks, TRACK_FIELDS).drop("track")


def cast_play_columns(df: DataFrame) -> DataFrame:
    """Cast string play columns to their target types and add a rejection ``reason`` (null for valid rows).

    The unparsed timestamp is preserved in ``time_text``.
    """
    typed = with_columns_no_pushdown(
        df,
        time_text=col("dt_listen"),
        dt_listen=parse_time(col("dt_listen")),
        streamable=parse_integer(col("streamable"), "smallint"),
    )
    return typed.withColumn(
        "reason",
        when(col("time_text") == "", "undated")
        .when(col("dt_listen").isNull(), "bad_time")
        .when(col("streamable").isNull(), "bad_streamable"),
    )


def _validate_window(typed: DataFrame) -> DataFrame:
    """Reject plays outside ``window_day``, since the service returns a midnight play for both adjacent days."""
    window_reason = when(
        to_local_date(col("dt_listen")) != col("window_day"), "outside_window"
    )
    return typed.withColumn("reason", coalesce("reason", window_reason))


def validate_tracks(pages: DataFrame) -> DataFrame:
    """Validate the output of `split_pages`, returning one typed row per track with any rejection ``reason``."""
    return _validate_window(cast_play_columns(read_fields(explode_tracks(pages))))


def validate_pages(pages: DataFrame) -> DataFrame:
    """Apply `validate_tracks` to each page body. An unreadable body yields one row with a null ``track_index``.

    ``raw`` is populated only for rejected rows.
    """
    split = split_pages(pages).withColumns(
        {
            "unreadable": col("tracks").isNull(),
            "tracks": coalesce("tracks", array("body")),
        }
    )
    reason = when(col("unreadable"), "unreadable").otherwise(col("reason"))
    result_cols = {
        "reason": reason,
        "raw": when(reason.isNotNull(), col("raw")),
        "track_index": when(~col("unreadable"), col("track_index")),
    }
    return validate_tracks(split).withColumns(result_cols).drop("unreadable")


def select_valid_plays(validated: DataFrame) -> DataFrame:
    """Return rows that passed validation, projected to the staging table's columns."""
    return validated.filter(col("reason").isNull()).select(*TABLES["plays_stage"])


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return rows that have a rejection reason."""
    return validated.filter(col("reason").isNotNull())


def extract_plays_from_pages(pages: DataFrame) -> DataFrame:
    """Extract valid, typed plays from the output of `parse_pages`."""
    return select_valid_plays(
        _validate_window(cast_play_columns(explode_parsed_tracks(pages)))
    )


def extract_plays_from_responses(responses: DataFrame) -> DataFrame:
    """Extract valid, typed plays from the latest successful response for each page."""
    return extract_plays_from_pages(parse_pages(get_latest_pages(responses)))


def check_completeness(tracks: DataFrame) -> DataFrame:
    """Add the columns of `read_fields`, ``image_url``, and a ``reason`` if a key or the image is missing.

    A key with a JSON null value counts as present. The parsed struct cannot distinguish that from a missing
    key, so the few tracks with a null value are rechecked key by key against the raw JSON.
    """
    raw, track = col("raw"), col("track")
    image_url = get(track["image"], 0)["#text"]
    all_non_null = reduce(
        and_,
        (
            value.isNotNull()
            for value in (*_extract_play_fields(track).values(), image_url)
        ),
    )
    images = from_json(member(raw, "image"), "array<string>")
    reason = (
        when(all_non_null, None)
        .when(
            ~reduce(and_, (has_path(raw, path) for path in PLAY_PATHS.values())),
            "missing_field",
        )
        .when(array_size(images) == 0, "no_image")
        .when(~has_path(get(images, 0), "#text"), "missing_field")
    )
    image_text = coalesce_to_empty(coalesce(image_url, member(get(images, 0), "#text")))
    parsed = _parse_raw(tracks, TRACK_FIELDS_WITH_IMAGES)
    return with_columns_no_pushdown(parsed, image_url=image_text, reason=reason).drop(
        "track"
    )

"""Builders for rows and response bodies with sensible defaults. All names and URLs are synthetic."""

import hashlib
import itertools
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from playlog.schemas import ARTIST_IDENTITY_COLUMNS, PLAY_COLUMNS

DAY = date(2024, 3, 31)
NOW = datetime(2024, 4, 2, 12, tzinfo=UTC)
EARLIER = NOW - timedelta(days=1)

_response_ids = itertools.count(1)


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO string as a wall-clock timestamp, or return None if it is empty or missing."""
    return datetime.fromisoformat(text) if text else None


def compute_content_hash(row: dict, columns: Sequence[str]) -> str | None:
    """Return the MD5 of the concatenated column values, or None if any value is null."""
    parts = [row[column] for column in columns]
    return (
        None
        if None in parts
        else hashlib.md5("".join(map(str, parts)).encode()).hexdigest()
    )


def omit_keys(members: dict, *keys: str) -> dict:
    return {key: value for key, value in members.items() if key not in keys}


def play(
    song="One", time="2024-03-31 10:00", artist="Alpha", user="ann", **overrides
) -> dict:
    """Build a row for the play history table or its staging table."""
    row = {
        "user_name": user,
        "artist_mbid": "",
        "artist_name": artist,
        "streamable": 0,
        "mbid": "",
        "album_mbid": "",
        "album_name": "First",
        "song_name": song,
        "song_url": "https://music.example/song",
        "dt_listen": time if isinstance(time, datetime) else parse_timestamp(time),
        "dt_insert": EARLIER,
        **overrides,
    }
    return {"surrogate_key": compute_content_hash(row, PLAY_COLUMNS), **row}


def artist(name="Alpha", tags=(), published=None, **overrides) -> dict:
    """Build a row for the artist table or its staging table."""
    row = {
        "artist_name": name,
        "artist_mbid": "",
        "artist_url": f"https://music.example/{name}",
        "tags": list(tags),
        "dt_published": parse_timestamp(published),
        "dt_insert": EARLIER,
        **overrides,
    }
    return {"surrogate_key": compute_content_hash(row, ARTIST_IDENTITY_COLUMNS), **row}


def track(song="One", time="31 Mar 2024, 10:00", by="Alpha", **members) -> dict:
    """Build a JSON track object that parses to the equivalent `play` row."""
    return {
        "artist": {"mbid": "", "#text": by},
        "streamable": "0",
        "image": [
            {"size": "small", "#text": "small.png"},
            {"size": "large", "#text": "large.png"},
        ],
        "mbid": "",
        "album": {"mbid": "", "#text": "First"},
        "name": song,
        "url": "https://music.example/song",
        **({"date": {"uts": "0", "#text": time}} if time is not None else {}),
        **members,
    }


def marker(song="Playing", time=None) -> dict:
    """Build a track flagged as now playing at request time."""
    return {**track(song, time), "@attr": {"nowplaying": "true"}}


def page_body(tracks, total_pages="1", number="1", **json_options) -> str:
    pagination = {"totalPages": total_pages, "page": number}
    return json.dumps(
        {"recenttracks": {"track": tracks, "@attr": pagination}}, **json_options
    )


def artist_body(
    name="Alpha", tags=(), similar=(), published=None, story="", **members
) -> str:
    """Build a response body that parses to the `artist` row with the same name and tags."""
    payload = {
        "name": name,
        "url": f"https://music.example/{name}",
        "tags": {"tag": [{"name": tag} for tag in tags]},
        "similar": {"artist": [{"name": similar_name} for similar_name in similar]},
        "bio": {"published": published, "content": story},
        **members,
    }
    return json.dumps({"artist": payload})


def _response(body: str | None, status: int | None, minute: int) -> dict:
    fetched_at = EARLIER + timedelta(minutes=minute)
    return {
        "response_id": next(_response_ids),
        "fetched_at": fetched_at,
        "status": status,
        "body": body,
    }


def page(content, user="ann", day=DAY, number=1, status=200, minute=0) -> dict:
    """Build a history response row from tracks or a raw response body."""
    body = (
        content if content is None or isinstance(content, str) else page_body(content)
    )
    return {
        **_response(body, status, minute),
        "user_name": user,
        "window_day": day,
        "page": number,
    }


def artist_response(name: str, body: str | None, status=200, minute=0) -> dict:
    """Build an artist response row with the given body."""
    return {**_response(body, status, minute), "requested_name": name}


def found(name: str, minute=0, **details) -> dict:
    """Build a successful response row for the requested artist."""
    return artist_response(name, artist_body(name, **details), minute=minute)


def unknown(name: str, minute=0) -> dict:
    """Build a response row with the API's artist-not-found error."""
    return artist_response(
        name, json.dumps({"error": 6, "message": "No such artist"}), minute=minute
    )

"""Generate small tables made up mostly of edge cases. All data, including malformed text, is synthetic.

Values are sampled from short lists so that duplicates, ties and boundary cases are common.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from playlog.schemas import PLAY_PATHS
from tests.support import builders
from tests.support.builders import omit_keys
from tests.support.frames import add_parquet_file

USERS = ("ann", "Ann", "bob", "", "ゆき", "gone")
NAMES = (
    "Alpha",
    "Alpha",
    "alpha",
    " Alpha",
    'Бета, "B"',
    "é",
    "é",
    "ab",
    "a",
    "🎸",
    "Ａ",
    "",
)
TITLES = (
    "One",
    "One",
    "null",
    " padded ",
    "a,b",
    'a "b"',
    "a\nb",
    "c\r\nd\r",
    "back\\",
    "[]",
    "{}",
    "",
)
TAGS = ("rock", "Rock", " rock ", "джаз", "lo-fi", "pop", "")
DAYS = (
    date(2024, 3, 18),
    date(2024, 3, 24),
    date(2024, 3, 25),
    date(2024, 3, 30),
    date(2024, 3, 31),
)
# A year boundary, a leap day, and the DST transition (02:00 to 03:00) in the test session's time zone.
OLD_DAYS = (date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29), date(2024, 3, 10))
TIMES_OF_DAY = (
    "00:00",
    "00:30",
    "01:01",
    "02:30",
    "02:59",
    "03:00",
    "16:59",
    "17:00",
    "19:00",
    "23:30",
    "23:59",
)
MALFORMED_BODIES = (
    None,
    "",
    " ",
    "<html>Back soon</html>",
    '{"error":8}',
    "[]",
    "null",
    "7",
    "{'artist':{}}",
)


class EdgeCaseTableGenerator:
    """Generates all input tables from a single random seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def write(self, folder: Path) -> str:
        """Write each table as two Parquet files and return the folder path."""
        artists_by_key = {
            row["surrogate_key"]: row for row in (self._artist() for _ in range(40))
        }
        tables = {
            "listeners": [self._listener(user) for user in (*USERS[:-1], "silent")],
            "history_responses": [self._history_response() for _ in range(150)],
            "export_runs": [self._export_run(run_id) for run_id in range(60)],
            "flat_files": [self._flat_file(file_id) for file_id in range(30)],
            "artist_responses": [self._artist_response() for _ in range(120)],
            "plays": [self._play() for _ in range(600)],
            "plays_stage": [self._play() for _ in range(300)],
            "artists": list(artists_by_key.values()),
            "artists_stage": [
                {**self._artist(), "dt_insert": self._instant()} for _ in range(60)
            ],
        }
        for name in ("plays", "plays_stage", "artists_stage"):
            tables[name] += self._random.sample(tables[name], 20)
        tables["plays_stage"] += self._random.sample(tables["plays"], 100)
        tables["refetch_responses"] = [self._history_response() for _ in range(150)]
        tables["export_responses"] = [
            self._export_response(run) for run in tables["export_runs"] * 4
        ]
        for name, rows in tables.items():
            add_parquet_file(folder, name, rows[::2])
            add_parquet_file(folder, name, rows[1::2])
        return str(folder)

    def _one_of(self, *options):
        return self._random.choice(options)

    def _rarely(self, default, *edge_cases):
        return self._one_of(*edge_cases) if self._random.random() < 0.1 else default

    def _some_of(self, options, max_size: int) -> list:
        return self._random.choices(options, k=self._random.randint(0, max_size))

    def _wall_time(self, day: date | None = None) -> datetime:
        day = day or self._one_of(*DAYS, *OLD_DAYS)
        return datetime.combine(day, time.fromisoformat(self._one_of(*TIMES_OF_DAY)))

    def _instant(self) -> datetime:
        return self._wall_time().replace(tzinfo=UTC)

    def _status(self) -> int | None:
        return self._one_of(200, 200, 200, 200, 200, 503, None)

    def _damaged(self, payload: dict) -> dict:
        """Return the payload, occasionally with one key dropped or its value replaced by another type."""
        key = self._one_of(*payload)
        mistyped_payload = {**payload, key: self._one_of(None, "", "text", 5, True, {})}
        return self._one_of(
            payload, payload, payload, omit_keys(payload, key), mistyped_payload
        )

    def _body(self, payload: dict) -> str | None:
        text = json.dumps(
            payload,
            indent=self._rarely(None, 2),
            ensure_ascii=self._one_of(True, False),
        )
        malformed_variants = (
            text[:-1],
            text[: len(text) // 2],
            text + ("}" if len(text) % 2 else ',"error":8'),
        )
        return self._rarely(self._rarely(text, *malformed_variants), *MALFORMED_BODIES)

    def _listener(self, user: str) -> dict:
        first_day = self._one_of(None, *DAYS[:3], date(2024, 4, 1))
        return {
            "user_name": user,
            "first_day": first_day,
            "utc_offset_hours": self._one_of(None, -11, 0, 14),
        }

    def _play(self) -> dict:
        null_overrides = self._rarely({}, *({column: None} for column in PLAY_PATHS))
        overrides = {
            "artist_mbid": self._rarely("", "a", "id-1"),
            "album_name": self._rarely("First", ""),
        }
        row = builders.play(
            self._one_of("One", self._one_of(*TITLES)),
            self._wall_time(),
            self._one_of(*NAMES),
            self._one_of(*USERS),
            **(overrides | null_overrides),
        )
        stored_key = self._rarely(row["surrogate_key"], "outdated", None)
        inserted_at = self._rarely(self._instant(), None, builders.NOW)
        return {**row, "surrogate_key": stored_key, "dt_insert": inserted_at}

    def _artist(self) -> dict:
        name = self._one_of(*NAMES[2:])
        return builders.artist(
            name,
            self._some_of((*TAGS, None), 4),
            self._one_of(None, "2020-01-01 00:00:00.000001", "2024-03-10 02:30"),
            artist_mbid=self._one_of("", "", "", "b", "id-1"),
            artist_url=self._one_of(f"https://music.example/{name}", ""),
            dt_insert=self._rarely(self._instant(), None),
        )

    def _time_text(self, day: date) -> str:
        text = f"{self._wall_time(day):%d %b %Y, %H:%M}"
        next_midnight = f"{day + timedelta(days=1):%d %b %Y}, 00:00"
        variants = (text.upper(), text.replace(",", ""), next_midnight)
        return self._rarely(
            self._rarely(text, *variants), "", "31 Feb 2024, 10:00", f" {text}", "soon"
        )

    def _track(self, day: date) -> dict:
        song = self._one_of("One", self._one_of(*TITLES, 1979, True))
        payload = builders.track(song, self._time_text(day), self._one_of(*NAMES))
        payload["streamable"] = self._rarely("0", " +1 ", 1, "", "n/a", "40000", "1.5")
        payload["image"] = self._rarely(
            payload["image"], [], [{"size": "small"}], [{"#text": None}]
        )
        payload["album"] = self._rarely(
            payload["album"], {"mbid": None, "#text": None}, {"mbid": ""}
        )
        extra_fields = self._rarely(
            {},
            {"Name": "x"},
            {"loved": {"by": {"me": False, "all": []}}},
            {"a b,`c": "d"},
        )
        now_playing_attr = self._one_of(
            {}, {}, {}, {"@attr": self._one_of({"nowplaying": "true"}, {}, None)}
        )
        return {**self._damaged(payload), **extra_fields, **now_playing_attr}

    def _page_body(self, day: date) -> str | None:
        tracks = [self._track(day) for _ in range(self._random.randint(0, 6))]
        track_field = self._rarely(
            tracks + tracks[: self._rarely(0, 2)], self._track(day), {}, None, "none"
        )
        pagination = {"totalPages": self._one_of("0", "1", "2", 3, "many", None)}
        return self._body(
            {
                "recenttracks": {
                    "track": track_field,
                    "@attr": self._rarely(pagination, "none"),
                }
            }
        )

    def _history_response(self) -> dict:
        day = self._one_of(*DAYS)
        page_number = self._one_of(1, 1, 1, 2, 3)
        user = self._one_of(*USERS)
        minute = self._one_of(0, 1, 2)
        return builders.page(
            self._page_body(day), user, day, page_number, self._status(), minute
        )

    def _export_run(self, run_id: int) -> dict:
        logical_time = self._wall_time(self._one_of(*DAYS)) + timedelta(
            seconds=self._rarely(0, 0.5)
        )
        run = {
            "run_id": run_id,
            "user_name": self._one_of(*USERS),
            "logical_time": logical_time,
        }
        return {
            **run,
            "status": self._status(),
            "body": self._page_body(logical_time.date()),
        }

    def _export_response(self, run: dict) -> dict:
        to_epoch = int(run["logical_time"].replace(tzinfo=UTC).timestamp())
        body = self._page_body(run["logical_time"].date())
        page_number = self._one_of(1, 1, 2, 3)
        response = builders.page(
            body, run["user_name"], number=page_number, status=self._status()
        )
        return {**response, "from_epoch": to_epoch - 86_400, "to_epoch": to_epoch}

    def _flat_file(self, file_id: int) -> dict:
        header = self._random.sample(
            [*PLAY_PATHS.values(), "image"], self._rarely(10, 9, 8)
        )
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, ["", *header], lineterminator=self._one_of("\n", "\r\n")
        )
        writer.writeheader()
        for index in range(self._random.randint(0, 5)):
            typed_fields = {
                "streamable": self._rarely("0", "", "-1"),
                "date.#text": self._time_text(DAYS[0]),
            }
            writer.writerow(
                {
                    "": index,
                    **{
                        path: typed_fields.get(path, self._one_of(*TITLES))
                        for path in header
                    },
                }
            )
        file_metadata = {
            "file_id": file_id,
            "user_name": self._one_of(*USERS),
            "file_name": "plays_240318.csv",
        }
        return {
            **file_metadata,
            "csv_text": self._rarely(buffer.getvalue(), "", '""\n'),
        }

    def _named_items(self, names) -> list | dict:
        malformed_items = ({"name": None}, {"name": 80}, {})
        items = [
            self._rarely({"name": name}, *malformed_items)
            for name in self._some_of(names, 3)
        ]
        return self._rarely(items, {"name": self._one_of(*names)})

    def _artist_response(self) -> dict:
        requested_name = self._one_of(*NAMES[:-3], "", "unplayed")
        name = self._rarely(requested_name, "Alpha")
        published = self._one_of("1 Jan 2020, 00:00", "10 Mar 2024, 02:30", "never")
        payload = {
            "name": name,
            "mbid": self._rarely("", "b"),
            "url": f"https://music.example/{name}",
            "image": self._rarely([{"#text": "small.png"}], [], {"#text": "only.png"}),
            "stats": {"listeners": self._one_of("12", 12)},
            "tags": {"tag": self._named_items(TAGS)},
            "similar": {"artist": self._named_items((*NAMES, "unlisted"))},
            "bio": {
                "published": published,
                "content": f"<p>{self._one_of(*TITLES)}</p>",
            },
        }
        body = self._body(
            {
                "artist": self._rarely(
                    self._damaged(payload), {}, None, "Alpha", [payload]
                )
            }
        )
        return {
            **builders.artist_response(requested_name, body, self._status()),
            "fetched_at": self._instant(),
        }

"""Tests for API extraction and for landing responses in the raw archive."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq

from playlog.operators.windows import daily_windows
from playlog.plans import extract, load_plays
from playlog.sources import raw_archive, transport
from tests.support.builders import (
    DAY,
    NOW,
    artist_body,
    parse_timestamp,
    page,
    page_body,
    track,
)
from tests.support.frames import make_df, table, values
from tests.support.stub_service import API_KEY, StubService

DAY_BEFORE = date(2024, 3, 30)


def days(spark, *users):
    return make_df(
        spark, "user_name string, window_day date", [(user, DAY) for user in users]
    )


def test_daily_windows_start_at_each_listeners_first_day(spark):
    first_days = {"ann": date(2018, 1, 2), "default": None, "future": date(2018, 1, 3)}
    listeners = make_df(spark, "user_name string, first_day date", first_days.items())
    assert values(daily_windows(listeners, date(2018, 1, 2))) == [
        (
            "ann",
            date(2018, 1, 2),
            1_514_851_200,
            1_514_937_600,
            "180102",
            date(2018, 1, 4),
        ),
        (
            "default",
            date(2018, 1, 1),
            1_514_764_800,
            1_514_851_200,
            "180101",
            date(2018, 1, 3),
        ),
        (
            "default",
            date(2018, 1, 2),
            1_514_851_200,
            1_514_937_600,
            "180102",
            date(2018, 1, 4),
        ),
    ]


def test_fetches_all_pages_with_retries_and_continues_after_failures(spark, tmp_path):
    page_1 = page_body([track("Первая")], "3", ensure_ascii=False)
    page_3 = page_body([track("Third")], "3")
    stub_responses = {
        ("ann", 1): [(None, ""), (503, "busy"), (200, page_1)],
        ("ann", 2): [(500, "")] * 4 + [(200, "too late")],
        ("ann", 3): [(200, page_3)],
        ("bob", 1): [(200, "<html>")],
    }
    stub = StubService(tmp_path, stub_responses)
    archive = str(tmp_path / "raw")
    responses = extract.extract_history(
        stub.service, days(spark, "ann", "bob"), archive
    )
    assert values(responses, "user_name", "page", "attempts", "status") == [
        ("ann", 1, 3, 200),
        ("ann", 2, 4, 500),
        ("ann", 3, 1, 200),
        ("bob", 1, 1, 200),
    ]
    assert values(
        raw_archive.scan_days(spark, archive), "user_name", "page", "body"
    ) == [
        ("ann", 1, page_1),
        ("ann", 3, page_3),
        ("bob", 1, "<html>"),
    ]
    assert len(stub.requests()) == 3 + 4 + 1 + 1


def test_requests_include_window_and_api_key_but_key_is_not_persisted(spark, tmp_path):
    stub = StubService(
        tmp_path, {("a&b é", 1): [(200, page_body([]))], ("slow", 1): [(None, "")] * 4}
    )
    responses = extract.extract_history(
        stub.service, days(spark, "a&b é", "slow"), str(tmp_path / "raw")
    )
    (request,) = (request for request in stub.requests() if request["user"] == "a&b é")
    expected = {
        "method": "user.getrecenttracks",
        "format": "json",
        "limit": "200",
        "api_key": API_KEY,
    }
    assert (
        request.items()
        >= {**expected, "from": "1711843200", "to": "1711929600"}.items()
    )
    assert API_KEY not in repr(
        (stub.service, values(responses), pq.read_table(tmp_path / "raw").to_pylist())
    )


def test_artist_lookups_respect_max_concurrency(spark, tmp_path):
    stub_responses = {f"Artist {i}": [(200, artist_body())] for i in range(30)}
    stub = StubService(tmp_path, stub_responses, max_concurrency=2, lookup_user="ann")
    archive = str(tmp_path / "raw")
    names = make_df(spark, "requested_name string", zip(stub_responses))
    extract.extract_artists(stub.service, names, archive)
    requests = stub.requests()
    assert sorted(request["artist"] for request in requests) == sorted(stub_responses)
    assert {request["task"] for request in requests} == {0, 1}
    assert (
        requests[0].items()
        >= {"method": "artist.getinfo", "lang": "ru", "username": "ann"}.items()
    )
    assert values(raw_archive.scan_lookups(spark, archive), "requested_name") == sorted(
        stub_responses
    )


def test_requests_per_task_stay_near_configured_limit(spark, tmp_path):
    stub_responses = {f"Artist {i}": [(200, artist_body())] for i in range(120)}
    stub = StubService(
        tmp_path, stub_responses, max_concurrency=2, requests_per_task=15
    )
    responses = stub.service.artist_info(
        make_df(spark, "requested_name string", zip(stub_responses))
    )
    assert (
        values(responses, "requested_name")
        == values(responses, "requested_name")
        == sorted(stub_responses)
    )
    requests_per_task = Counter(
        (request["stage"], request["task"]) for request in stub.requests()
    )
    assert requests_per_task.total() == 120 and max(requests_per_task.values()) < 30
    assert {task for _, task in requests_per_task} == {0, 1}


def test_pagination_covers_all_pages_across_strides(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extract, "PAGES_PER_STRIDE", 3)
    stub = StubService(
        tmp_path, {("ann", 1): [(200, page_body([], "8"))]}, max_attempts=1
    )
    assert values(extract.fetch_days(stub.service, days(spark, "ann")), "page") == list(
        range(1, 9)
    )


def test_failed_requests_share_one_delay_per_retry_round(monkeypatch):
    def send(request, attempt):
        return {"status": 200 if attempt == request["succeeds_on"] else 503}

    sleep_calls = []
    monkeypatch.setattr(transport.time, "sleep", sleep_calls.append)
    requests = [{"succeeds_on": attempt} for attempt in (1, 3, 2, 3)]
    responses = transport.send_with_retries(
        send, requests, max_attempts=4, retry_delay=10
    )
    assert [response["attempts"] for response in responses] == [1, 3, 2, 3]
    assert sleep_calls == [10, 10]


def test_export_run_requests_24_hours_before_logical_time(spark, tmp_path):
    stub = StubService(tmp_path, {("ann", 1): [(200, "body")]})
    run = {
        "run_id": 1,
        "user_name": "ann",
        "logical_time": parse_timestamp("1970-01-02 00:10"),
    }
    runs = table(spark, "export_runs", [run])
    assert values(
        extract.fetch_trailing_days(stub.service, runs), "run_id", "body"
    ) == [(1, "body")]
    assert [(request["from"], request["to"]) for request in stub.requests()] == [
        ("600", "87000")
    ]


def test_rerun_overwrites_only_its_partitions_and_refetch_upserts_pages(
    spark, tmp_path
):
    def overwrite_partitions(*responses):
        raw_archive.overwrite_day_partitions(
            table(spark, "history_responses", responses), archive
        )

    archive = str(tmp_path / "raw")
    overwrite_partitions(
        page("other day", day=DAY_BEFORE), page("replaced"), page("dropped", "eve")
    )
    overwrite_partitions(page("ann\r\n"), page("", "bob"))
    assert values(raw_archive.scan_days(spark, archive), "body") == [
        "",
        "ann\r\n",
        "other day",
    ]

    upserted = raw_archive.upsert_pages(
        table(spark, "history_responses", [page("bob again", "bob")]), archive
    )
    assert values(upserted, "body") == ["bob again"]
    assert values(raw_archive.scan_days(spark, archive), "body") == [
        "ann\r\n",
        "bob again",
        "other day",
    ]


def test_backfill_fetches_only_days_missing_from_archive(spark, tmp_path):
    first_day = date(2024, 3, 29)
    archive = str(tmp_path / "raw")
    raw_archive.overwrite_day_partitions(
        table(spark, "history_responses", [page("landed", day=DAY_BEFORE)]), archive
    )
    windows = daily_windows(
        table(spark, "listeners", [{"user_name": "ann", "first_day": first_day}]), DAY
    )
    stub = StubService(tmp_path, {("ann", 1): [(200, "fetched")]})
    assert extract.extract_missing_days(
        stub.service, windows, archive, days_per_step=1
    ) == [first_day, DAY]
    assert extract.extract_missing_days(stub.service, windows, archive) == []
    assert values(raw_archive.scan_days(spark, archive), "body") == [
        "fetched",
        "fetched",
        "landed",
    ]


def test_scan_days_lists_only_requested_partitions(spark, tmp_path):
    responses = table(
        spark, "history_responses", [page("wanted"), page("other", day=DAY_BEFORE)]
    )
    raw_archive.overwrite_day_partitions(responses, str(tmp_path))
    result = raw_archive.scan_days(spark, str(tmp_path), [DAY, date(2020, 1, 1)])
    assert values(result, "window_day", "body") == [(DAY, "wanted")]
    assert all(f"window_day={DAY}" in path for path in result.inputFiles())
    assert raw_archive.scan_days(spark, str(tmp_path / "never written")).isEmpty()


def test_scan_json_files_parses_day_from_file_name(spark, tmp_path):
    file_contents = {
        "ann/raw_240331.json": '{\r\n "я": 1}\n',
        "a b/raw_240330.json": "{}",
        "ann/notes.json": "{}",
    }
    for name, content in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    columns = ("user_name", "window_day", "body")
    expected = [("a b", DAY_BEFORE, "{}"), ("ann", DAY, '{\r\n "я": 1}\n')]
    assert (
        values(raw_archive.scan_json_files(spark, str(tmp_path)), *columns) == expected
    )
    assert (
        values(raw_archive.scan_json_files(spark, str(tmp_path), [DAY]), *columns)
        == expected[1:]
    )


def test_loads_all_valid_json_pages_and_quarantines_malformed_page(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "loose/ann"
    folder.mkdir(parents=True)
    for page_number in "12":
        (folder / f"p{page_number}_240331.json").write_text(
            page_body([track(page_number)], "3", page_number)
        )
    # This file is intentionally truncated.
    (folder / "p3_240331.json").write_text('{"recenttracks":')
    appended = load_plays.load_responses(
        warehouse, raw_archive.scan_json_files(spark, str(folder)), NOW
    )
    assert values(appended, "song_name") == ["1", "2"]
    assert values(warehouse.quarantine.read("history"), "reason") == ["unreadable"]

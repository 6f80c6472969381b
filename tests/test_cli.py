"""End-to-end tests for the CLI, from extraction to reporting."""

from functools import partial
from pathlib import Path

import pytest

from playlog import cli
from playlog.sources.scratch import get_checkpoint_folder
from playlog.sources.service import HttpService
from tests.support.builders import (
    artist,
    artist_body,
    marker,
    page,
    page_body,
    play,
    track,
)
from tests.support.frames import add_parquet_file, values
from tests.support.stub_service import API_KEY, StubService


@pytest.fixture
def run(spark, warehouse):
    """Return a helper that runs a CLI command against the test warehouse."""

    def run_command(*args):
        warehouse_args = (
            "--warehouse",
            warehouse.root,
            "--namespace",
            warehouse.namespace,
        )
        cli.main([*map(str, args), *warehouse_args], spark)

    return run_command


@pytest.fixture
def serve(tmp_path, monkeypatch):
    """Return a helper that stubs the HTTP service and returns the CLI arguments pointing to the stub."""

    def install_stub(stub_responses):
        stub = StubService(tmp_path, stub_responses).service
        service_factory = partial(
            HttpService, new_session=stub.new_session, retry_delay=0
        )
        monkeypatch.setattr(cli, "HttpService", service_factory)
        monkeypatch.setenv(cli.API_KEY_VARIABLE, API_KEY)
        return "--url", stub.url

    return install_stub


@pytest.fixture
def listeners(tmp_path):
    add_parquet_file(
        tmp_path, "listeners", [{"user_name": "ann"}, {"user_name": "bob"}]
    )
    return "--listeners", tmp_path / "listeners.parquet"


def test_daily_run_populates_reports_and_cleans_up_checkpoints(
    spark, run, serve, listeners, capsys
):
    checkpoints_before = set(Path(get_checkpoint_folder(spark)).iterdir())
    service_args = serve(
        {
            ("ann", 1): [(200, page_body([track()]))],
            "Alpha": [(200, artist_body(tags=["rock"]))],
        }
    )
    run("daily", *service_args, *listeners, "--day", "2024-03-31")
    run("report", "latest-plays")
    assert "Alpha :: First :: One" in capsys.readouterr().out
    run(
        "sql",
        "SELECT artist_name, tags, (SELECT count(*) FROM unsaved_plays) AS n FROM artists",
    )
    assert "|Alpha      |[rock]|0  |" in capsys.readouterr().out
    assert set(Path(get_checkpoint_folder(spark)).iterdir()) == checkpoints_before


def test_backfill_is_fetched_loaded_repaired_and_exported(
    warehouse, run, serve, listeners, tmp_path
):
    date_args = ("--first-day", "2024-03-31", "--last-day", "2024-03-31")
    run(
        "fetch",
        *serve({("ann", 1): [(200, page_body([track("One")]))]}),
        *listeners,
        *date_args,
    )
    run(
        "catch-up",
        "--artists-url",
        serve({"Alpha": [(200, artist_body(tags=["rock"]))]})[1],
    )
    assert values(warehouse.read("artists"), "tags") == [["rock"]]
    run("catch-up")
    refetch_responses = {
        (user, 1): [(200, page_body([track("Two")]))] for user in ("ann", "bob")
    }
    run("refetch", *serve(refetch_responses), *listeners, *date_args)
    run("backfill-artists", *serve({"Alpha": [(200, artist_body())]}))
    assert values(warehouse.read("plays"), "user_name", "song_name") == [
        ("ann", "One"),
        ("bob", "Two"),
    ]
    assert values(warehouse.read("artists"), "artist_name") == ["Alpha"]

    for command in ("export-plays", "export-flat"):
        run(command, tmp_path / command, "--days", "2024-03-31")
        assert (
            warehouse.spark.read.csv(str(tmp_path / command), header=True).count() == 2
        )


def test_backfill_runs_full_pipeline_and_passes_lookup_user(
    warehouse, run, serve, listeners, tmp_path
):
    service_args = serve(
        {
            ("ann", 1): [(200, page_body([track()]))],
            "Alpha": [(200, artist_body(tags=["rock"]))],
        }
    )
    date_args = ("--first-day", "2024-03-31", "--last-day", "2024-03-31")
    run("backfill", *service_args, *listeners, *date_args, "--lookup-user", "ann")
    assert values(warehouse.read("artists"), "artist_name", "tags") == [
        ("Alpha", ["rock"])
    ]
    assert [
        request["username"]
        for request in StubService(tmp_path, {}).requests()
        if "artist" in request
    ] == ["ann"]


def test_adopted_table_supports_file_loads_and_maintenance(
    warehouse, run, tmp_path, capsys
):
    add_parquet_file(tmp_path, "plays", [play("Adopted", surrogate_key="outdated")])
    input_folder = tmp_path / "loose/bob"
    input_folder.mkdir(parents=True)
    (input_folder / "raw_240331.json").write_text(page_body([track("From JSON")]))
    (input_folder / "plays_240331.csv").write_text(
        "name,streamable,date.#text\nFrom CSV,0,31 Mar 2024 10:00\n"
    )

    run("adopt", "plays", tmp_path / "plays.parquet")
    run("load-json", input_folder.parent)
    run("load-csv", input_folder, "--user", "eve")
    run("rekey")
    assert "outdated" in capsys.readouterr().out
    run("compact")
    run("superseded", "plays")
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert values(warehouse.read("plays"), "user_name", "song_name") == [
        ("ann", "Adopted"),
        ("bob", "From JSON"),
        ("eve", "From CSV"),
    ]


def test_erases_closed_accounts_and_prints_superseded_folder(
    warehouse, run, listeners, tmp_path, capsys
):
    add_parquet_file(tmp_path, "plays", [play(), {**play(), "user_name": "gone"}])
    run("adopt", "plays", tmp_path / "plays.parquet")
    old_folder = warehouse.versions("plays").current().folder
    run("erase-closed", *listeners)
    assert values(warehouse.read("plays"), "user_name") == ["ann"]
    assert capsys.readouterr().out.splitlines() == [old_folder]


def test_landing_files_are_ingested(warehouse, run, serve, tmp_path):
    add_parquet_file(tmp_path, "history_responses", [page([track()])])
    run(
        "ingest",
        tmp_path / "history_responses.parquet",
        *serve({"Alpha": [(200, artist_body())]}),
    )
    assert values(warehouse.read("plays"), "song_name") == ["One"]
    assert values(warehouse.read("artists"), "artist_name") == ["Alpha"]


def test_trailing_day_is_fetched_and_exported_in_one_command(
    spark, run, serve, listeners, tmp_path
):
    service_args = serve({("ann", 1): [(200, page_body([marker(), track()]))]})
    run(
        "export-trailing-day",
        tmp_path / "export",
        *service_args,
        *listeners,
        "--until",
        "2024-04-01 09:00",
    )
    exported = spark.read.csv(str(tmp_path / "export/file_stamp=20240401"), header=True)
    assert values(exported, "user_name", "song_name") == [("ann", "One")]


def test_migrate_succeeds_with_nothing_to_rename(spark, warehouse, run):
    run("migrate")
    assert spark.table(f"{warehouse.namespace}.unsaved_plays").isEmpty()


def test_query_writes_result_to_parquet(spark, tmp_path):
    add_parquet_file(tmp_path, "plays", [play()])
    cli.main(
        [
            "query",
            "weekday_profile",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [
        (2024, "Sunday   ", 1)
    ]


def test_exits_when_api_key_is_missing(run, listeners, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_VARIABLE):
        run("daily", "--url", "https://music.example/api", *listeners)

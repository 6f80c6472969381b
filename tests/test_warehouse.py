"""Tests for warehouse table definitions, versioning, adopted files, the write lease, views and migration."""

import os
import threading
import time
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playlog.operators.plays import with_key_columns, filter_days
from playlog.plans.erasure import erase_closed_accounts
from playlog.plans.load_plays import load_batch
from playlog.plans.maintenance import compact_history, import_table
from playlog.session import overridden
from playlog.sources import files
from playlog.warehouse import Warehouse, WarehouseBusy, catalog, migration, store
from playlog.warehouse.lease import Lease
from tests.support.builders import DAY, NOW, artist, play
from tests.support.frames import add_parquet_file, get_physical_plan, table, values


def reopen_warehouse(warehouse, **options):
    """Open the same warehouse root in a new namespace to simulate a session with an empty catalog."""
    return Warehouse(
        warehouse.spark, warehouse.root, f"test_{uuid.uuid4().hex}", **options
    )


def plays(spark, *rows):
    return with_key_columns(table(spark, "plays", rows))


def snapshot_files(directory: Path) -> dict:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_new_table_is_empty_and_has_declared_types(warehouse):
    history_df = warehouse.read("plays")
    assert history_df.isEmpty()
    assert {("streamable", "smallint"), ("dt_listen", "timestamp_ntz")} <= set(
        history_df.dtypes
    )


def test_insert_timestamp_defaults_to_current_time(spark, warehouse):
    spark.sql(
        f"INSERT INTO {warehouse.identifier('artists_stage')} (artist_name) VALUES ('Alpha')"
    )
    (inserted_at,) = values(warehouse.read("artists_stage"), "dt_insert")
    assert abs(inserted_at.timestamp() - time.time()) < 600


def test_tables_are_recovered_from_storage_with_empty_catalog(spark, warehouse):
    warehouse.publish("plays", plays(spark, play("One")))
    warehouse.append(
        "plays", plays(spark, play("Two", "2024-03-30"), play("Undated", None))
    )
    assert values(
        reopen_warehouse(warehouse).read("plays"), "song_name", "listen_date"
    ) == [
        ("One", DAY),
        ("Two", date(2024, 3, 30)),
        ("Undated", None),
    ]


def test_append_returns_appended_rows_and_registers_only_new_partitions(
    spark, warehouse, monkeypatch
):
    warehouse.append(
        "plays", plays(spark, play("Earlier"), play("Other day", "2024-03-01"))
    )
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    appended_df = warehouse.append(
        "plays", plays(spark, play("Known day"), play("New day", "2024-03-30"))
    )
    assert values(appended_df, "song_name") == ["Known day", "New day"]
    assert warehouse.read("plays").count() == 4
    (alter_statement,) = (
        statement for statement in statements if statement.startswith("ALTER")
    )
    assert alter_statement.endswith(
        "ADD IF NOT EXISTS PARTITION (listen_date = '2024-03-30')"
    )


def test_merge_upserts_rows_and_compacts_when_change_files_exceed_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_FILES", 2)
    warehouse.publish(
        "artists",
        table(spark, "artists", [artist("Alpha"), artist("Kept")]).coalesce(1),
    )
    layered_flags = []
    for tag in "abcde":
        warehouse.merge("artists", table(spark, "artists", [artist("Alpha", [tag])]))
        layered_flags.append(warehouse.versions("artists").current().is_layered)
        assert values(warehouse.read("artists"), "artist_name", "tags") == [
            ("Alpha", [tag]),
            ("Kept", []),
        ]
    assert layered_flags == [True, True, True, False, True]
    assert values(reopen_warehouse(warehouse).read("artists")) == values(
        warehouse.read("artists")
    )
    assert (
        catalog.build_data_dictionary(spark, warehouse.namespace, ["artists"])
        .filter("has_comment")
        .count()
        == 6
    )


def test_erasure_purges_own_versions_and_reports_versions_from_other_runs(
    spark, warehouse, tmp_path
):
    def read_users_on_disk(name):
        paths = (tmp_path / "warehouse" / name).rglob("*.parquet")
        return {
            user
            for path in paths
            for user in pq.read_table(path)["user_name"].to_pylist()
        }

    rows = [play(), play(), play(user="Ann"), play(user="gone", time=None)]
    import_table(warehouse, "plays", table(spark, "plays", rows))
    import_table(
        reopen_warehouse(warehouse), "plays_stage", table(spark, "plays_stage", rows)
    )
    other_run_dir = warehouse.versions("plays_stage").current().folder
    for _ in range(2):
        assert erase_closed_accounts(
            warehouse, table(spark, "listeners", rows[:1])
        ) == [other_run_dir]
    assert [
        values(warehouse.read(name), "user_name") for name in ("plays", "plays_stage")
    ] == [["ann"] * 2] * 2
    assert (read_users_on_disk("plays"), read_users_on_disk("plays_stage")) == (
        {"ann"},
        {"ann", "Ann", "gone"},
    )


def test_day_filter_prunes_other_partitions(spark, warehouse, tmp_path):
    warehouse.append("plays", plays(spark, play("One"), play("Two", "2024-03-30")))
    # Corrupt the other partition's file so the query fails if it is scanned.
    (other_partition_file,) = tmp_path.rglob("listen_date=2024-03-30/*.parquet")
    other_partition_file.write_bytes(b"not Parquet")
    assert values(filter_days(warehouse.read("plays"), [DAY]), "song_name") == ["One"]


@pytest.mark.parametrize("adopted", [False, True])
def test_staging_overwrites_previous_batch_even_with_empty_input(
    spark, warehouse, tmp_path, adopted
):
    if adopted:
        add_parquet_file(tmp_path, "plays_stage", [play("Adopted")])
        warehouse.adopt("plays_stage", str(tmp_path / "plays_stage.parquet"))
    for songs in (["One", "Two"], ["Three"], []):
        warehouse.stage("plays_stage", table(spark, "plays_stage", map(play, songs)))
        assert values(warehouse.read("plays_stage"), "song_name") == songs
        assert (
            values(reopen_warehouse(warehouse).read("plays_stage"), "song_name")
            == songs
        )


def test_uncommitted_files_from_killed_append_are_ignored(spark, warehouse):
    # Completed task output is staged here until the job commits.
    uncommitted_dir = f"{warehouse.versions('plays').current().folder}/_temporary/0/task_0001_m_000000"
    plays(spark, play()).write.parquet(uncommitted_dir, partitionBy="listen_date")
    warehouse.append("plays", plays(spark, play()))
    assert values(warehouse.read("plays"), "song_name") == ["One"]


@pytest.mark.parametrize(
    ("step", "n_done", "n_visible"), [("create_marker", 0, 0), ("move", 1, 1)]
)
def test_load_retry_after_failed_append_keeps_duplicates(
    spark, warehouse, monkeypatch, step, n_done, n_visible
):
    def fail_after_n_calls(*args):
        if len(completed_calls) == n_done:
            raise OSError("stopped")
        completed_calls.append(original_step(*args))

    original_step = getattr(files, step)
    completed_calls = []
    batch_df = table(spark, "plays_stage", [play("Twice"), play("Twice")])
    warehouse.append("plays", plays(spark, play("Earlier")))
    with warehouse.writing(), monkeypatch.context() as patch:
        patch.setattr(files, step, fail_after_n_calls)
        with overridden(spark, "spark.sql.files.maxRecordsPerFile", "1"), pytest.raises(
            OSError, match="stopped"
        ):
            load_batch(warehouse, batch_df, NOW)
    assert (
        values(warehouse.read("plays"), "song_name")
        == ["Earlier"] + ["Twice"] * n_visible
    )

    load_batch(reopen_warehouse(warehouse), batch_df, NOW)
    assert values(warehouse.read("plays"), "song_name") == ["Earlier", "Twice", "Twice"]


def test_version_that_fails_validation_is_not_published(spark, warehouse):
    def fail_validation(_df):
        raise RuntimeError("stopped")

    warehouse.publish("artists", table(spark, "artists", [artist("Old")]))
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.publish(
            "artists",
            table(spark, "artists", [artist("Refused")]),
            check=fail_validation,
        )
    assert values(warehouse.read("artists"), "artist_name") == ["Old"]
    assert values(reopen_warehouse(warehouse).read("artists"), "artist_name") == ["Old"]
    assert warehouse.versions("artists").superseded() == []

    warehouse.publish("artists", table(spark, "artists", [artist("New")]))
    assert values(warehouse.read("artists"), "artist_name") == ["New"]
    assert len(warehouse.versions("artists").superseded()) == 2


def test_writes_are_visible_across_runs(spark, warehouse):
    other_warehouse = reopen_warehouse(warehouse)
    warehouse.append("plays", plays(spark, play("One")))
    compact_history(other_warehouse)
    warehouse.append("plays", plays(spark, play("Two", "2024-03-30")))
    assert values(other_warehouse.read("plays"), "song_name") == ["One", "Two"]


def test_adopted_files_are_included_in_table_and_never_modified(
    spark, warehouse, tmp_path
):
    add_parquet_file(tmp_path / "elsewhere", "plays", [play("Adopted")])
    files_before = snapshot_files(tmp_path / "elsewhere")
    warehouse.adopt("plays", str(tmp_path / "elsewhere/plays.parquet"))
    warehouse.append("plays", plays(spark, play("Appended")))
    expected = [("Adopted", DAY), ("Appended", DAY)]
    assert values(warehouse.read("plays"), "song_name", "listen_date") == expected
    assert (
        values(reopen_warehouse(warehouse).read("plays"), "song_name", "listen_date")
        == expected
    )
    assert values(warehouse.read_own("plays"), "song_name") == ["Appended"]
    assert "GreaterThanOrEqual(dt_listen" in get_physical_plan(
        filter_days(warehouse.read("plays"), [DAY])
    )

    compact_history(warehouse)
    assert values(warehouse.read_own("plays"), "song_name", "listen_date") == expected
    assert values(catalog.build_table_inventory(spark, warehouse.namespace)) == [
        ("plays", "table", 2)
    ]
    assert snapshot_files(tmp_path / "elsewhere") == files_before


def test_adopt_requires_empty_table_and_existing_path(warehouse, tmp_path):
    path = str(tmp_path / "plays.parquet")
    with pytest.raises(FileNotFoundError):
        warehouse.adopt("plays", path)
    assert warehouse.read("plays").isEmpty()
    add_parquet_file(tmp_path, "plays", [play()])
    warehouse.adopt("plays", path)
    assert values(warehouse.read("plays"), "song_name") == ["One"]
    with pytest.raises(ValueError, match="has rows already"):
        warehouse.adopt("plays", path)


def test_rejects_table_registered_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.read("artists")
    with pytest.raises(ValueError, match="exists and is not stored in"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.namespace).read("artists")


def test_rejects_concurrent_writer(spark, warehouse):
    other_warehouse = reopen_warehouse(warehouse)
    with warehouse.writing(), pytest.raises(WarehouseBusy):
        other_warehouse.append("plays", plays(spark, play()))
    other_warehouse.append("plays", plays(spark, play()))


@pytest.mark.parametrize("same_object", [True, False])
def test_second_writer_can_wait_for_lease(warehouse, same_object):
    second_writer = (
        warehouse if same_object else reopen_warehouse(warehouse, wait_seconds=60)
    )
    write_order = []

    def write():
        with second_writer.writing():
            write_order.append("second")

    thread = threading.Thread(target=write)
    with warehouse.writing():
        thread.start()
        time.sleep(0.3)
        write_order.append("first")
    thread.join()
    assert write_order == ["first", "second"]


def test_orphaned_lease_expires_without_being_deleted(spark, tmp_path):
    orphaned_lease_file = tmp_path / "000000000007"
    orphaned_lease_file.touch()
    with pytest.raises(WarehouseBusy), Lease(spark, str(tmp_path)):
        pass
    os.utime(orphaned_lease_file, (0, time.time() - 3600))
    with Lease(spark, str(tmp_path)):
        assert (tmp_path / "000000000008").exists()
    assert list(tmp_path.iterdir()) == [orphaned_lease_file]


def test_lease_is_renewed_while_held(spark, tmp_path):
    with Lease(spark, str(tmp_path), seconds=2) as lease:
        time.sleep(2.5)
        lease.check()
        with pytest.raises(WarehouseBusy), Lease(spark, str(tmp_path), seconds=2):
            pass


def test_views_reflect_changes_to_staging_and_target_tables(spark, warehouse):
    def read_view_column(view, column):
        return values(
            spark.table(catalog.qualify_table_name(warehouse.namespace, view)), column
        )

    warehouse.publish_views()
    warehouse.stage(
        "plays_stage",
        table(spark, "plays_stage", [play("One"), play("Two"), play("Two")]),
    )
    warehouse.stage(
        "artists_stage",
        table(spark, "artists_stage", [artist("Alpha"), artist("Beta")]),
    )
    assert read_view_column("unsaved_plays", "song_name") == ["One", "Two", "Two"]
    assert read_view_column("unsaved_artists", "artist_name") == ["Alpha", "Beta"]

    warehouse.append("plays", plays(spark, play("One"), play("Two", user="bob")))
    warehouse.publish("artists", table(spark, "artists", [artist("Beta")]))
    assert read_view_column("unsaved_plays", "song_name") == ["Two", "Two"]
    assert read_view_column("unsaved_artists", "artist_name") == ["Alpha"]


def test_column_comments_are_set_and_can_be_updated(spark, warehouse):
    comment = "it's a \\ list"
    catalog.comment_columns(spark, warehouse.identifier("artists"), {"tags": comment})
    dictionary_df = catalog.build_data_dictionary(
        spark, warehouse.namespace, ["artists"]
    )
    assert values(dictionary_df.filter("NOT has_comment"), "column_name") == [
        "surrogate_key"
    ]
    assert ("artists", "tags", "array<string>", True, comment) in values(dictionary_df)


def test_migration_preserves_rows_and_view_and_is_idempotent(spark, warehouse):
    legacy_warehouse = reopen_warehouse(warehouse, names=migration.LEGACY_TABLE_NAMES)
    import_table(legacy_warehouse, "plays", table(spark, "plays", [play("One")]))
    import_table(
        legacy_warehouse,
        "plays_stage",
        table(spark, "plays_stage", [play("One"), play("Two")]),
    )
    legacy_warehouse.publish_views()
    migration.migrate(legacy_warehouse)
    migrated_warehouse = migration.migrate(legacy_warehouse)
    assert values(
        catalog.build_table_inventory(spark, migrated_warehouse.namespace)
    ) == [
        ("artists", "table", 0),
        ("artists_stage", "table", 0),
        ("plays", "table", 1),
        ("plays_stage", "table", 2),
        ("unsaved_plays", "view", 1),
    ]
    migrated_warehouse.append("plays", plays(spark, play("Two")))
    assert spark.table(
        catalog.qualify_table_name(migrated_warehouse.namespace, "unsaved_plays")
    ).isEmpty()

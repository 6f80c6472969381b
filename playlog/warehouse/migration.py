"""Migration of a warehouse from legacy table and view names to the current ones."""

from playlog.warehouse import views
from playlog.warehouse.catalog import qualify_table_name, get_table_location
from playlog.warehouse.store import Warehouse

# Maps each current table or view name to its legacy name.
LEGACY_TABLE_NAMES = {
    "plays_stage": "raw_data",
    "plays": "history_data",
    "artists_stage": "artists_data_raw",
    "artists": "artists_data",
    "unsaved_plays": "unsaved_rows",
    "unsaved_artists": "artist_unsaved_rows",
}
RENAMED_TABLES = ("plays_stage", "plays", "artists_stage", "artists")


def migrate(warehouse: Warehouse) -> Warehouse:
    """Drop the artist view, made obsolete by the upsert, and rename the other legacy objects. No data is moved.

    Completed steps are skipped, so an interrupted migration is safe to rerun.
    """
    spark = warehouse.spark
    namespace = warehouse.namespace
    new_names = {
        name: qualify_table_name(namespace, name) for name in LEGACY_TABLE_NAMES
    }
    old_names = {
        name: qualify_table_name(namespace, old_name)
        for name, old_name in LEGACY_TABLE_NAMES.items()
    }

    def rename_if_exists(name: str) -> None:
        if spark.catalog.tableExists(old_names[name]):
            object_type = (
                "TABLE" if get_table_location(spark, old_names[name]) else "VIEW"
            )
            spark.sql(
                f"ALTER {object_type} {old_names[name]} RENAME TO {new_names[name]}"
            )

    with warehouse.writing():
        spark.sql(f"DROP VIEW IF EXISTS {old_names['unsaved_artists']}")
        for name in ("unsaved_plays", *RENAMED_TABLES):
            rename_if_exists(name)
        # Recreate the view: Spark stores it as SQL text, which still references the legacy table names.
        migrated = Warehouse(spark, warehouse.root, namespace)
        stage = migrated.identifier("plays_stage")
        history = migrated.identifier("plays")
        views.publish_unsaved_plays(spark, new_names["unsaved_plays"], stage, history)
    return migrated

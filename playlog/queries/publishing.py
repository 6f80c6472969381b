"""Queries that publish tables and views to the catalog or a relational database."""

from pyspark.sql import DataFrame, SparkSession

from playlog.plans.maintenance import import_table
from playlog.queries.rehearsal import (
    register_in_new_namespace,
    create_scratch_warehouse,
)
from playlog.sources.jdbc import Database, embedded_database
from playlog.sources.tables import read_table
from playlog.warehouse import catalog, migration, views
from playlog.warehouse.layout import COLUMN_COMMENTS

DATABASE_URL_SETTING = "spark.playlog.database.url"


def unsaved_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of staged plays that are not yet in the play history.

    These are the rows that the next append would add.
    """
    namespace = register_in_new_namespace(spark, data_dir, "plays_stage", "plays")
    view, *tables = (
        catalog.qualify_table_name(namespace, name)
        for name in ("unsaved_plays", "plays_stage", "plays")
    )
    views.publish_unsaved_plays(spark, view, *tables)
    return spark.table(view)


def unsaved_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of staged artists that are not yet in the artist table.

    These are the rows whose key the next upsert would insert.
    """
    namespace = register_in_new_namespace(spark, data_dir, "artists_stage", "artists")
    names = ("unsaved_artists", "artists_stage", "artists")
    view, *tables = (catalog.qualify_table_name(namespace, name) for name in names)
    views.publish_unsaved_artists(spark, view, *tables)
    return spark.table(view)


def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add column comments to the play history and artist tables, and return the data dictionary.

    The comments are stored as table metadata in the catalog, so any SQL client can read them.
    """
    namespace = register_in_new_namespace(
        spark, data_dir, *COLUMN_COMMENTS, as_found=True
    )
    for table, comments in COLUMN_COMMENTS.items():
        catalog.comment_columns(
            spark, catalog.qualify_table_name(namespace, table), comments
        )
    return catalog.build_data_dictionary(spark, namespace, list(COLUMN_COMMENTS))


def migrate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse with legacy table names, migrate it, and return row counts per table and view.

    The counts show that the renames lose no rows and that the unsaved plays view still works.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, names=migration.LEGACY_TABLE_NAMES
    )
    with warehouse.writing():
        for table in migration.RENAMED_TABLES:
            import_table(warehouse, table, read_table(spark, data_dir, table))
        warehouse.publish_views()
    return catalog.build_table_inventory(spark, migration.migrate(warehouse).namespace)


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the artist table to a relational database, and read it back.

    If ``database`` is omitted, use the URL in the session config, falling back to an embedded database.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    database = database or (Database(url) if url else embedded_database(spark))
    artists = read_table(spark, data_dir, "artists")
    database.replace("artists", artists)
    return database.read(spark, "artists", artists.schema)

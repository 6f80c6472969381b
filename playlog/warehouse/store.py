"""A warehouse of Parquet tables stored under one root folder and registered in one catalog namespace."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlog.schemas import TABLES, to_ddl
from playlog.sources import files
from playlog.sources.partitions import (
    append_parquet,
    build_append_writer,
    cluster_by_partition,
    recover_pending_appends,
    read_folder,
)
from playlog.sources.quarantine import Quarantine
from playlog.warehouse import catalog, views
from playlog.warehouse.layout import (
    KEY_COLUMNS,
    PARTITION_COLUMNS,
    STORED_COLUMNS,
    build_stored_column_exprs,
)
from playlog.warehouse.lease import Lease
from playlog.warehouse.versions import TableVersion, TableVersionStore

log = logging.getLogger(__name__)

# A table is compacted once its change file count exceeds both this threshold and its base file count.
MAX_CHANGE_FILES = 256


class Warehouse:
    """Reads and writes warehouse tables, registering each in the catalog on first use.

    ``names`` overrides the default catalog names of tables and views. A write waits up to
    ``wait_seconds`` for another run to release the lease before failing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "playlog",
        names: Mapping[str, str] | None = None,
        wait_seconds: float = 0.0,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.namespace = namespace
        self.history_archive = f"{self.root}/raw/history"
        self.artist_archive = f"{self.root}/raw/artists"
        self.quarantine = Quarantine(spark, f"{self.root}/quarantine")
        self._names = dict(names or {})
        self._wait_seconds = wait_seconds
        self._declared: dict[str, TableVersion] = {}
        self._up_to_date: set[str] = set()
        self._own_versions: set[str] = set()
        self._turn = threading.RLock()
        self._lease: Lease | None = None
        catalog.create_namespace(spark, namespace, self.root)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold an exclusive, reentrant write lock across runs and threads for the duration of the block."""
        with self._turn:
            if self._lease:
                self._lease.check()
                yield
                return
            with Lease(
                self.spark, f"{self.root}/_leases", wait_seconds=self._wait_seconds
            ) as self._lease:
                try:
                    yield
                finally:
                    self._lease = None
                    self._up_to_date.clear()

    def identifier(self, table: str) -> str:
        """Return a table's qualified SQL identifier, registering the table if needed."""
        self._declare(table)
        return self._name(table)

    def read(self, table: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.identifier(table))

    def read_own(self, table: str) -> DataFrame:
        """Read only the table's base files in the warehouse, excluding adopted external data."""
        return self.spark.table(self._own_name(table, self._declare(table)))

    def require_empty(self, table: str) -> None:
        """Raise if the table is not empty."""
        if self.versions(table).folders() and not self.read(table).isEmpty():
            raise ValueError(f"the table {table} has rows already")

    def adopt(self, table: str, path: str) -> None:
        """Initialize a table from external Parquet files without copying them.

        The external files are never modified. Appended rows are stored in the warehouse, and the table is
        the union of both until its next `publish`.
        """
        with self.writing():
            if not files.exists(self.spark, path):
                raise FileNotFoundError(path)
            self.require_empty(table)
            versions = self.versions(table)
            versions.publish(
                TableVersion(
                    versions.next_folder(), adopted=files.qualify_path(self.spark, path)
                )
            )
            self._up_to_date.discard(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df``, which may be derived from the table itself, and return the rows as stored."""
        with self.writing():
            version, df = self._declare(table), self._stored_form(table, df)
            appended_df = append_parquet(
                df, version.folder, PARTITION_COLUMNS.get(table)
            )
            self._refresh(table, version)
            return appended_df

    def merge(self, table: str, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys, at a cost proportional to its size.

        Uses merge-on-read: rows go to change files, and the table becomes a view applying each key's latest change.
        """
        with self.writing():
            version = self.versions(table).current()
            n_change_files, n_base_files = (
                self._count_files(folder)
                for folder in (version.changes, version.folder)
            )
            changes_df = self._stored_form(table, df).withColumn(
                "change_no", lit(n_change_files)
            )
            build_append_writer(changes_df.hint("rebalance")).parquet(version.changes)
            self._up_to_date.discard(table)
            self._declare(table)
            if n_change_files > max(MAX_CHANGE_FILES, n_base_files):
                self.publish(table, self.read(table))

    def stage(self, table: str, df: DataFrame) -> None:
        """Overwrite a staging table in place. An empty DataFrame truncates it."""
        with self.writing():
            version = self.versions(table).current()
            if version.is_layered:
                self.publish(table, df)
            else:
                self._stored_form(table, df).write.insertInto(
                    self.identifier(table), overwrite=True
                )
                # The DataFrame may belong to a streaming query's session, whose refresh is not visible to this one.
                self._refresh(table, version)

    def publish(
        self,
        table: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace a table with ``df``, which may be derived from it, unless ``check`` raises on the written data."""
        with self.writing():
            folder = self.versions(table).next_folder()
            self._stored_form(table, df).write.parquet(
                folder, partitionBy=PARTITION_COLUMNS.get(table)
            )
            self._own_versions.add(folder)
            if check:
                check(read_folder(self.spark, folder, to_ddl(STORED_COLUMNS[table])))
            self._lease.check()
            self.versions(table).publish(TableVersion(folder))
            log.info("published %s at %s", table, folder)
            self._up_to_date.discard(table)
            self._declare(table)

    def discard_own_superseded(self, table: str) -> list[str]:
        """Delete superseded versions written by this instance and return the remaining superseded folders."""
        for folder in self._own_versions.intersection(
            self.versions(table).superseded()
        ):
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
            file_system.delete(hadoop_path, True)
        return self.versions(table).superseded()

    def publish_views(self) -> None:
        """Create or replace the ``unsaved_plays`` and ``unsaved_artists`` views."""
        for view, publish, tables in (
            ("unsaved_plays", views.publish_unsaved_plays, ("plays_stage", "plays")),
            (
                "unsaved_artists",
                views.publish_unsaved_artists,
                ("artists_stage", "artists"),
            ),
        ):
            publish(self.spark, self._name(view), *map(self.identifier, tables))

    def versions(self, table: str) -> TableVersionStore:
        """Return the store that tracks a table's current and previous versions."""
        return TableVersionStore(self.spark, f"{self.root}/{table}")

    def stream_folder(self, job: str) -> str:
        """Return a streaming job's checkpoint folder, located alongside the tables it writes."""
        return f"{self.root}/streams/{job}"

    def _name(self, table: str) -> str:
        return catalog.qualify_table_name(self.namespace, self._names.get(table, table))

    def _own_name(self, table: str, version: TableVersion) -> str:
        return self._name(f"{table}_appended" if version.is_layered else table)

    def _refresh(self, table: str, version: TableVersion) -> None:
        catalog.refresh_table(
            self.spark, self._own_name(table, version), table, version.folder
        )
        if version.changed:
            self.spark.catalog.refreshTable(self._name(f"{table}_changes"))

    def _count_files(self, folder: str) -> int:
        return sum(
            name.endswith(".parquet") for name in files.list_names(self.spark, folder)
        )

    def _stored_form(self, table: str, df: DataFrame) -> DataFrame:
        df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type})"
                for name, data_type in STORED_COLUMNS[table].items()
            )
        )
        return (
            cluster_by_partition(df, PARTITION_COLUMNS[table])
            if table in PARTITION_COLUMNS
            else df
        )

    def _declare(self, table: str) -> TableVersion:
        """Sync the catalog with the table's current version and files.

        Another run may change them at any time, so cached state is trusted only while the lease is held. The holder
        first recovers interrupted appends, or a load would treat a partly written set of duplicate plays as complete.
        """
        with self._turn:
            if table not in self._up_to_date:
                version = self.versions(table).current()
                if self._lease:
                    recover_pending_appends(self.spark, version.folder)
                if version == self._declared.get(table):
                    self._refresh(table, version)
                else:
                    self._point_catalog(table, version)
                self._declared[table] = version
            if self._lease:
                self._up_to_date.add(table)
            return self._declared[table]

    def _point_catalog(self, table: str, version: TableVersion) -> None:
        """Point the catalog at a version. All tables are external, so dropping one keeps its files."""
        spark = self.spark
        path = self.versions(table).path
        suffixes = ("", "_adopted", "_appended", "_changes")
        name, adopted_table, appended_table, changes_table = (
            self._name(table + suffix) for suffix in suffixes
        )
        files.create_folder(spark, version.folder)
        if not version.is_layered:
            if catalog.is_table_in_folder(spark, appended_table, path):
                spark.sql(f"DROP VIEW IF EXISTS {name}")
                for backing_table in (adopted_table, changes_table, appended_table):
                    spark.sql(f"DROP TABLE IF EXISTS {backing_table}")
            catalog.set_table_location(spark, name, table, version.folder, inside=path)
            return

        if catalog.is_table_in_folder(spark, name, path):
            spark.sql(f"DROP TABLE {name}")
        catalog.set_table_location(
            spark, appended_table, table, version.folder, inside=path
        )
        query = f"SELECT * FROM {appended_table}"
        if version.adopted:
            catalog.register_external_table(
                spark, adopted_table, TABLES[table], version.adopted
            )
            query = views.build_adopted_union_sql(
                query, build_stored_column_exprs(table), adopted_table
            )
        if version.changed:
            columns = {**STORED_COLUMNS[table], "change_no": "int"}
            catalog.register_external_table(
                spark, changes_table, columns, version.changes
            )
            query = views.build_apply_changes_sql(
                query, KEY_COLUMNS[table], changes_table
            )
        catalog.create_view(spark, name, table, query)

"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from playlog import queries
from playlog.functions.times import LOAD_LAG_DAYS, timestamp_ntz_literal
from playlog.operators.windows import DEFAULT_FIRST_DAY, daily_windows
from playlog.plans import (
    catch_up,
    exports,
    extract,
    flat_exports,
    load_artists,
    load_plays,
    maintenance,
)
from playlog.plans.batches import batch_label
from playlog.plans.daily import backfill_gaps, run_daily_load
from playlog.plans.erasure import erase_closed_accounts
from playlog.reports import listening
from playlog.schemas import TABLES, to_ddl
from playlog.session import build_session
from playlog.sources import raw_archive
from playlog.sources.csv_files import scan_csv_files
from playlog.sources.jdbc import Database
from playlog.sources.scratch import temporary_results
from playlog.sources.service import HttpService, ServiceClient
from playlog.sources.tables import stream_files
from playlog.streaming.ingest import start_history_ingest
from playlog.warehouse import Warehouse, migration

API_KEY_VARIABLE = "PLAYLOG_API_KEY"
DATABASE_URL_VARIABLE = "PLAYLOG_DATABASE_URL"
ROWS_SHOWN = 50

REPORTS = {
    "weekday-profile": listening.weekday_profile,
    "latest-plays": listening.latest_plays,
}


def _get_secret(env_var: str) -> str:
    """Read a required secret from the environment, which keeps it out of process listings."""
    if not os.environ.get(env_var):
        raise SystemExit(f"this command needs the environment variable {env_var}")
    return os.environ[env_var]


@dataclass
class RunContext:
    """The session, options and start time of one command invocation, plus the resources built from them."""

    spark: SparkSession
    options: argparse.Namespace
    now: datetime

    @cached_property
    def warehouse(self) -> Warehouse:
        """The target warehouse."""
        options = self.options
        return Warehouse(
            self.spark, options.warehouse, options.namespace, wait_seconds=options.wait
        )

    @cached_property
    def service(self) -> ServiceClient:
        """The HTTP client for the live API."""
        return HttpService(
            url=self.options.url,
            api_key=_get_secret(API_KEY_VARIABLE),
            max_concurrency=self.options.concurrency,
            language=self.options.language,
            lookup_user=self.options.lookup_user,
        )

    def listeners(self) -> DataFrame:
        """Read the listener accounts to fetch."""
        return self.spark.read.schema(to_ddl(TABLES["listeners"])).parquet(
            self.options.listeners
        )

    def windows(self, first_day: date | None, last_day: date) -> DataFrame:
        """Build each listener's daily request windows for a date range."""
        return daily_windows(self.listeners(), last_day, not_before=first_day)

    def landed(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read response pages from the warehouse's raw archive."""
        return raw_archive.scan_days(self.spark, self.warehouse.history_archive, days)

    def emit(self, df: DataFrame) -> None:
        """Write a result as Parquet, or show its first rows if ``--output`` is not set."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(ROWS_SHOWN, truncate=False)


def _run_daily(run: RunContext) -> None:
    """Fetch one day for all listeners, append its plays and refresh its artists."""
    day = run.options.day or run.now.date() - timedelta(days=LOAD_LAG_DAYS)
    responses = extract.fetch_days(run.service, run.windows(day, day))
    run_daily_load(run.warehouse, responses, run.service, run.now, run.options.strict)


def _fetch(run: RunContext) -> None:
    """Fetch the days in a date range that are missing from the raw archive, for all listeners."""
    windows = run.windows(run.options.first_day, run.options.last_day)
    with run.warehouse.writing():
        extract.extract_missing_days(
            run.service, windows, run.warehouse.history_archive
        )


def _run_refetch(run: RunContext) -> None:
    """Fetch and load listener days that are missing or incomplete in the raw archive, along with their artists."""
    expected_windows = run.windows(run.options.first_day, run.options.last_day)
    backfill_gaps(
        run.warehouse, run.service, expected_windows, run.now, artist_source=run.service
    )


def _run_catch_up(run: RunContext) -> None:
    """Load the days in the raw archive that are not marked complete, oldest first."""
    raw_pages = run.landed()
    if run.options.first_day:
        raw_pages = raw_pages.filter(col("window_day") >= run.options.first_day)
    catch_up.catch_up(
        run.warehouse,
        raw_pages,
        run.now,
        artist_source=run.service if run.options.url else None,
    )


def _run_backfill(run: RunContext) -> None:
    """Run the full daily job for each day in a date range that is not marked complete, oldest first."""
    listeners = run.listeners()
    last_day = run.options.last_day
    min_first_day = F.min(coalesce("first_day", lit(DEFAULT_FIRST_DAY)))
    first_day = (
        run.options.first_day or listeners.agg(min_first_day).first()[0] or last_day
    )
    catch_up.catch_up_from_service(
        run.warehouse, run.service, listeners, first_day, last_day, run.now
    )


def _run_ingest(run: RunContext) -> None:
    """Ingest history responses as their Parquet files land in a directory, and refresh their artists."""
    responses = stream_files(run.spark, run.options.folder, "history_responses")
    start_history_ingest(
        responses, run.warehouse, run.service, every=run.options.every
    ).awaitTermination()


def _run_load_json(run: RunContext) -> None:
    """Load standalone JSON response files, named by date as *yyMMdd.json."""
    responses = raw_archive.scan_json_files(
        run.spark, run.options.folder, user_name=run.options.user
    )
    load_plays.load_responses(run.warehouse, responses, run.now, run.options.strict)


def _run_load_csv(run: RunContext) -> None:
    """Load flattened CSV files, resolving columns from each file's own header."""
    documents = scan_csv_files(run.spark, run.options.folder, run.options.user)
    load_plays.load_csv_files(run.warehouse, documents, run.now, run.options.strict)


def _run_backfill_artists(run: RunContext) -> None:
    """Look up every artist in the play history and insert those missing from the artist table."""
    with run.warehouse.writing():
        plays = run.warehouse.read("plays")
        load_artists.backfill(
            run.warehouse, plays, run.service, run.now, run.options.strict
        )


def _run_export_plays(run: RunContext) -> None:
    """Export the plays in the raw archive as CSV files with a fixed schema."""
    raw_pages = run.landed(run.options.days)
    exports.export_plays(
        raw_pages, run.options.folder, run.warehouse.quarantine, batch_label(run.now)
    )


def _run_export_flat(run: RunContext) -> None:
    """Export the tracks in the raw archive as CSV files, flattening all fields to dot-separated column names."""
    flat_exports.export_tracks(run.landed(run.options.days), run.options.folder)


def _run_export_trailing_day(run: RunContext) -> None:
    """Fetch each listener's last 24 hours of plays and export them directly to CSV files."""
    end_time = timestamp_ntz_literal(run.options.until or run.now.replace(tzinfo=None))
    runs = run.listeners().withColumns(
        {"run_id": xxhash64("user_name"), "logical_time": end_time}
    )
    responses = extract.fetch_trailing_days(run.service, runs)
    exports.export_trailing_days(
        responses, run.options.folder, run.warehouse.quarantine, batch_label(run.now)
    )


def _run_publish_artists(run: RunContext) -> None:
    """Overwrite the "artists" table in a relational database with the warehouse's artist table."""
    Database(_get_secret(DATABASE_URL_VARIABLE)).replace(
        "artists", run.warehouse.read("artists")
    )


def _run_adopt(run: RunContext) -> None:
    """Create a table from existing Parquet files without copying them."""
    run.warehouse.adopt(run.options.table, run.options.folder)


def _run_import_database(run: RunContext) -> None:
    """Import one listener's play history and artists from a relational database."""
    database = Database(_get_secret(DATABASE_URL_VARIABLE))
    options = run.options
    tables = options.plays_table, options.artists_table
    maintenance.import_from_database(run.warehouse, database, options.listener, *tables)


def _compact(run: RunContext) -> None:
    """Compact the play history into a few large files per day."""
    maintenance.compact_history(run.warehouse)


def _run_rekey(run: RunContext) -> None:
    """Recompute the keys in the play history and list those that changed."""
    run.emit(maintenance.rekey_history(run.warehouse))


def _run_erase_closed(run: RunContext) -> None:
    """Rewrite tables to exclude accounts missing from the listeners table, and list old directories to delete."""
    for folder in erase_closed_accounts(run.warehouse, run.listeners()):
        print(folder)


def _run_superseded(run: RunContext) -> None:
    """List the directories of a table's superseded versions, which a retention policy may delete."""
    for folder in run.warehouse.versions(run.options.table).superseded():
        print(folder)


def _run_migrate(run: RunContext) -> None:
    """Migrate catalog tables and views from their legacy names to the current ones."""
    migration.migrate(run.warehouse)


def _run_report(run: RunContext) -> None:
    """Run a report on the stored play history."""
    run.emit(REPORTS[run.options.report](run.warehouse.read("plays")))


def _sql(run: RunContext) -> None:
    """Run a SQL query on the warehouse's tables and on its views of unsaved rows."""
    run.warehouse.publish_views()
    catalog = run.spark.catalog
    previous_database = run.spark.catalog.currentDatabase()
    catalog.setCurrentDatabase(run.warehouse.namespace)
    try:
        run.emit(run.spark.sql(run.options.statement))
    finally:
        catalog.setCurrentDatabase(previous_database)


def _run_query(run: RunContext) -> None:
    """Run a predefined query on a directory of tables."""
    run.emit(queries.by_name()[run.options.query](run.spark, run.options.folder))


_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--namespace": {"default": "playlog", "help": "its namespace in the catalog"},
    "--wait": {
        "type": float,
        "default": 0.0,
        "help": "seconds to wait for another run that is writing",
    },
    "--url": {
        "required": True,
        "help": f"address of the service; the key is read from {API_KEY_VARIABLE}",
    },
    "--concurrency": {
        "type": int,
        "default": ServiceClient.max_concurrency,
        "help": "most requests at a time",
    },
    "--language": {
        "default": ServiceClient.language,
        "help": "in which artists are described",
    },
    "--lookup-user": {
        "help": "listener whose own play counts the artist lookups include"
    },
    "--artists-url": {
        "dest": "url",
        "help": "address of a service from which to refresh the days' artists",
    },
    "--listeners": {"required": True, "help": "Parquet table of the accounts to fetch"},
    "--day": {
        "type": date.fromisoformat,
        "help": "the day to load; by default two days ago",
    },
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the days to export; by default all",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "leave out the days before this one",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last day, included",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "end of the 24 hours in UTC; by default now",
    },
    "--every": {
        "help": 'keep running at this interval, such as "5 minutes"; by default stop when done'
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad status, time or streamable",
    },
    "--user": {
        "help": "whose files they are; by default the name of each file's folder"
    },
    "--output": {"help": "new folder for the result, as Parquet"},
    "folder": {"help": "where the files are, or go"},
    "listener": {"help": "whose history it is"},
    "plays_table": {
        "help": f"name of the history in the database at {DATABASE_URL_VARIABLE}"
    },
    "artists_table": {"help": "name of the artist table there"},
    "table": {"choices": ("plays", "artists")},
    "report": {"choices": REPORTS},
    "statement": {"help": 'such as "SELECT * FROM unsaved_plays"'},
    "query": {
        "choices": queries.by_name(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}

_WAREHOUSE = ("--warehouse", "--namespace", "--wait")
_REQUESTS = ("--concurrency", "--language", "--lookup-user")
_SERVICE = (*_WAREHOUSE, "--url", *_REQUESTS)

COMMANDS: dict[str, tuple[Callable[[RunContext], None], Sequence[str]]] = {
    "daily": (_run_daily, (*_SERVICE, "--listeners", "--day", "--strict")),
    "fetch": (_fetch, (*_SERVICE, "--listeners", "--first-day", "--last-day")),
    "refetch": (_run_refetch, (*_SERVICE, "--listeners", "--first-day", "--last-day")),
    "catch-up": (
        _run_catch_up,
        (*_WAREHOUSE, "--first-day", "--artists-url", *_REQUESTS),
    ),
    "backfill": (
        _run_backfill,
        (*_SERVICE, "--listeners", "--first-day", "--last-day"),
    ),
    "ingest": (_run_ingest, (*_SERVICE, "folder", "--every")),
    "load-json": (_run_load_json, (*_WAREHOUSE, "folder", "--user", "--strict")),
    "load-csv": (_run_load_csv, (*_WAREHOUSE, "folder", "--user", "--strict")),
    "backfill-artists": (_run_backfill_artists, (*_SERVICE, "--strict")),
    "export-plays": (_run_export_plays, (*_WAREHOUSE, "folder", "--days")),
    "export-flat": (_run_export_flat, (*_WAREHOUSE, "folder", "--days")),
    "export-trailing-day": (
        _run_export_trailing_day,
        (*_SERVICE, "--listeners", "folder", "--until"),
    ),
    "publish-artists": (_run_publish_artists, _WAREHOUSE),
    "adopt": (_run_adopt, (*_WAREHOUSE, "table", "folder")),
    "import-database": (
        _run_import_database,
        (*_WAREHOUSE, "listener", "plays_table", "artists_table"),
    ),
    "compact": (_compact, _WAREHOUSE),
    "rekey": (_run_rekey, (*_WAREHOUSE, "--output")),
    "erase-closed": (_run_erase_closed, (*_WAREHOUSE, "--listeners")),
    "superseded": (_run_superseded, (*_WAREHOUSE, "table")),
    "migrate": (_run_migrate, _WAREHOUSE),
    "report": (_run_report, (*_WAREHOUSE, "report", "--output")),
    "sql": (_sql, (*_WAREHOUSE, "statement", "--output")),
    "query": (_run_query, ("query", "folder", "--output")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="playlog", description="Fetch, load and analyse listening history."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command on the given Spark session or a new one, then clean up its intermediate results."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playlog").setLevel(logging.INFO)
    spark = spark or build_session()
    with temporary_results(spark):
        options.job(RunContext(spark, options, datetime.now(UTC)))

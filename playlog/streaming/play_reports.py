"""Reports updated incrementally from a stream of plays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.times import WEEKDAYS, to_local_date
from playlog.operators import sessions
from playlog.operators.plays import filter_dated, listen_date, filter_has_artist
from playlog.reports.listening import weekday_counts
from playlog.session import overridden
from playlog.streaming.day_totals import DailyTotalsStore
from playlog.streaming.runner import start_foreach_batch
from playlog.warehouse import Warehouse

_SPAN_SCHEMA = "first_play timestamp_ntz, last_play timestamp_ntz, n_plays bigint, listen_date date"


def start_weekday_profile(
    plays: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``weekday_profile`` table. The state holds seven counts per year."""

    def write_batch(counts: DataFrame, _batch_id: int) -> None:
        warehouse.publish("weekday_profile", counts)

    checkpoint_path = warehouse.stream_folder("weekday_profile")
    # Every shuffle partition gets a state store, which is checkpointed in every batch even if it is empty.
    with overridden(
        plays.sparkSession, "spark.sql.shuffle.partitions", str(len(WEEKDAYS))
    ):
        return start_foreach_batch(
            weekday_counts(plays), write_batch, checkpoint_path, every, "complete"
        )


def _get_artist_totals_store(warehouse: Warehouse) -> DailyTotalsStore:
    folder = warehouse.stream_folder("daily_artist_plays")
    return DailyTotalsStore(
        warehouse.spark, folder, f"artist_name string, {_SPAN_SCHEMA}"
    )


def start_daily_artist_plays(
    plays: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily play counts per artist. A late-arriving play updates the totals for its listen date."""

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy(listen_date(), "artist_name").agg(
            *sessions.play_span_aggregates()
        )

    def merge(spans: DataFrame) -> DataFrame:
        return spans.groupBy("listen_date", "artist_name").agg(
            *sessions.merged_span_aggregates()
        )

    valid_plays = filter_has_artist(filter_dated(plays)).select(
        "artist_name", "dt_listen"
    )
    return _get_artist_totals_store(warehouse).start(
        valid_plays, aggregate, merge, every
    )


def read_daily_artist_plays(warehouse: Warehouse) -> DataFrame:
    """Read the play counts written by `start_daily_artist_plays`."""
    totals = _get_artist_totals_store(warehouse).read()
    return totals.select(
        "listen_date", "artist_name", "n_plays", "first_play", "last_play"
    )


def _get_session_totals_store(warehouse: Warehouse) -> DailyTotalsStore:
    return DailyTotalsStore(
        warehouse.spark,
        warehouse.stream_folder("sessions"),
        f"user_name string, {_SPAN_SCHEMA}",
    )


def start_sessions(
    plays: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain listening sessions, split at midnight so a late-arriving play rewrites only one date partition."""

    def aggregate(batch: DataFrame) -> DataFrame:
        return (
            sessions.aggregate_slot_spans(batch)
            .drop("slot")
            .withColumn("listen_date", to_local_date(col("first_play")))
        )

    def merge(spans: DataFrame) -> DataFrame:
        return sessions.merge_spans(spans, ["user_name", "listen_date"])

    dated_plays = filter_dated(plays).select("user_name", "dt_listen")
    return _get_session_totals_store(warehouse).start(
        dated_plays, aggregate, merge, every
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the sessions written by `start_sessions`. Only those near midnight need merging across days."""
    daily_sessions = (
        _get_session_totals_store(warehouse)
        .read()
        .select("user_name", "first_play", "last_play", "n_plays")
    )
    near_midnight = sessions.is_near_midnight()
    return daily_sessions.filter(~near_midnight).unionByName(
        sessions.merge_spans(daily_sessions.filter(near_midnight))
    )

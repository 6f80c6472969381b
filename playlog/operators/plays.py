"""Filter plays, add key columns, and compare a staged batch with the stored history."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, hour, struct

from playlog.functions.keys import play_key
from playlog.functions.times import (
    DEFAULT_UTC_OFFSET_HOURS,
    LOAD_LAG_DAYS,
    to_local_date,
    timestamp_literal,
    is_daytime,
    local_time,
    timestamp_ntz_literal,
)
from playlog.operators.sizing import fits_broadcast
from playlog.operators.skew import lookup_join
from playlog.schemas import PLAY_COLUMNS

# A play is already stored if a history row matches it on these columns.
PLAY_KEY_COLUMNS = ("user_name", "listen_date", "surrogate_key")


def listen_date() -> Column:
    """Return the date of a play, which is the partition column of the history table."""
    return to_local_date(col("dt_listen")).alias("listen_date")


def filter_dated(plays: DataFrame) -> DataFrame:
    """Return plays with a non-null timestamp."""
    return plays.filter(col("dt_listen").isNotNull())


def filter_has_artist(plays: DataFrame) -> DataFrame:
    """Return rows whose artist name is neither null nor empty."""
    return plays.filter(col("artist_name") != "")


def filter_has_track(plays: DataFrame) -> DataFrame:
    """Return plays that have both an artist name and a song name."""
    return filter_has_artist(plays).filter(col("song_name") != "")


def filter_before(plays: DataFrame, end: date | datetime) -> DataFrame:
    """Return plays before ``end``, given as a UTC wall-clock time or a date (midnight)."""
    return plays.filter(col("dt_listen") < timestamp_ntz_literal(end))


def filter_time_range(
    plays: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Return plays in the range ``[start, end)``, with partition pruning on the stored history."""
    if "listen_date" in plays.columns:
        inclusive_end = timestamp_ntz_literal(end) - expr("INTERVAL '0.000001' SECOND")
        in_range = col("listen_date").between(
            to_local_date(timestamp_ntz_literal(start)), to_local_date(inclusive_end)
        )
        plays = plays.filter(in_range)
    return filter_before(plays, end).filter(
        col("dt_listen") >= timestamp_ntz_literal(start)
    )


def filter_load_day(
    plays: DataFrame, as_of: date, lag_days: int = LOAD_LAG_DAYS
) -> DataFrame:
    """Return plays from the day that the daily job loads on ``as_of``."""
    day = as_of - timedelta(days=lag_days)
    return filter_time_range(plays, day, day + timedelta(days=1))


def filter_days(plays: DataFrame, days: Collection[date]) -> DataFrame:
    """Return plays from the given days, with partition pruning on the stored history."""
    if not days:
        return plays.limit(0)
    day_col = (
        col("listen_date")
        if "listen_date" in plays.columns
        else to_local_date(col("dt_listen"))
    )
    # Unlike the IN list, the range predicate is also pushed down to files that are not partitioned by day.
    return plays.filter(
        day_col.between(min(days), max(days)) & day_col.isin(list(days))
    )


def filter_daytime(
    plays: DataFrame, offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Return plays between 08:00 and 21:59 local time."""
    return plays.filter(is_daytime(hour(local_time(col("dt_listen"), offset_hours))))


def collect_distinct_days(df: DataFrame, day_col: Column) -> list[date]:
    """Collect the distinct days in ascending order. The result is bounded by date range, not row count."""
    days = df.select(day_col.alias("day")).filter(col("day").isNotNull()).distinct()
    return sorted(row.day for row in days.collect())


def distinct_artist_names(plays: DataFrame) -> DataFrame:
    """Return the distinct artist names to look up, as ``requested_name``."""
    return plays.select(col("artist_name").alias("requested_name")).dropna().distinct()


def with_key_columns(plays: DataFrame) -> DataFrame:
    """Add or recompute the ``surrogate_key`` and ``listen_date`` columns."""
    return plays.withColumns(
        {"surrogate_key": play_key(), "listen_date": listen_date()}
    )


def with_insert_timestamp(df: DataFrame, now: datetime) -> DataFrame:
    """Add the insert timestamp as ``dt_insert``."""
    return df.withColumn("dt_insert", timestamp_literal(now))


def find_new_plays(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return staged plays, with key columns, whose key is not in the history for that listener and day.

    Duplicates within the staged batch are not removed. A null key never matches.
    """
    existing_keys = history.select("user_name", listen_date(), "surrogate_key").dropna()
    listener_days = staged.select("user_name", listen_date()).distinct()
    if fits_broadcast(listener_days) and not fits_broadcast(existing_keys):
        # Prefilter the history so a rerun for a few listeners does not shuffle all plays for those days.
        existing_keys = existing_keys.join(
            broadcast(listener_days), listener_days.columns, "left_semi"
        )
    return lookup_join(
        with_key_columns(staged),
        existing_keys.distinct(),
        PLAY_KEY_COLUMNS,
        "left_anti",
    )


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate keyed plays by listener and key, recording each group's row count in ``n_staged``.

    Different column values can concatenate to the same string and share a key; the smallest row is kept.
    """
    return (
        plays.groupBy(*PLAY_KEY_COLUMNS)
        .agg(F.min(struct(*PLAY_COLUMNS)).alias("play"), count("*").alias("n_staged"))
        .select(*PLAY_KEY_COLUMNS, "play.*", "n_staged")
    )


def find_changed_keys(history: DataFrame) -> DataFrame:
    """Return history rows whose stored surrogate key differs from the recomputed key."""
    keys = history.select(
        "user_name",
        "dt_listen",
        col("surrogate_key").alias("old_key"),
        play_key().alias("new_key"),
    )
    return keys.filter(~col("old_key").eqNullSafe(col("new_key")))

"""Build the time windows to request from the service."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    unix_date,
)

from playlog.functions.times import LOAD_LAG_DAYS, day_stamp, epoch_seconds

DEFAULT_FIRST_DAY = date(2018, 1, 1)


def day_bounds() -> dict[str, Column]:
    """Return ``from_epoch`` and ``to_epoch``, the UTC midnights bounding ``window_day``, in Unix seconds."""
    day = col("window_day")
    return {
        "from_epoch": epoch_seconds(day),
        "to_epoch": epoch_seconds(date_add(day, 1)),
    }


def daily_windows(
    listeners: DataFrame, last_day: date, not_before: date | None = None
) -> DataFrame:
    """Build one midnight-to-midnight window per listener and day, from their ``first_day`` through ``last_day``.

    ``run_day`` is the day on which the daily job fetches the window.
    """
    start_day = coalesce("first_day", lit(DEFAULT_FIRST_DAY))
    if not_before:
        start_day = greatest(start_day, lit(not_before))
    # Each listener can explode into thousands of rows, so repartition first, even for a single small file.
    cores = listeners.sparkSession.sparkContext.defaultParallelism
    eligible_listeners = listeners.filter(start_day <= lit(last_day)).repartition(
        cores, "user_name"
    )
    epoch_days = sequence(unix_date(start_day), unix_date(lit(last_day)))
    days = eligible_listeners.select("user_name", explode(epoch_days).alias("day"))
    return days.select(
        "user_name", date_from_unix_date("day").alias("window_day")
    ).withColumns(
        {
            **day_bounds(),
            "file_stamp": day_stamp(col("window_day")),
            "run_day": date_add("window_day", LOAD_LAG_DAYS),
        }
    )


def trailing_start(end: Column) -> Column:
    """Return the wall-clock time 24 hours before ``end``."""
    return end - expr("INTERVAL 24 HOURS")


def trailing_windows(runs: DataFrame) -> DataFrame:
    """Add the bounds of the 24-hour window ending at ``logical_time``, with its end date as ``file_stamp``."""
    end = col("logical_time")
    return runs.withColumns(
        {
            "from_epoch": epoch_seconds(trailing_start(end)),
            "to_epoch": epoch_seconds(end),
            "file_stamp": day_stamp(end, century=True),
        }
    )

"""Exact active-listener counts and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from playlog.functions.times import week_start
from playlog.operators.plays import filter_dated, listen_date
from playlog.sources.scratch import materialize

ACTIVITY_WINDOWS = (1, 7, 28)


def listener_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention, with listeners grouped into cohorts by the week of their first play."""
    listener_weeks = (
        filter_dated(plays)
        .select("user_name", week_start(col("dt_listen")).alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("user_name"))
    activity = listener_weeks.withColumn("cohort_week", cohort_week).groupBy(
        "cohort_week", "week"
    )
    activity = materialize(activity.agg(count("*").alias("n_active")))

    weeks_to_end = datediff(activity.agg(F.max("week")).scalar(), "cohort_week") / 7
    cohort_spine = (
        activity.filter(col("week") == col("cohort_week"))
        .select(
            "cohort_week",
            col("n_active").alias("cohort_size"),
            weeks_to_end.cast("int").alias("last"),
        )
        .withColumn("weeks_since", explode(sequence(lit(0), "last")))
        .withColumn("week", date_add("cohort_week", col("weeks_since") * 7))
    )
    retention = (col("n_active") / col("cohort_size")).alias("retention")
    zero_filled = cohort_spine.join(activity, ["cohort_week", "week"], "left").fillna(
        0, "n_active"
    )
    return zero_filled.select(
        "cohort_week", "weeks_since", "cohort_size", "n_active", retention
    )


def rolling_active_listeners(
    plays: DataFrame, windows: tuple[int, ...] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Return the play count and the distinct listeners per trailing window for every date in the history.

    To count a listener only once per date, each active day is forward-filled until their next active day.
    Intervals with the same start and length are pre-aggregated before being exploded into dates.
    """
    next_active_date = lead("listen_date").over(
        Window.partitionBy("user_name").orderBy("listen_date")
    )
    intervals = materialize(
        filter_dated(plays)
        .groupBy("user_name", listen_date())
        .count()
        .withColumn(
            "n_days",
            least(datediff(next_active_date, "listen_date"), lit(max(windows))),
        )
        .groupBy(unix_date("listen_date").alias("day"), "n_days")
        .agg(count("*").alias("n_listeners"), F.sum("count").alias("n_plays"))
    )
    exploded = intervals.withColumn("age", explode(sequence(lit(0), col("n_days") - 1)))
    date_spine = intervals.agg(sequence(F.min("day"), F.max("day")).alias("days"))

    def sum_within_days(column: str, days: int) -> Column:
        return coalesce(F.sum(when(col("age") < days, col(column))), lit(0))

    return (
        date_spine.select(explode("days").alias("day"))
        .join(exploded.withColumn("day", col("day") + col("age")), "day", "left")
        .groupBy(date_from_unix_date("day").alias("listen_date"))
        .agg(
            sum_within_days("n_plays", 1).alias("n_plays"),
            *(
                sum_within_days("n_listeners", days).alias(f"active_{days}d")
                for days in windows
            ),
        )
    )

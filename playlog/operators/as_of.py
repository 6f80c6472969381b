"""As-of (point-in-time) join: match each row to the version of its key in effect at the row's time.

To avoid a range join, rows and versions are unioned into one sorted timeline and the latest version is
forward-filled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, last

from playlog.functions.times import to_local_date
from playlog.operators.skew import lookup_join, split_by_hot_keys
from playlog.sources.scratch import materialize


def _forward_fill(timeline: DataFrame, keys: list[str], time_column: str) -> DataFrame:
    """Return the non-version rows, each filled with the latest version at or before its timestamp."""
    window = Window.partitionBy(*keys).orderBy(
        asc_nulls_first(time_column), col("version").isNull()
    )
    latest = last("version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn("latest", latest).filter(col("version").isNull())
    return filled.withColumn("version", col("latest")).drop("latest")


def _forward_fill_by_day(timeline: DataFrame, key: str, time_column: str) -> DataFrame:
    """Forward-fill hot keys, limiting each window partition to the distinct timestamps of one day.

    Each day is seeded with the latest version from earlier days, given a null timestamp so it sorts first.
    """
    day = to_local_date(col(time_column)).alias("day")
    rows = timeline.filter(col("version").isNull()).drop("version")
    versions = timeline.filter(col("version").isNotNull()).select(
        key, day, time_column, "version"
    )
    timestamps = rows.select(key, day, time_column).dropna().distinct()
    entries = materialize(versions.unionByName(timestamps, allowMissingColumns=True))

    earlier_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_seeds = (
        entries.groupBy(key, "day")
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.max("version").over(earlier_days))
        .dropna(subset="version")
    )
    filled = _forward_fill(
        entries.unionByName(day_seeds, allowMissingColumns=True),
        [key, "day"],
        time_column,
    )
    return lookup_join(rows, filled.drop("day"), [key, time_column], "left")


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Add the latest ``version`` of each row's key at or before its timestamp, or null if there is none.

    ``versions`` must have the key, the wall-clock time, and a ``version`` struct that sorts chronologically.
    """
    versions = materialize(
        versions.dropna()
        .groupBy(key, time_column)
        .agg(F.max("version").alias("version"))
    )
    regular_df, hot_df = split_by_hot_keys(
        df.unionByName(versions, allowMissingColumns=True), [key]
    )
    joined = _forward_fill(regular_df, [key], time_column)
    return (
        joined
        if hot_df is None
        else joined.unionByName(_forward_fill_by_day(hot_df, key, time_column))
    )

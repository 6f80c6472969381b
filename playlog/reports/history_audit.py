"""Play history audits: source reconciliation, artist coverage and internal consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    when,
)

from playlog.functions.times import LOAD_LAG_DAYS, to_local_date, utc_wall_time
from playlog.operators import tracks
from playlog.operators.columns import select_with_aliases
from playlog.operators.lookups import parse_lookups
from playlog.operators.plays import (
    PLAY_KEY_COLUMNS,
    collect_distinct_days,
    with_key_columns,
    listen_date,
    filter_days,
    filter_has_artist,
)
from playlog.operators.responses import get_latest_pages, is_successful
from playlog.operators.sessions import play_span_aggregates, merged_span_aggregates
from playlog.operators.skew import lookup_join
from playlog.operators.windows import trailing_start, trailing_windows
from playlog.schemas import PLAY_COLUMNS
from playlog.sources.scratch import materialize


def reconcile_history(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Return keys whose row counts differ between the landed pages and the history, for landed days only."""
    pages = tracks.parse_pages(get_latest_pages(responses)).filter(
        col("tracks").isNotNull()
    )
    pages = materialize(pages.select("user_name", "window_day", "tracks"))
    landed_days = pages.select(
        "user_name", col("window_day").alias("listen_date")
    ).distinct()

    source = with_key_columns(tracks.extract_plays_from_pages(pages))
    target = filter_days(history, collect_distinct_days(pages, col("window_day")))
    target = target.select("user_name", listen_date(), "surrogate_key").dropna()
    target = lookup_join(target, landed_days, ["user_name", "listen_date"], "left_semi")
    combined = source.select(*PLAY_KEY_COLUMNS, lit(False).alias("is_saved")).union(
        target.select(*PLAY_KEY_COLUMNS, lit(True))
    )
    finding = (
        when(col("n_saved") == 0, "not_saved")
        .when(col("n_source") == 0, "not_in_source")
        .otherwise("count_differs")
    )
    return (
        combined.groupBy(*PLAY_KEY_COLUMNS)
        .agg(
            count_if(~col("is_saved")).alias("n_source"),
            count_if("is_saved").alias("n_saved"),
        )
        .filter(col("n_source") != col("n_saved"))
        .withColumn("finding", finding)
    )


def late_play_report(history: DataFrame) -> DataFrame:
    """Report ingestion lag in days and the number of late-arriving plays for each listen date."""
    lag = datediff(to_local_date(utc_wall_time(col("dt_insert"))), listen_date())
    late_listener = when(lag > LOAD_LAG_DAYS, col("user_name"))
    lags = history.select(
        listen_date(), lag.alias("lag"), late_listener.alias("late_listener")
    ).dropna(subset="lag")
    # Compute the percentile from a histogram with one row per day and lag.
    day_window = Window.partitionBy("listen_date")
    reaches_p99 = (
        F.sum("count").over(day_window.orderBy("lag")) * 100
        >= F.sum("count").over(day_window) * 99
    )
    daily_stats = (
        lags.groupBy("listen_date", "lag")
        .agg(count("*").alias("count"), count("late_listener").alias("n_late"))
        .withColumn("reaches_p99", reaches_p99)
        .groupBy("listen_date")
        .agg(
            F.sum("count").alias("n_plays"),
            F.sum("n_late").alias("n_late"),
            F.min(when(col("reaches_p99"), col("lag"))).alias("p99_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
    late_listener_counts = lags.groupBy("listen_date").agg(
        count_distinct("late_listener").alias("n_late_listeners")
    )
    return daily_stats.join(late_listener_counts, "listen_date").select(
        "listen_date",
        "n_plays",
        "n_late",
        "n_late_listeners",
        "p99_lag_days",
        "max_lag_days",
    )


def repeated_play_keys(history: DataFrame) -> DataFrame:
    """Find duplicate keys per listener, classified as ``repeat`` (same play) or ``collision`` (different plays).

    Duplicates are detected from the key columns alone, so only the matching rows are compared in full.
    """
    keys = ["user_name", "surrogate_key"]
    keyed_plays = history.filter(col("surrogate_key").isNotNull())
    key_counts = keyed_plays.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.min("dt_insert").alias("first_insert"),
        F.max("dt_insert").alias("last_insert"),
    )
    duplicate_keys = materialize(key_counts.filter(col("n_rows") > 1))
    variants = lookup_join(
        keyed_plays.select(*keys, *PLAY_COLUMNS), duplicate_keys, keys
    ).distinct()
    finding = (
        when(col("n_variants") > 1, "collision").otherwise("repeat").alias("finding")
    )
    return (
        variants.groupBy(*duplicate_keys.columns)
        .agg(count("*").alias("n_variants"))
        .select(*keys, "n_rows", "n_variants", finding, "first_insert", "last_insert")
    )


def artist_coverage_gaps(
    history: DataFrame, artists: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return played artist names missing from the artist table, with play statistics and lookup status."""
    play_stats = (
        filter_has_artist(history)
        .groupBy("artist_name")
        .agg(
            count("*").alias("n_plays"),
            count_distinct("user_name").alias("n_listeners"),
            F.max("dt_listen").alias("last_play"),
        )
    )
    reason = (
        when(bool_or(col("outcome") == "found"), "found_not_saved")
        .when(bool_or(is_successful()), "not_found")
        .otherwise("failed")
    )
    # Most lookups are for artists already saved, so filter those out before parsing the response bodies.
    saved_names = artists.select("artist_name").distinct()
    saved_lookup_keys = select_with_aliases(saved_names, requested_name="artist_name")
    unmatched_responses = lookup_join(
        responses, saved_lookup_keys, ["requested_name"], "left_anti"
    )
    lookups_by_name = parse_lookups(unmatched_responses).groupBy(
        col("requested_name").alias("artist_name")
    )
    return (
        play_stats.join(saved_names, "artist_name", "left_anti")
        .join(lookups_by_name.agg(reason.alias("reason")), "artist_name", "left")
        .fillna("never_requested", "reason")
    )


def trailing_window_plays(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Return each export run's 24-hour window with the count and time range of the saved plays in it.

    A window spans the end of one day and the start of the next. Its bounds are unioned with the listener's
    plays on those days and running aggregates are read at each bound, avoiding a range join of runs to plays.
    """
    run_keys = ["user_name", "logical_time"]
    end_time = col("logical_time")
    bound_time = explode(array(trailing_start(end_time), end_time))
    bounds = runs.select(*run_keys).distinct().withColumn("dt_listen", bound_time)
    plays_by_time = filter_days(
        history, collect_distinct_days(bounds, listen_date())
    ).groupBy("user_name", "dt_listen")
    timeline = bounds.unionByName(
        plays_by_time.agg(*play_span_aggregates()), allowMissingColumns=True
    )

    # A play tied with a bound counts as later than it, making the start inclusive and the end exclusive.
    day_window = Window.partitionBy("user_name", listen_date()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = day_window.orderBy("dt_listen", end_time.isNull())
    desc_window = day_window.orderBy(desc("dt_listen"), end_time.isNotNull())
    is_end = col("dt_listen") == end_time
    running_aggs = {
        column: when(is_end, agg_fn(column).over(asc_window)).otherwise(
            agg_fn(column).over(desc_window)
        )
        for column, agg_fn in (
            ("first_play", F.min),
            ("last_play", F.max),
            ("n_plays", F.sum),
        )
    }
    run_stats = (
        timeline.withColumns(running_aggs)
        .filter(end_time.isNotNull())
        .groupBy(*run_keys)
        .agg(*merged_span_aggregates())
    )
    run_windows = lookup_join(
        trailing_windows(runs.select("run_id", *run_keys)), run_stats, run_keys
    ).fillna(0, "n_plays")
    return run_windows.select(
        "run_id",
        "user_name",
        "from_epoch",
        "to_epoch",
        "file_stamp",
        "n_plays",
        "first_play",
        "last_play",
    )

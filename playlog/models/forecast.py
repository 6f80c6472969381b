"""Forecast next week's play count for each artist."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count_if, datediff, lit, sort_array

from playlog.operators.plays import filter_before, listen_date, filter_has_artist
from playlog.sources.scratch import materialize

LOOKBACK_WEEKS = (12, 8, 4)


def _week_column_name(weeks_ago: int) -> str:
    return f"week_{weeks_ago}"


def _median(values: list[Column]) -> Column:
    sorted_values = sort_array(array(*values))
    return (sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]) / 2


def _forecast(totals: Mapping[str, int], min_lag: int, lookback: int) -> Column:
    """Multiply the artist's median weekly share, from ``min_lag`` weeks ago backwards, by the latest total volume."""
    weeks = [
        week
        for week in map(_week_column_name, range(min_lag, min_lag + lookback))
        if totals[week]
    ]
    if not weeks:
        return lit(0.0)
    return _median([col(week) / totals[week] for week in weeks]) * totals[weeks[0]]


def forecast_artist_plays(plays: DataFrame, cutoff: date) -> DataFrame:
    """Return each artist's plays in the week before ``cutoff`` and a forecast for the week starting on it.

    The median minimizes absolute error and is robust to spikes from a single listener. The lookback
    window is chosen by backtesting each candidate length against the last observed week.
    """
    weeks_ago = ceil(datediff(lit(cutoff), listen_date()) / 7)
    lags = range(1, max(LOOKBACK_WEEKS) + 2)
    weekly_plays = materialize(
        filter_has_artist(filter_before(plays, cutoff))
        .groupBy("artist_name")
        .agg(
            *(count_if(weeks_ago == lag).alias(_week_column_name(lag)) for lag in lags)
        )
    )
    totals = (
        weekly_plays.agg(
            *(F.sum(week).alias(week) for week in map(_week_column_name, lags))
        )
        .first()
        .asDict()
    )
    last_week = col(_week_column_name(1))
    error_exprs = (
        F.sum(F.abs(_forecast(totals, 2, lookback) - last_week))
        for lookback in LOOKBACK_WEEKS
    )
    errors = dict(zip(LOOKBACK_WEEKS, weekly_plays.agg(*error_exprs).first()))
    best_lookback = min(LOOKBACK_WEEKS, key=lambda lookback: errors[lookback] or 0.0)
    return weekly_plays.select(
        "artist_name",
        last_week.alias("last_week_plays"),
        _forecast(totals, 1, best_lookback).alias("forecast_plays"),
    )

"""Approximate aggregations with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from playlog.plans.maintenance import update_audience_sketches
from playlog.queries.rehearsal import create_scratch_warehouse
from playlog.reports import estimates
from playlog.sources.tables import read_table


def approx_artist_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly listener sketches per artist and use them to estimate distinct listener counts.

    The sketches are mergeable, so later loads can update them incrementally without rescanning the history.
    """
    warehouse = create_scratch_warehouse(spark, folder)
    update_audience_sketches(warehouse, read_table(spark, folder, "plays"))
    return estimates.artist_audience(warehouse.read("artist_audience"))


def approx_daily_play_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of daily plays per listener, for choosing page sizes and request budgets.

    The total day count and the count of days that need multiple pages are exact.
    """
    return estimates.daily_play_quantiles(read_table(spark, folder, "plays"))


def approx_heavy_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter tracks that account for at least 0.1% of all plays.

    Counts are estimated in a single pass over the plays.
    """
    return estimates.find_heavy_hitter_tracks(read_table(spark, folder, "plays"))

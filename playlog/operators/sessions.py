"""Sessionize plays and find transitions without sorting a high-volume listener's plays in a single task.

Regular listeners use a window partitioned by listener. For hot keys, plays are bucketed into time slots the
length of the session gap. Plays in one slot always share a session, so they are pre-aggregated to one span
before any shuffle by listener. The number of spans per listener is bounded by time range, not play count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, when

from playlog.functions.times import to_local_date, time_bucket
from playlog.operators.plays import filter_dated
from playlog.operators.ranking import first_per_group
from playlog.operators.skew import lookup_join, split_by_hot_keys
from playlog.sources.scratch import materialize

GAP_MINUTES = 30

_SLOT_KEYS = ("user_name", "slot")


def slot() -> Column:
    """Return the time slot of a play. Slots never cross midnight."""
    return time_bucket(col("dt_listen"), GAP_MINUTES).alias("slot")


def _gap_interval() -> Column:
    return expr(f"INTERVAL {GAP_MINUTES} MINUTES")


def _within_gap(earlier: Column, later: Column) -> Column:
    return later <= earlier + _gap_interval()


def is_near_midnight() -> Column:
    """Return whether a span is close enough to midnight that its session may extend into another day."""
    return to_local_date(col("first_play") - _gap_interval()) != to_local_date(
        col("last_play") + _gap_interval()
    )


def play_span_aggregates() -> list[Column]:
    """Return the ``first_play``, ``last_play`` and ``n_plays`` aggregates for a group of plays."""
    return [
        F.min("dt_listen").alias("first_play"),
        F.max("dt_listen").alias("last_play"),
        count("*").alias("n_plays"),
    ]


def merged_span_aggregates() -> list[Column]:
    """Return the aggregates that merge spans produced by `play_span_aggregates`."""
    return [
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.sum("n_plays").alias("n_plays"),
    ]


def aggregate_slot_spans(plays: DataFrame) -> DataFrame:
    """Aggregate timestamped plays into one span per listener and slot."""
    return filter_dated(plays).groupBy("user_name", slot()).agg(*play_span_aggregates())


def _number_sessions(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add a 1-based ``session_no`` that increments after each gap over 30 minutes. Rows may overlap in time."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = df.withColumn(
        "starts", when(_within_gap(prev_max_end, col(start_col)), 0).otherwise(1)
    )
    return flagged.withColumn(
        "session_no", F.sum("starts").over(window).cast("int")
    ).drop("starts")


def merge_spans(spans: DataFrame, keys: Sequence[str] = ("user_name",)) -> DataFrame:
    """Merge spans into one span per session."""
    sessionized = _number_sessions(spans, keys, "first_play", "last_play")
    return (
        sessionized.groupBy(*keys, "session_no")
        .agg(*merged_span_aggregates())
        .drop("session_no")
    )


def summarize_sessions(
    plays: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign a per-listener ``session_no`` to timestamped plays and apply ``summarize`` to them.

    ``summarize`` is applied separately to regular and hot-key listeners. Regular listeners' plays are already
    partitioned by listener, so grouping them by session needs no further shuffle.
    """
    regular, hot = split_by_hot_keys(filter_dated(plays), ["user_name"])
    summaries = summarize(
        _number_sessions(regular, ["user_name"], "dt_listen", "dt_listen")
    )
    if hot is None:
        return summaries
    slots = _number_sessions(
        aggregate_slot_spans(hot), ["user_name"], "first_play", "last_play"
    )
    slots = materialize(slots.select(*_SLOT_KEYS, "session_no"))
    return summaries.unionByName(
        summarize(lookup_join(hot.select("*", slot()), slots, _SLOT_KEYS))
    )


def _changes(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("dt_listen", "item")
    lead_cols = {
        "next_time": lead("dt_listen").over(window),
        "next_item": lead("item").over(window),
    }
    return (
        plays.withColumns(lead_cols)
        .filter(
            _within_gap(col("dt_listen"), col("next_time"))
            & (col("item") != col("next_item"))
        )
        .select("user_name", "item", "next_item")
    )


def find_transitions(plays: DataFrame, item: Column) -> DataFrame:
    """Return each transition from ``item`` to a different ``next_item`` between consecutive plays in a session.

    Plays are ordered by time, then by item. For hot-key listeners, the first play of each slot is copied into
    the previous slot, since it is the only possible successor of that slot's last play.
    """
    items = filter_dated(plays).select("user_name", "dt_listen", item.alias("item"))
    regular, hot = split_by_hot_keys(items, ["user_name"])
    transitions = _changes(regular, ["user_name"])
    if hot is None:
        return transitions
    bucketed = hot.select("*", slot())
    boundary_plays = first_per_group(
        bucketed, _SLOT_KEYS, ["dt_listen", "item"]
    ).withColumn("slot", col("slot") - 1)
    return transitions.unionByName(
        _changes(bucketed.distinct().unionByName(boundary_plays), _SLOT_KEYS)
    )

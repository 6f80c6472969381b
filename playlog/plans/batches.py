"""Shared helpers for load jobs: batch labels, date chunking and strict mode."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def batch_label(now: datetime) -> str:
    """Return the label for a run's rejected rows. A retry with the same ``now`` overwrites them."""
    return f"{now.astimezone(UTC):%Y%m%dT%H%M%S}"


def chunk_days(days: list[date], chunk_size: int) -> list[list[date]]:
    """Split the days into chunks to be processed sequentially."""
    return [
        days[start : start + chunk_size] for start in range(0, len(days), chunk_size)
    ]


def raise_on_rejects(rejects: DataFrame, reasons: Collection[str]) -> None:
    """Raise `RejectedInputError` if any row was rejected for one of the given reasons."""
    example = rejects.filter(col("reason").isin(*reasons)).drop("raw").first()
    if example:
        raise RejectedInputError(f"{example.reason}: {example.asDict()}")

"""Filter and deduplicate service responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from playlog.operators.ranking import first_per_group
from playlog.schemas import PAGE_KEY


def is_successful() -> Column:
    """Return whether a response has status 200. A timeout has a null status and counts as a failure."""
    return col("status").eqNullSafe(200)


def get_latest_per_key(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched response per key, breaking ties by latest arrival (``response_id``)."""
    return first_per_group(responses, keys, [desc("fetched_at"), desc("response_id")])


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Return the latest successful response for each listener, day and page."""
    return get_latest_per_key(responses.filter(is_successful()), PAGE_KEY)


def get_successful_days(responses: DataFrame) -> DataFrame:
    """Return each ``window_day`` with a successful response. A rerun overwrites only these days."""
    return responses.filter(is_successful()).select("window_day").distinct()

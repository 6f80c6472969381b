"""Predict which listeners are about to lapse (churn)."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from playlog.operators.plays import filter_before, listen_date
from playlog.sources.scratch import materialize

RECENT_DAYS = (7, 14, 28, 56)
REGULARIZATION = 0.01
TOLERANCE = 1e-4
# Round the weights, because further digits depend on the order in which the examples were summed.
ROUNDING_DIGITS = 6


def _build_snapshots(
    plays: DataFrame, cutoff: date, horizon_days: int, training_periods: int
) -> DataFrame:
    """Build each listener's feature snapshots at the cutoff (``period`` 0) and at whole horizons before it.

    The outcome is known for the earlier periods: ``label`` is 1 if no play followed within the horizon.
    """
    days_ago = datediff(lit(cutoff), "listen_date") - col("period") * horizon_days
    listener_days = (
        filter_before(plays, cutoff)
        .select("user_name", listen_date())
        .distinct()
        .withColumn("period", explode(lit(list(range(training_periods + 1)))))
    )
    days_before_snapshot = when(days_ago > 0, days_ago)
    recency = F.min(days_before_snapshot)
    tenure = F.max(days_before_snapshot)
    frequency = count(days_before_snapshot)
    features = [
        recency,
        tenure,
        frequency,
        frequency / tenure,
        recency * frequency / tenure,
    ]
    features += [
        count_if(days_before_snapshot <= window_days) for window_days in RECENT_DAYS
    ]
    snapshots = listener_days.groupBy("user_name", "period").agg(
        recency.alias("days_silent"),
        array(*map(log1p, features)).alias("figures"),
        (count_if(days_ago.between(1 - horizon_days, 0)) == 0)
        .cast("double")
        .alias("label"),
    )
    return snapshots.filter(col("days_silent").isNotNull())


def _fit_lapse_probability(training_df: DataFrame) -> Column:
    """Fit the lapse probability given ``figures``, or return the smoothed base rate if either class is missing."""
    n_examples, n_lapsed = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_lapsed in (0, n_examples):
        return lit((n_lapsed + 1) / (n_examples + 2))
    examples = training_df.select("label", array_to_vector("figures").alias("features"))
    model = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE).fit(examples)
    intercept, *weights = (
        round(float(weight), ROUNDING_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        col("figures")[index] * weight for index, weight in enumerate(weights)
    )
    return 1 / (1 + exp(-log_odds))


def lapse_probabilities(
    plays: DataFrame, cutoff: date, horizon_days: int = 14, training_periods: int = 2
) -> DataFrame:
    """Predict each listener's probability of no plays in the ``horizon_days`` from ``cutoff``.

    Only plays before the cutoff are used. A logistic regression is trained on recency and frequency features
    over the last ``training_periods`` horizons, so it has at most that many examples per listener.
    """
    snapshots = materialize(
        _build_snapshots(plays, cutoff, horizon_days, training_periods)
    )
    probability = _fit_lapse_probability(snapshots.filter(col("period") > 0)).alias(
        "lapse_probability"
    )
    return snapshots.filter(col("period") == 0).select(
        "user_name", "days_silent", probability
    )

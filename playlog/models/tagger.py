"""Text classifier that predicts an artist's main tag from its biography.

The model is a table of word-tag weights and prediction is a join, so neither the vocabulary nor the
set of tags has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from playlog.functions.text import main_tag
from playlog.operators.lookups import get_latest_found
from playlog.operators.ranking import first_per_group
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize, materialize_with_total

# Pseudo-count added to each word's document frequency to down-weight rare words.
SMOOTHING = 5
# Minimum smoothed fraction of a word's biographies that must have a tag for the word to predict it.
MIN_PRECISION = 0.05


def is_held_out(name: Column) -> Column:
    """Check whether a name is in the deterministic 25% holdout set used to measure accuracy."""
    return md5(name) < "4"


def _words(text: Column) -> Column:
    plain_text = lower(regexp_replace(text, "<[^<>]*+>", " "))
    return array_distinct(regexp_extract_all(plain_text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _explode_words(artists: DataFrame, column: str) -> DataFrame:
    return artists.select(column, explode("words").alias("word"))


def learn_word_weights(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the weight of each ``word`` for a ``tag`` as its precision times the log of its lift."""
    counts = materialize(_explode_words(train_df, "tag").groupBy("word", "tag").count())
    doc_freqs = counts.groupBy("word").agg(F.sum("count").alias("seen"))
    precision = col("count") / (col("seen") + SMOOTHING)
    features = lookup_join(counts, doc_freqs, ["word"]).filter(
        (col("count") > 1) & (precision >= MIN_PRECISION)
    )
    return (
        lookup_join(features, priors, ["tag"], keys_from=counts)
        .filter(precision > col("prior"))
        .select(
            "word", "tag", (precision * log(precision / col("prior"))).alias("weight")
        )
    )


def predict_main_tags(responses: DataFrame) -> DataFrame:
    """Return a ``predicted_tag`` for each untagged or held-out name, defaulting to the most common tag."""
    tag = main_tag(col("tags")).alias("tag")
    words = _words(col("biography")).alias("words")
    artists = materialize(
        get_latest_found(responses).select("requested_name", tag, words)
    )
    is_train = col("tag").isNotNull() & ~is_held_out(col("requested_name"))
    train_df = artists.filter(is_train)
    inference_df = artists.filter(~is_train)

    tag_counts, n_train = materialize_with_total(
        train_df.groupBy("tag").count(), col("count")
    )
    priors = tag_counts.select("tag", (col("count") / max(n_train, 1)).alias("prior"))
    weights = materialize(learn_word_weights(train_df, priors))
    most_common_tag = tag_counts.agg(
        F.min(struct(-col("count"), "tag"))["tag"]
    ).scalar()

    weighted_words = lookup_join(
        _explode_words(inference_df, "requested_name"), weights, ["word"]
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    score = F.sum(col("weight").cast("decimal(18, 9)")).alias("score")
    scores = weighted_words.groupBy("requested_name", "tag").agg(score)
    top_tags = first_per_group(scores, ["requested_name"], [desc("score"), "tag"])
    return (
        inference_df.withColumnRenamed("tag", "true_tag")
        .join(top_tags, "requested_name", "left")
        .select(
            "requested_name",
            "true_tag",
            coalesce("tag", most_common_tag).alias("predicted_tag"),
        )
    )

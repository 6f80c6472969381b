"""Model training and inference queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlog.models import (
    embeddings,
    forecast,
    lapse,
    recommendations,
    segments,
    tagger,
)
from playlog.sources.tables import read_table, read_tables

# Models train on plays before this date so that the following weeks can be used for evaluation.
CUTOFF = date(2024, 3, 4)


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten previously unplayed artists to each listener.

    Artists are ranked by how widely listeners with similar taste played them before ``cutoff``.
    """
    return recommendations.recommend_artists(
        read_table(spark, data_dir, "plays"), cutoff
    )


def listener_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by the tags of the artists they play.

    A large distance indicates that a listener is a poor fit for their segment.
    """
    plays, artists = read_tables(spark, data_dir, "plays", "artists")
    return segments.cluster_listeners_by_taste(plays, artists)


def predict_listener_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each listener's probability of having no plays in the next two weeks.

    The prediction window starts on ``cutoff``, and only earlier plays are used.
    """
    return lapse.lapse_probabilities(read_table(spark, data_dir, "plays"), cutoff)


def predict_artist_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a main tag for untagged artists with a model trained on biographies.

    A quarter of the tagged artists are held out and also scored, so accuracy can be measured from the
    result.
    """
    return tagger.predict_main_tags(read_table(spark, data_dir, "artist_responses"))


def forecast_artist_plays(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each artist's play count for the next week.

    The forecast week starts on ``cutoff``, and only earlier plays are used.
    """
    return forecast.forecast_artist_plays(read_table(spark, data_dir, "plays"), cutoff)


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train track embeddings for radio and next-track suggestions.

    Tracks played in similar contexts have a high dot product. All vectors have unit length.
    """
    return embeddings.train_track_embeddings(read_table(spark, data_dir, "plays"))

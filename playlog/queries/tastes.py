"""Queries for tags, artist affinity and listener similarity."""

from pyspark.sql import DataFrame, SparkSession

from playlog.reports import affinity, lookups, tags
from playlog.sources.tables import read_table, read_tables


def plays_with_artist_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with its artist record and tags.

    Several artist records may share a name. One is chosen, so the result has exactly one row per play.
    """
    plays, artists = read_tables(spark, data_dir, "plays", "artists")
    return tags.plays_with_artist_tags(plays, artists)


def plays_with_tags_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the artist tags known at the time of the play (an as-of join).

    Later lookups never change a row, so the result can be used for training without data leakage.
    """
    plays, artist_responses = read_tables(spark, data_dir, "plays", "artist_responses")
    return tags.plays_with_tags_as_of(plays, artist_responses)


def artist_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each artist's tag history, which the upsert does not preserve.

    Returns one row per run of consecutive lookups with the same tags, with its validity interval (SCD Type 2).
    """
    return tags.artist_tag_history(read_table(spark, data_dir, "artist_responses"))


def monthly_tag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's share of plays per month.

    A play counts for every tag of its artist, so a month's shares may add up to more than 1.
    """
    plays, artists = read_tables(spark, data_dir, "plays", "artists")
    return tags.monthly_tag_share(plays, artists)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tags that co-occur on artists.

    A pair must share at least two artists. A lift above 1 means the tags co-occur more often than by chance.
    """
    return tags.tag_cooccurrence(read_table(spark, data_dir, "artists"))


def artist_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between artists.

    A transition is two consecutive plays of different artists at most 30 minutes apart.
    """
    return affinity.artist_transitions(read_table(spark, data_dir, "plays"))


def co_listened_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten other artists by audience overlap for each artist.

    Overlap is the exact Jaccard index of two audiences that share at least two listeners.
    """
    return affinity.co_listened_artists(read_table(spark, data_dir, "plays"))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listeners who play similar sets of artists.

    Both must have five or more artists and a Jaccard index of at least 0.4. The search may rarely miss a
    pair, but the reported metrics are exact.
    """
    return affinity.find_similar_listeners(read_table(spark, data_dir, "plays"))


def next_track_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks played directly after each track, ranked by distinct listeners."""
    return affinity.next_track_suggestions(read_table(spark, data_dir, "plays"))


def resolved_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per artist, aggregated across all spellings of its name."""
    return lookups.resolved_artist_totals(
        *read_tables(spark, data_dir, "plays", "artist_responses")
    )


def artist_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month growth of each artist's service-wide listener count."""
    return lookups.artist_popularity_trend(
        read_table(spark, data_dir, "artist_responses")
    )

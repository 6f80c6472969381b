"""Test the models on holdout splits of the sample tables and on small synthetic inputs."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from playlog.models import (
    embeddings,
    forecast,
    lapse,
    recommendations,
    segments,
    tagger,
)
from playlog.operators.plays import filter_before
from playlog.queries import predictions
from playlog.queries.predictions import CUTOFF
from playlog.sources.tables import read_table
from tests.support.builders import artist, parse_timestamp, found, play
from tests.support.frames import table, values
from tests.support.sql import connect_duckdb

PLAYS_BEFORE_CUTOFF = f"plays WHERE dt_listen < DATE '{CUTOFF}'"
PLAYS_SINCE_CUTOFF = f"plays WHERE dt_listen >= DATE '{CUTOFF}'"
USER_ARTISTS_SQL = "SELECT user_name, list(DISTINCT artist_name) FROM {} AND artist_name <> '' GROUP BY 1"

# Plays at the cutoff or without a timestamp, which must not leak into training.
EXCLUDED_PLAYS = [
    play(time=str(CUTOFF), artist="Future", user=user) for user in ("ann", "new")
] + [play(time=None)]


@pytest.fixture(scope="module")
def folder(sample_tables):
    return sample_tables("sf0.1")


@pytest.fixture(scope="module")
def truth(folder):
    with connect_duckdb(folder) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def days_before_cutoff(days: int) -> str:
    return str(CUTOFF - timedelta(days=days))


def test_recommendations_beat_popularity_baseline(spark, folder, truth):
    train_artists = dict(truth(USER_ARTISTS_SQL.format(PLAYS_BEFORE_CUTOFF)))
    test_artists = dict(truth(USER_ARTISTS_SQL.format(PLAYS_SINCE_CUTOFF)))
    listener_counts = Counter(itertools.chain(*train_artists.values()))
    popular_artists = sorted(
        listener_counts, key=lambda name: (-listener_counts[name], name)
    )
    recommendations_by_user = defaultdict(list)
    for user, *row in values(predictions.recommend_artists(spark, folder)):
        recommendations_by_user[user].append(row)
    assert recommendations_by_user.keys() == train_artists.keys()

    hits = baseline_hits = 0
    for user, rows in recommendations_by_user.items():
        (ranks, names, scores), seen, held_out = (
            zip(*rows),
            set(train_artists[user]),
            set(test_artists.get(user, [])),
        )
        assert ranks == tuple(range(1, 11))
        assert len(set(names) - seen) == 10
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(held_out.intersection(names))
        baseline_hits += len(
            held_out.intersection(
                [name for name in popular_artists if name not in seen][:10]
            )
        )
    assert hits > baseline_hits


@pytest.mark.parametrize(
    "model",
    [
        recommendations.recommend_artists,
        lapse.lapse_probabilities,
        forecast.forecast_artist_plays,
    ],
)
def test_predictions_ignore_future_plays_and_row_order(spark, folder, model):
    plays_df = read_table(spark, folder, "plays")
    shuffled_train_df = filter_before(plays_df, CUTOFF).repartition(5, "song_name")
    assert values(model(shuffled_train_df, CUTOFF)) == values(model(plays_df, CUTOFF))


def test_recommends_all_unseen_artists_in_small_catalog(spark):
    user_artists = {"ann": ["A", "", None], "bob": ["A", "B"], "eve": ["A", "B", "C"]}
    plays = [
        play(time="2024-01-01", artist=name, user=user)
        for user in user_artists
        for name in user_artists[user]
    ]
    result_df = recommendations.recommend_artists(
        table(spark, "plays", plays + EXCLUDED_PLAYS), CUTOFF
    )
    assert values(result_df, "user_name", "artist_name") == [
        ("ann", "B"),
        ("ann", "C"),
        ("bob", "C"),
    ]


def test_segments_are_compact_with_correct_centroid_distances(spark, folder, truth):
    tags_sql = "SELECT DISTINCT artist_name, lower(trim(unnest(tags), ' ')) AS tag FROM artists"
    counts = truth(
        f"""SELECT user_name, tag, count(*) FROM plays JOIN ({tags_sql}) USING (artist_name)
        WHERE tag <> '' AND artist_name <> '' GROUP BY ALL"""
    )
    users, user_index = np.unique([row[0] for row in counts], return_inverse=True)
    _, tag_index = np.unique([row[1] for row in counts], return_inverse=True)
    vectors = np.zeros((len(users), tag_index.max() + 1))
    vectors[user_index, tag_index] = [count for *_, count in counts]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    rows = values(predictions.listener_taste_segments(spark, folder))
    names, _, labels, distances = map(np.array, zip(*rows))
    assert list(names) == list(users)
    assert set(labels) == set(range(8))
    centroids = np.array(
        [vectors[labels == segment].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), labels], abs=1e-6
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert np.sum(distances**2) <= 0.65 * np.sum((vectors - vectors.mean(axis=0)) ** 2)


def test_clustering_handles_fewer_distinct_vectors_than_segments(spark):
    artists = [
        artist("A", ["Rock", "pop"]),
        artist("A", [" rock"], artist_mbid="a"),
        artist("B", ["jazz"]),
    ]
    user_artists = {"ann": "AAC", "bob": "A", "eve": "B", "untagged": "C"}
    plays_df = table(
        spark,
        "plays",
        [
            play(artist=name, user=user)
            for user in user_artists
            for name in user_artists[user]
        ],
    )
    rows = values(
        segments.cluster_listeners_by_taste(plays_df, table(spark, "artists", artists))
    )
    users, n_plays, labels, distances = zip(*rows)
    assert (users, n_plays) == (("ann", "bob", "eve"), (2, 1, 1))
    assert labels[0] == labels[1] != labels[2]
    assert distances == pytest.approx([0, 0, 0], abs=1e-6)


def test_lapse_predictions_meet_auc_and_brier_score_thresholds(spark, folder, truth):
    days_inactive = dict(
        truth(
            f"SELECT user_name, DATE '{CUTOFF}' - max(dt_listen)::DATE FROM {PLAYS_BEFORE_CUTOFF} GROUP BY 1"
        )
    )
    ((active_users,),) = truth(
        f"SELECT list(DISTINCT user_name) FROM {PLAYS_SINCE_CUTOFF} AND dt_listen < DATE '2024-03-18'"
    )
    rows = values(predictions.predict_listener_lapse(spark, folder))
    assert {user: days for user, days, _ in rows} == days_inactive
    lapsed = np.array([row[0] not in active_users for row in rows])
    probabilities = np.array([row[2] for row in rows])
    area_under_curve = (
        np.sign(probabilities[lapsed][:, None] - probabilities[~lapsed]).mean() + 1
    ) / 2
    assert area_under_curve >= 0.8
    assert np.mean((probabilities - lapsed) ** 2) < lapsed.var()


def test_lapse_probability_defaults_to_half_without_training_examples(spark):
    plays_df = table(
        spark, "plays", [play(time=days_before_cutoff(3)), *EXCLUDED_PLAYS]
    )
    assert values(lapse.lapse_probabilities(plays_df, CUTOFF)) == [("ann", 3, 0.5)]


def test_forecast_beats_previous_week_baseline(spark, folder, truth):
    week_count_sql = (
        f"count(*) FILTER (dt_listen::DATE - DATE '{CUTOFF}' BETWEEN {{}} AND {{}})"
    )
    weekly_counts = truth(
        f"""SELECT artist_name, {week_count_sql.format(-7, -1)}, {week_count_sql.format(0, 6)} FROM plays
        WHERE artist_name <> '' GROUP BY 1 HAVING min(dt_listen) < DATE '{CUTOFF}' ORDER BY 1"""
    )
    rows = values(predictions.forecast_artist_plays(spark, folder))
    assert [row[:2] for row in rows] == [row[:2] for row in weekly_counts]
    error = sum(abs(row[2] - actual) for row, (*_, actual) in zip(rows, weekly_counts))
    assert error < sum(
        abs(last_week - actual) for _, last_week, actual in weekly_counts
    )


def test_forecast_preserves_constant_play_rate(spark):
    daily_plays = [
        play(time=days_before_cutoff(days), artist="Steady") for days in range(1, 99)
    ]
    plays_df = table(
        spark,
        "plays",
        [*daily_plays, play(time="2020-01-01", artist="Forgotten"), *EXCLUDED_PLAYS],
    )
    forecast_df = forecast.forecast_artist_plays(plays_df, CUTOFF)
    assert values(forecast_df) == [("Forgotten", 0, 0.0), ("Steady", 7, 7.0)]


def test_tag_predictions_beat_majority_class_baseline(spark, folder):
    held_out = [
        row[1:]
        for row in values(predictions.predict_artist_tag(spark, folder))
        if row[1]
    ]
    majority_count = max(Counter(actual for actual, _ in held_out).values())
    assert (
        sum(actual == predicted for actual, predicted in held_out) >= 2 * majority_count
    )


def test_held_out_tags_are_excluded_from_training(spark):
    names = [f"Artist {number}" for number in range(60)]
    held_out = [
        name for name in names if hashlib.md5(name.encode()).hexdigest()[0] in "0123"
    ]
    labeled_biographies = itertools.cycle(
        [("Rock", "loud <b>Guitars</b>"), ("rock", "guitars"), ("джаз", "тихая труба")]
    )
    training_examples = zip(sorted(set(names) - set(held_out)), labeled_biographies)
    responses = [
        found(name, tags=["", tag], story=biography)
        for name, (tag, biography) in training_examples
    ]
    responses += [found(name, tags=["secret"], story="труба") for name in held_out]
    responses += [
        found("Untagged", story="filler " * 5000 + "Труба!"),
        found("Wordless", story=None),
    ]
    assert set(
        values(tagger.predict_main_tags(table(spark, "artist_responses", responses)))
    ) == {
        *((name, "secret", "джаз") for name in held_out),
        ("Untagged", None, "джаз"),
        ("Wordless", None, "rock"),
    }


def test_consecutive_held_out_tracks_have_similar_embeddings(spark, folder, truth):
    rows = values(
        embeddings.train_track_embeddings(
            filter_before(read_table(spark, folder, "plays"), CUTOFF)
        )
    )
    vectors = {(name, song): np.array(vector) for name, song, _, vector in rows}
    held_out_pairs = truth(
        f"""SELECT track, lead(track) OVER (PARTITION BY user_name ORDER BY dt_listen, track)
        FROM (SELECT *, (artist_name, song_name) AS track FROM {PLAYS_SINCE_CUTOFF}) ORDER BY ALL"""
    )
    # Skip same-artist transitions as too easy. Negative samples match the popularity of the true next tracks.
    transitions = [
        (a, b)
        for a, b in held_out_pairs
        if a in vectors and b in vectors and a[0] != b[0]
    ]
    negatives = random.Random(0).sample([b for _, b in transitions], len(transitions))
    is_closer = [
        vectors[a] @ vectors[b] > vectors[a] @ vectors[negative]
        for (a, b), negative in zip(transitions, negatives)
    ]
    assert np.mean(is_closer) > 0.6


def test_every_named_track_gets_a_unit_vector(spark):
    start = parse_timestamp("2024-03-01")
    sessions = {"ann": "ABABAB", "bob": "CDCDCD"}
    plays = [
        play(song, start + timedelta(minutes=step), song, user)
        for user, songs in sessions.items()
        for step, song in enumerate(songs)
    ]
    edge_case_plays = [play("E", None, "E"), play(""), play(artist=None)]
    rows = values(
        embeddings.train_track_embeddings(
            table(spark, "plays", plays + edge_case_plays)
        )
    )
    assert [row[1:3] for row in rows] == [
        ("A", 3),
        ("B", 3),
        ("C", 3),
        ("D", 3),
        ("E", 1),
    ]
    a, b, c, _, e = (np.array(row[3]) for row in rows)
    assert (a @ a, e @ e) == pytest.approx((1, 1), abs=1e-5)
    assert a @ b > a @ c + 0.5


def test_track_with_same_artist_contexts_is_sent_to_at_most_two_als_blocks(
    spark, monkeypatch
):
    start = parse_timestamp("2024-03-01")
    n_blocks = spark.sparkContext.defaultParallelism
    plays = [
        play(
            f"Song {step}",
            start + timedelta(minutes=step),
            f"Artist {number}",
            f"user {number}",
        )
        for number in range(2 * n_blocks)
        for step in range(6)
    ]
    context_pairs = []
    original_fit = embeddings.ALS.fit

    def spy_fit(estimator, contexts_df):
        context_pairs.extend(values(contexts_df, "id", "context"))
        return original_fit(estimator, contexts_df)

    monkeypatch.setattr(embeddings.ALS, "fit", spy_fit)
    assert embeddings.train_track_embeddings(
        table(spark, "plays", plays)
    ).count() == len(plays)
    assert len({context for _, context in context_pairs}) == len(plays) + 2 * n_blocks
    track_blocks = {(track, context % n_blocks) for track, context in context_pairs}
    assert np.bincount([track for track, _ in track_blocks]).max() <= 2

"""Tests that approximate reports match exact results within their error bounds."""

import itertools
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import length

from playlog.plans.maintenance import update_audience_sketches
from playlog.queries import estimates as queries
from playlog.queries.tastes import approx_similar_listeners
from playlog.reports import affinity, estimates
from tests.support.builders import play
from tests.support.frames import table, values
from tests.support.sql import connect_duckdb

MONTH = "CAST(date_trunc('month', dt_listen) AS DATE)"


@pytest.fixture(scope="module")
def folder(sample_tables):
    return sample_tables("sf0.1")


@pytest.fixture(scope="module")
def exact(folder):
    with connect_duckdb(folder) as conn:
        yield lambda sql: conn.sql(sql).fetchall()


def test_audience_estimates_are_within_tolerance(spark, folder, exact):
    monthly_rows = exact(f"""
        SELECT artist_name, {MONTH}, count(*), list(DISTINCT user_name) FROM plays
        WHERE artist_name <> '' AND dt_listen NOTNULL GROUP BY ALL ORDER BY 1, 2""")
    listeners_to_date = defaultdict(set)
    for estimate, (name, month, n_plays, listeners) in zip(
        values(queries.approx_artist_audience(spark, folder)), monthly_rows, strict=True
    ):
        listeners_to_date[name].update(listeners)
        counts = (
            pytest.approx(len(users), rel=0.05, abs=2)
            for users in (listeners, listeners_to_date[name])
        )
        assert estimate == (name, month, n_plays, *counts)


def test_incremental_loads_update_stored_audience_sketches(spark, warehouse):
    ignored = [play(time=None), play(artist=""), play(artist=None)]
    for batch in (
        [play(), play(user="bob"), *ignored],
        [play(), play(time="2024-01-05", user="eve")],
    ):
        update_audience_sketches(warehouse, table(spark, "plays", batch))
    assert values(estimates.artist_audience(warehouse.read("artist_audience"))) == [
        ("Alpha", date(2024, 1, 1), 1, 1, 1),
        ("Alpha", date(2024, 3, 1), 3, 2, 3),
    ]


def test_audience_sketch_size_is_bounded_at_high_cardinality(spark):
    plays = spark.range(200_000).selectExpr(
        "string(id) AS user_name",
        "'Alpha' AS artist_name",
        "TIMESTAMP_NTZ '2024-03-01' AS dt_listen",
    )
    sketches = estimates.build_audience_sketches(plays)
    assert values(sketches.select(length("listeners")))[0] < 17_000
    (estimate,) = values(estimates.artist_audience(sketches), "listeners_to_date")
    assert estimate == pytest.approx(200_000, rel=0.03)


def test_quantile_rank_error_is_within_tolerance(spark, folder, exact):
    daily_sql = f"SELECT {MONTH} AS month, count(*) AS n FROM plays GROUP BY 1, user_name, CAST(dt_listen AS DATE)"
    counts_by_month = dict(
        exact(
            f"SELECT month, list(n) FROM ({daily_sql}) WHERE month NOTNULL GROUP BY month"
        )
    )
    rows = values(queries.approx_daily_play_quantiles(spark, folder))
    assert [row[:2] for row in rows] == list(
        itertools.product(sorted(counts_by_month), estimates.QUANTILES)
    )
    for month, name, n_days, n_over_page, estimate in rows:
        counts, quantile = counts_by_month[month], estimates.QUANTILES[name]
        assert (n_days, n_over_page) == (
            len(counts),
            sum(count > 200 for count in counts),
        )
        assert estimate in counts
        assert sum(count < estimate for count in counts) <= (quantile + 0.001) * n_days
        assert sum(count <= estimate for count in counts) >= (quantile - 0.001) * n_days


def test_quantiles_are_exact_for_small_input(spark):
    plays_per_user = {"ann": 1, "bob": 2, "eve": 200, "joe": 201}
    plays = [
        play(user=user, artist=None)
        for user, count in plays_per_user.items()
        for _ in range(count)
    ]
    quantiles = estimates.daily_play_quantiles(
        table(spark, "plays", [*plays, play(time=None)])
    )
    assert values(
        quantiles, "quantile_name", "n_days", "n_over_page", "plays_per_day"
    ) == [
        ("p50", 4, 1, 2),
        ("p90", 4, 1, 201),
        ("p99", 4, 1, 201),
        ("p999", 4, 1, 201),
    ]


def assert_heavy_hitter_tracks(actual, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {
        track for track, count in exact_counts.items() if count >= 0.001 * total
    }
    assert {row[:2] for row in actual} >= heavy_hitters
    for artist, song, estimate, total_plays in actual:
        assert total_plays == total
        assert exact_counts[artist, song] >= 0.0008 * total
        assert abs(estimate - exact_counts[artist, song]) <= 0.0002 * total


def test_sample_data_heavy_hitters_are_within_error_bounds(spark, folder, exact):
    counts = exact("""SELECT (artist_name, song_name), count(*) FROM plays
        WHERE artist_name <> '' AND song_name <> '' GROUP BY 1""")
    assert_heavy_hitter_tracks(
        values(queries.approx_heavy_tracks(spark, folder)), dict(counts)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    song = "CASE WHEN id % 1000 < 3 THEN id % 1000 WHEN id % 1000 < 300 THEN -1 ELSE id END"
    plays = spark.range(300_000).selectExpr(
        "'Я, \"B\"' AS artist_name", f"string({song}) AS song_name"
    )
    counts = {
        (artist, song): count
        for artist, song, count in values(plays.groupBy(*plays.columns).count())
    }
    actual = values(estimates.find_heavy_hitter_tracks(plays))
    assert len(actual) == 4
    assert_heavy_hitter_tracks(actual, counts)


def test_similar_listeners_have_exact_jaccard_scores_and_high_recall(
    spark, folder, exact
):
    user_artists = exact(
        "SELECT user_name, list(artist_name) FROM plays WHERE artist_name <> '' GROUP BY 1"
    )
    artist_sets = sorted(
        (user, set(names)) for user, names in user_artists if len(set(names)) >= 5
    )
    expected = {
        (user_a, user_b, len(a & b), len(a & b) / len(a | b))
        for (user_a, a), (user_b, b) in itertools.combinations(artist_sets, 2)
        if len(a & b) / len(a | b) >= 0.4
    }
    actual = values(approx_similar_listeners(spark, folder))
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0


def test_listeners_with_identical_artist_sets_are_always_paired(spark):
    artists = {
        "ann": "abcde",
        "Bob": "edcbaa",
        "few": "abcd",
        "other": "avwxy",
        "Zoe": "abcdefghij",
    }
    plays = [
        play(time=None, artist=name, user=user)
        for user in artists
        for name in [*artists[user], "", None]
    ]
    assert values(affinity.find_similar_listeners(table(spark, "plays", plays))) == [
        ("Bob", "Zoe", 5, 0.5),
        ("Bob", "ann", 5, 1.0),
        ("Zoe", "ann", 5, 0.5),
    ]

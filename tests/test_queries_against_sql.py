"""Check that each query with reference SQL matches DuckDB on sample, edge-case and skewed tables."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest

from playlog import queries
from playlog.operators.skew import find_hot_keys
from playlog.schemas import TABLES
from playlog.sources.tables import read_table
from tests.support.odd_tables import EdgeCaseTableGenerator
from tests.support.sql import assert_matches_sql, connect_duckdb, get_reference_sql

QUERIES = queries.by_name()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Queries with dedicated hot-key handling.
SKEW_AWARE_QUERIES = (
    "append_distinct_plays",
    "append_new_plays",
    "artist_transitions",
    "artists_to_refresh",
    "co_listened_artists",
    "listening_sessions",
    "monthly_tag_share",
    "next_track_suggestions",
    "plays_with_artist_tags",
    "plays_with_tags_as_of",
    "reconcile_history",
    "repeated_play_keys",
)

# One listener, one artist and one duplicated row each account for about a third of the plays.
SKEWED_PLAYS = """
    WITH tripled AS (SELECT plays.*, row_number() OVER () % 4 AS part FROM plays, range(3)),
    newest AS (FROM plays WHERE surrogate_key NOTNULL ORDER BY dt_listen DESC LIMIT 1)
    SELECT * EXCLUDE (part) REPLACE (
        if(part < 2, (SELECT mode(user_name) FROM plays), user_name) AS user_name,
        if(part % 2 = 0, (SELECT mode(artist_name) FROM plays), artist_name) AS artist_name)
    FROM tripled
    UNION ALL
    SELECT newest.* FROM newest, range(20000)
"""
SKEWED_STAGE = f"FROM ({SKEWED_PLAYS}) UNION ALL BY NAME FROM plays_stage"


def write_skewed_tables(source_folder: str, output_folder: Path) -> str:
    sql_overrides = {"plays": SKEWED_PLAYS, "plays_stage": SKEWED_STAGE}
    with connect_duckdb(source_folder) as connection:
        for name, columns in TABLES.items():
            relation = connection.sql(sql_overrides.get(name, f"FROM {name}")).select(
                *columns
            )
            relation.write_parquet(str(output_folder / f"{name}.parquet"))
    return str(output_folder)


@pytest.fixture(scope="module")
def folders(spark, sample_tables, tmp_path_factory):
    return {
        "sample": sample_tables("sf0.01"),
        "odd": EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("odd")),
        "skewed": write_skewed_tables(
            sample_tables("sf0.01"), tmp_path_factory.mktemp("skewed")
        ),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""

    def compare(tables, name):
        session = spark.newSession()
        query = QUERIES[name]
        folder = folders[tables]
        assert session.conf.get("spark.sql.session.timeZone") != "UTC"
        if tables == "skewed":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert_matches_sql(query(session, folder), get_reference_sql(query), folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [
        *product(["sample", "odd"], QUERIES_WITH_SQL),
        *product(["skewed"], SKEW_AWARE_QUERIES),
    ],
)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("key", ["user_name", "artist_name", "surrogate_key"])
def test_skewed_tables_have_hot_keys(spark, folders, key):
    assert find_hot_keys(read_table(spark, folders["skewed"], "plays"), [key])

"""Tests for the artist graph reports, checked against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from playlog.operators.communities import find_communities
from playlog.operators.graphs import connected_components, page_rank
from playlog.operators.skew import find_hot_keys
from playlog.queries import artist_graph as queries
from playlog.queries.shared_sql import LATEST_FOUND_LOOKUPS
from playlog.reports import artist_graph
from playlog.sources.scratch import materialize
from tests.support.builders import NOW, artist_response, artist, found, play, unknown
from tests.support.frames import (
    make_df,
    sort_nulls_first,
    get_physical_plan,
    table,
    values,
)
from tests.support.sql import connect_duckdb


def generate_similar_lists_and_tags(seed: int) -> tuple[dict, dict]:
    """Generate similar-artist lists and tags.

    Covers duplicates, self-loops, empty and unlisted names, a disconnected component and an isolated node.
    """
    rng = random.Random(seed)
    names = [f"Artist {i}" for i in range(30)] + ["artist 1", "Я", "🎸", "Ａ"]
    similar = {
        name: rng.choices([*names, name, "", "Unlisted"], k=rng.randrange(4))
        for name in names
    }
    similar |= {"Island": ["Islet"], "Loner": []}
    tags = {
        name: rng.choices([" ", "Rock", "rock ", "pop", "jazz"], k=2)
        for name in rng.sample(names, 8)
    }
    return similar, tags


SIMILAR, TAGS = generate_similar_lists_and_tags(seed=3)


def build_edges(similar: dict) -> set[tuple[str, str]]:
    return {
        (src, dst)
        for src, targets in similar.items()
        for dst in targets
        if dst not in ("", src)
    }


def build_adjacency(nodes, edges) -> dict:
    neighbours = defaultdict(set, {node: set() for node in nodes})
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    return dict(neighbours)


def compute_hop_distances(neighbours: dict, sources) -> dict:
    distances = dict.fromkeys(sources, 0)
    for node in (queue := list(sources)):
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


NEIGHBOURS = build_adjacency(SIMILAR, build_edges(SIMILAR))


@pytest.fixture(scope="module")
def graph(spark):
    responses = [
        found(name, 1, similar=targets, tags=TAGS.get(name, []))
        for name, targets in SIMILAR.items()
    ]
    ignored = [
        found("Loner", 0, similar=["Outdated"]),
        unknown("Island", 2),
        artist_response("Failed", None, None),
    ]
    return artist_graph.build_similarity_graph(
        table(spark, "artist_responses", responses + ignored)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_ranking_matches_page_rank_with_dangling_node_redistribution(graph):
    edges = build_edges(SIMILAR)
    n_nodes = len(NEIGHBOURS)
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(NEIGHBOURS, 1 / n_nodes)
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(scores, dangling_mass / n_nodes)
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / n_nodes + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    assert values(artist_graph.rank_similar_artists(graph)) == [
        (
            node,
            in_degree[node],
            out_degree[node],
            pytest.approx(scores[node], rel=1e-12),
        )
        for node in sorted(scores)
    ]


def test_hop_distances_are_measured_from_most_played_node(spark, graph):
    played_artists = ["No node"] * 3 + ["Artist 7", "Artist 2"] * 2 + ["Island", None]
    hops = compute_hop_distances(NEIGHBOURS, ["Artist 2"])

    def get_predecessor(node):
        predecessors = (
            neighbour
            for neighbour in NEIGHBOURS[node]
            if node in hops and hops[neighbour] < hops[node]
        )
        return min(predecessors, default=None)

    plays = table(spark, "plays", [play(artist=name) for name in played_artists])
    result = artist_graph.compute_similar_artist_hops(graph, plays)
    assert max(hops.values()) > 2
    assert values(result) == [
        (node, hops.get(node), get_predecessor(node)) for node in sorted(NEIGHBOURS)
    ]


def test_tags_propagate_by_majority_vote_one_hop_at_a_time(graph):
    normalized = {
        name: [tag.strip().lower() for tag in raw_tags if tag.strip()]
        for name, raw_tags in TAGS.items()
    }
    tags = {
        name: artist_tags[0] for name, artist_tags in normalized.items() if artist_tags
    }
    hops = compute_hop_distances(NEIGHBOURS, list(tags))
    for node, distance in hops.items():
        if distance:
            votes = Counter(
                tags[neighbour]
                for neighbour in NEIGHBOURS[node]
                if hops[neighbour] < distance
            )
            tags[node] = min((-count, tag) for tag, count in votes.items())[1]
    expected = [(node, tags.get(node), hops.get(node)) for node in sorted(NEIGHBOURS)]
    assert values(artist_graph.propagate_tags(graph)) == expected


def test_bridged_cliques_form_two_communities_regardless_of_row_order(spark):
    cliques = [[f"{letter}{i}" for i in range(5)] for letter in "ab"]
    similar = {name: clique for clique in cliques for name in clique}
    expected = sort_nulls_first(
        [
            ("alone", "alone", 1),
            *((name, clique[0], 5) for name, clique in similar.items()),
        ]
    )
    similar |= {"a4": [*cliques[0], "b4"], "alone": []}
    responses = [found(name, similar=targets) for name, targets in similar.items()]
    for rows in (responses, responses[::-1]):
        graph = artist_graph.build_similarity_graph(
            table(spark, "artist_responses", rows)
        )
        assert values(artist_graph.detect_artist_communities(graph)) == expected


def test_sample_data_communities_are_connected_with_high_modularity(
    spark, sample_tables
):
    folder = sample_tables("sf0.1")
    with connect_duckdb(folder) as conn:
        similar = dict(
            conn.sql(
                f"SELECT requested_name, similar_names FROM {LATEST_FOUND_LOOKUPS}"
            ).fetchall()
        )
    neighbours = build_adjacency(similar, build_edges(similar))
    rows = values(queries.artist_scenes(spark, folder))
    assert [name for name, *_ in rows] == sorted(neighbours)

    communities = defaultdict(set)
    for name, community_name, community_size in rows:
        communities[community_name, community_size].add(name)
    total_degree = sum(map(len, neighbours.values()))
    modularity = 0.0
    for (community_name, community_size), members in communities.items():
        subgraph = {name: neighbours[name] & members for name in members}
        assert (community_name, community_size) == (min(members), len(members))
        assert compute_hop_distances(subgraph, [community_name]).keys() == members
        volume = sum(len(neighbours[name]) for name in members)
        modularity += (
            sum(map(len, subgraph.values())) / total_degree
            - (volume / total_degree) ** 2
        )
    assert modularity >= 0.6


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_graph_with_two_hubs_yields_two_communities(spark):
    edges = spark.range(2, 50_000).selectExpr("id AS src", "id % 2 AS dst")
    assert find_hot_keys(edges, ["dst"])
    communities = find_communities(edges)
    assert values(communities.groupBy("community").count()) == [
        (0, 24_999),
        (1, 24_999),
    ]


@pytest.fixture
def couples(spark):
    """Return a few megabytes of disjoint edges, small enough for Spark to auto-broadcast.

    The edges are materialized so that Spark has accurate size statistics.
    """
    exprs = "sha2(concat('a', id), 512) AS src", "sha2(concat('b', id), 512) AS dst"
    return materialize(spark.range(10_000).selectExpr(*exprs))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("group", [find_communities, connected_components])
def test_clustering_does_not_broadcast_full_node_table(
    spark, couples, written_plans, group
):
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert values(group(couples)) == sorted(
        (max(edge), min(edge)) for edge in values(couples)
    )
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_page_rank_does_not_broadcast_full_score_table(couples, written_plans):
    ranks = page_rank(couples.selectExpr("src AS node"), couples, iterations=3)
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )
    assert sum(values(ranks, "score")) == pytest.approx(1)


def test_long_path_is_one_connected_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = make_df(
        spark, "src int, dst int", [*zip(nodes, nodes[1:]), (1000, 1001), (2000, 2000)]
    )
    assert values(connected_components(edges)) == [
        *((node, 0) for node in range(1, 300)),
        (1001, 1000),
    ]


def test_identities_are_resolved_transitively_by_shared_id_or_url(spark):
    rng, rows = random.Random(0), []
    for i in range(60):
        # Sample IDs and URLs from the same values to verify that an ID is never matched to a URL.
        ids = {
            column: rng.choice(["", str(rng.randrange(15))])
            for column in ("artist_mbid", "artist_url")
        }
        inserted_at = rng.choice([None, NOW, NOW - timedelta(days=1)])
        rows.append(
            artist(
                f"Name {i % 20}", dt_insert=inserted_at, surrogate_key=f"key {i}", **ids
            )
        )
    by_key = {row["surrogate_key"]: row for row in rows}

    def shares_identifier(left, right):
        return any(
            by_key[left][column] == by_key[right][column] != ""
            for column in ("artist_mbid", "artist_url")
        )

    def get_recency_sort_key(key):
        inserted_at = by_key[key]["dt_insert"]
        return NOW - inserted_at if inserted_at else timedelta.max, key

    neighbours = {
        key: {other for other in by_key if shares_identifier(key, other)}
        for key in by_key
    }
    components = {
        key: compute_hop_distances(neighbours, [key]) for key in sorted(by_key)
    }
    assert values(
        artist_graph.group_artist_identities(table(spark, "artists", rows))
    ) == [
        (
            key,
            min(component),
            len(component),
            by_key[min(component, key=get_recency_sort_key)]["artist_name"],
        )
        for key, component in components.items()
    ]

"""Compare graph algorithms and station network queries with brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from spokewise.graph.communities import louvain
from spokewise.graph.components import with_components
from spokewise.graph.paths import shortest_paths
from spokewise.operators import network, routes
from spokewise.plans.inputs import read_rides
from spokewise.plans.network import station_communities, station_pagerank
from tests import brute_force
from tests.made_up import (
    collect_row_counts,
    make_df,
    collect_sorted,
    make_rides_df,
    make_trip,
)


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(range(300)))
    star_edges = [(699, leaf) for leaf in range(300, 600)]
    random_edges = [
        (rng.randrange(600, 690), rng.randrange(600, 690)) for _ in range(60)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges + [(695, 695)]
    expected = brute_force.connected_components(range(700), edges)
    sizes = Counter(expected.values())
    nodes = spark.range(700).toDF("node")
    actual = with_components(nodes, make_df(spark, edges, "src long, dst long"))
    assert collect_sorted(actual) == [
        (node, component, sizes[component]) for node, component in expected.items()
    ]


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    rng = random.Random(2)
    edges = [(*pair, 1) for pair in pairwise(range(15))] + [
        (0, 14, 100),
        (0, 2, 2),
        (99, 0, 1),
    ]
    edges += [
        (rng.randrange(40), rng.randrange(15, 40), rng.randrange(4)) for _ in range(90)
    ]
    actual = shortest_paths(
        make_df(spark, [(0,)], "node int"),
        make_df(spark, edges, "src int, dst int, cost long"),
    )
    expected = brute_force.shortest_paths(0, edges)
    assert {node: (cost, hops) for node, cost, hops in actual.collect()} == expected


def test_pagerank_with_dangling_nodes_closed_cycles_and_self_loops(spark):
    rng = random.Random(3)
    pairs = [tuple(rng.sample("ABCDEFGHIJKL", 2)) for _ in range(40)] + [
        ("A", "B")
    ] * 30
    pairs += [("A", "dead end"), ("B", "x"), ("x", "y"), ("y", "x")]
    round_trips = [make_trip("A", "A"), make_trip("island", "island")]
    scores = network.compute_station_pagerank(
        make_rides_df(spark, [make_trip(*pair) for pair in pairs] + round_trips)
    )
    nodes = {"island", *(station for pair in pairs for station in pair)}
    expected = brute_force.pagerank(nodes, [(*pair, 1) for pair in pairs])
    assert dict(scores.collect()) == pytest.approx(expected, rel=1e-8)


def test_louvain_recovers_planted_communities_regardless_of_row_order(spark):
    cliques = [range(0, 6), range(10, 16), range(20, 26), range(30, 32)]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(0, 10, 1), (11, 20, 1)]
    for rows in (edges, edges[::-1]):
        actual = louvain(make_df(spark, rows, "src int, dst int, weight long"))
        expected = [(node, clique[0]) for clique in cliques for node in clique]
        assert collect_sorted(actual, "node", "community") == expected


def test_station_communities_have_high_modularity(spark, sample_tables):
    flows = list(
        collect_row_counts(
            routes.count_rides_by_route(
                routes.filter_one_way_rides(read_rides(spark, sample_tables))
            )
        )
    )
    assignments = station_communities(spark, sample_tables).collect()
    community_by_station = {row.station_id: row.community_id for row in assignments}

    linked_rides = Counter()
    for start, end, ride_count in flows:
        linked_rides.update({start: ride_count, end: ride_count})
    assert {row.station_id: row.linked_rides for row in assignments} == linked_rides
    assert brute_force.modularity(community_by_station, flows) >= 0.5
    component_by_station = brute_force.connected_components(community_by_station, flows)
    for station, community in community_by_station.items():
        assert community_by_station[community] == community <= station
        assert component_by_station[community] == component_by_station[station]


@pytest.mark.parametrize("query", [station_pagerank, station_communities])
def test_network_queries_return_no_rows_without_rides(spark, barren_tables, query):
    assert query(spark, barren_tables).collect() == []

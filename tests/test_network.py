import random
from itertools import product

from tests.building import (
    to_multiset,
    make_log_df,
    make_log_row,
    minute,
    make_minutes_df,
)
from tollflow.analytics import network


def test_long_chain_forms_single_corridor(spark):
    chain_edges = [(node, node + 1)[:: (-1) ** node] for node in range(300)]
    edges = chain_edges + [(-5, -5), (-5, -5), (1000, 1001), (1001, None)]
    log_df = make_log_df(
        spark,
        *[
            make_log_row(n, origin=src, destination=dst)
            for n, (src, dst) in enumerate(edges)
        ]
    )
    corridors = to_multiset(network.find_road_corridors(log_df).drop("place_id"))
    assert corridors == {(0, 301, 300): 301, (-5, 1, 2): 1, (1000, 2, 1): 2}


def test_fastest_journey_times_match_floyd_warshall(spark):
    rng, nodes = random.Random(5), range(45)
    edge_costs = {(node, node + 1): rng.randint(1, 2) for node in nodes[:-1]}
    for _ in range(60):
        start, end = rng.sample(nodes[:35], 2)
        edge_costs.setdefault((start, end), int(1.6 * abs(end - start)))
    minute_rows = [
        minute(1, travel=cost, origin=src, destination=dst)
        for (src, dst), cost in edge_costs.items()
    ]

    shortest_paths = {route: (cost, 1) for route, cost in edge_costs.items()}
    for via, start, end in product(nodes, repeat=3):
        if (
            start != end
            and (start, via) in shortest_paths
            and (via, end) in shortest_paths
        ):
            candidate = tuple(
                map(sum, zip(shortest_paths[start, via], shortest_paths[via, end]))
            )
            shortest_paths[start, end] = min(
                candidate, shortest_paths.get((start, end), candidate)
            )

    assert max(hops for _, hops in shortest_paths.values()) > 16
    result_df = network.fastest_journey_times(make_minutes_df(spark, *minute_rows))
    assert to_multiset(result_df) == to_multiset(
        route + journey for route, journey in shortest_paths.items()
    )

"""Test graph operators with low edges-per-task limits to exercise the distributed steps."""

from __future__ import annotations

import random

from tests.support import frame, collect_tuples
from tillwatch.operators import graph
from tillwatch.operators.graph import connected_components, find_nearest_seeds

EDGE_SCHEMA = {"a": "string", "b": "string"}


def make_edges_df(spark, edges):
    return frame(spark, EDGE_SCHEMA, ({"a": a, "b": b} for a, b in edges))


def compute_distances(edges, source):
    distances, frontier = {source: 0}, [source]
    for node in frontier:
        for neighbor in {
            b if a == node else a for a, b in edges if node in (a, b)
        } - set(distances):
            distances[neighbor] = distances[node] + 1
            frontier.append(neighbor)
    return distances


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = [f"c{n:03}" for n in rng.sample(range(200), 60)]
    edges = list(zip(chain, chain[1:]))
    edges += [("hub", f"spoke{n}") for n in range(20)] + [
        ("😀", "ｚ"),
        ("loop", "loop"),
    ]
    edges += [(f"t{rng.randrange(40)}", f"t{rng.randrange(40)}") for _ in range(35)]
    rng.shuffle(edges)
    roots = {
        node: min(compute_distances(edges, node)) for edge in edges for node in edge
    }
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    for edges_per_task in (3, 1000):
        assert (
            collect_tuples(
                connected_components(make_edges_df(spark, edges), edges_per_task)
            )
            == expected
        )


def test_nearest_seeds_in_small_and_large_components(spark):
    ring = [f"r{n}" for n in range(10)]
    edges = list(zip(ring, ring[1:] + ring[:1])) + [
        ("x", "y"),
        ("y", "z"),
        ("lost", "cause"),
    ]
    seeds = ["r0", "r4", "x", "z", "alone"]
    expected = {}
    for seed in seeds[:-1]:
        for node, distance in compute_distances(edges, seed).items():
            expected[node] = min(expected.get(node, (distance, seed)), (distance, seed))
    seeds_df = frame(spark, {"seed": "string"}, ({"seed": seed} for seed in seeds))
    result_df = find_nearest_seeds(
        make_edges_df(spark, edges), seeds_df, edges_per_task=6
    )
    assert collect_tuples(result_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_nearest_seeds_converges_in_few_iterations_on_long_chain_with_hub(
    spark, monkeypatch
):
    chain = ["hub", *(f"c{n}" for n in range(600))]
    edges = list(zip(chain, chain[1:])) + [("hub", f"spoke{n}") for n in range(1000)]
    calls, original_search = [], graph._search_pieces
    monkeypatch.setattr(
        graph, "_search_pieces", lambda *args: calls.append(1) or original_search(*args)
    )
    seeds_df = frame(spark, {"seed": "string"}, [{"seed": "spoke7"}])
    distances = dict(
        collect_tuples(
            find_nearest_seeds(make_edges_df(spark, edges), seeds_df, 500),
            "node",
            "distance",
        )
    )
    assert len(distances) == 1601 and (distances["spoke8"], distances["c599"]) == (
        2,
        601,
    )
    assert len(calls) < 12

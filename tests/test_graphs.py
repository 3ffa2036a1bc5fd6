"""Tests for graph algorithms against plain Python implementations, covering hubs, long chains and ties."""

import math
from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import Mock

from tests.support import frame, collect_sorted_rows
from vasculum.graphs import nearest, paths
from vasculum.graphs.components import connected_components
from vasculum.graphs.nearest import find_nearest_labels
from vasculum.graphs.unions import compute_union_sizes


def test_connected_components_with_long_chain_hub_and_random_edges(
    spark, many_partitions
):
    rng = Random(1)
    chain_edges = list(pairwise(rng.sample(range(2**62, 2**62 + 400), 400)))
    hub_edges = [(-1, leaf) for leaf in range(-300, -1)]
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(120)]
    edges = chain_edges + hub_edges + random_edges + random_edges[:9] + [(5000, 5000)]

    expected = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = expected[a] | expected[b]
            expected.update(dict.fromkeys(merged, merged))

    labels = collect_sorted_rows(
        connected_components(frame(spark, "a bigint, b bigint", edges + [(None, 1)]))
    )
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert len(labels) == len(expected)
    assert all(nodes == expected[component] for component, nodes in members.items())


def test_union_sizes(spark):
    rng = Random(2)
    sets = {
        set_id: set(rng.sample(range(60), rng.choice([1, 2, 2, 40])))
        for set_id in range(20)
    }
    owners = {owner: rng.sample(sorted(sets), rng.randint(1, 4)) for owner in range(50)}
    unions = {
        owner: set().union(*(sets[set_id] for set_id in set_ids))
        for owner, set_ids in owners.items()
    }

    sizes_df = compute_union_sizes(
        frame(
            spark,
            "owner bigint, set_id bigint",
            [(owner, set_id) for owner in owners for set_id in owners[owner]],
        ),
        frame(
            spark,
            "set_id bigint, member bigint",
            [(set_id, member) for set_id in sets for member in sets[set_id]],
        ),
    )
    assert collect_sorted_rows(sizes_df) == [
        (owner, len(members), min(members)) for owner, members in unions.items()
    ]


def assert_nearest_labels(spark, edges, seeds):
    expected = {}
    queue = list(seeds)
    while queue:
        node, distance, label = queue.pop(0)
        min_distance, labels = expected.get(node, (distance, set()))
        if distance < min_distance or (
            distance == min_distance and label not in labels
        ):
            expected[node] = (
                distance,
                {label} | (labels if distance == min_distance else set()),
            )
            queue += [
                (a if b == node else b, distance + length, label)
                for a, b, length in edges
                if node in (a, b)
            ]

    actual_df = find_nearest_labels(
        frame(spark, "a string, b string, length bigint", edges),
        frame(spark, "node string, distance bigint, label string", seeds),
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, dist, len(labels), min(labels))
        for node, (dist, labels) in expected.items()
    )


def test_nearest_labels_through_long_chains_and_nested_junctions(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_WIDE_JUNCTION", 2)
    rng = Random(3)
    random_edges = [
        (f"t{rng.randrange(150)}", f"t{rng.randrange(150)}", rng.choice([1, 2]))
        for _ in range(300)
    ]
    chain_edges = [(f"c{n}", f"c{n + 1}", 1) for n in range(500)]
    seeds = [
        (f"t{rng.randrange(150)}", rng.choice([1, 2]), rng.choice("pqrstuv"))
        for _ in range(25)
    ]
    # Each chain seed ties on distance with the labels propagated from earlier seeds, so junctions nest ten deep.
    seeds += [(f"c{n}", n + 1, f"label {n % 7}") for n in range(0, 100, 10)] + [
        ("alone", 1, "p"),
        ("alone", 2, "q"),
    ]

    assert_nearest_labels(
        spark, random_edges + chain_edges + [("unreached", "too", 1)], seeds
    )


def test_nearest_labels_with_hub_node(spark):
    inbound_edges = [(f"in{n}", "hub", 1) for n in range(40)]
    outbound_edges = [
        edge
        for n in range(30)
        for edge in [("hub", f"out{n}", 1), (f"out{n}", f"far{n // 2}", 2)]
    ]
    seeds = [(f"in{n}", 2, f"label {n % 25}") for n in range(40)] + [
        ("out1", 4, "other"),
        ("far3", 2, "near"),
    ]

    assert_nearest_labels(spark, inbound_edges + outbound_edges, seeds)


def test_nearest_labels_in_grid_graph(spark):
    grid_edges = [
        (f"m{x} {y}", f"m{x + dx} {y + 1 - dx}", 2)
        for x in range(7)
        for y in range(7)
        for dx in (0, 1)
    ]

    assert_nearest_labels(
        spark,
        grid_edges,
        [("m0 0", 2, "p"), ("m6 6", 2, "q"), ("m0 6", 2, "r"), ("m6 0", 2, "p")],
    )


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    monkeypatch.setattr(paths, "_advance_frontier", Mock(wraps=paths._advance_frontier))
    chain_edges = [(f"c{n}", f"c{n + 1}", 1) for n in range(400)]
    leaf_edges = [(f"c{n}", f"twig{n}", 2) for n in range(0, 400, 25)]

    assert_nearest_labels(
        spark, chain_edges + leaf_edges, [("c0", 1, "left"), ("c400", 1, "right")]
    )
    assert 0 < paths._advance_frontier.call_count <= math.log(len(chain_edges), 1.5) + 3


def test_disjoint_edges_of_different_lengths_converge_within_two_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(paths, "_advance_frontier", Mock(wraps=paths._advance_frontier))
    disjoint_edges = [(f"a{n}", f"b{n}", n + 1) for n in range(12)]

    assert_nearest_labels(
        spark, disjoint_edges, [(f"a{n}", 1, f"label {n}") for n in range(12)]
    )
    assert 0 < paths._advance_frontier.call_count <= 2

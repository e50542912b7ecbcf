"""Test the graph algorithms against brute-force references on worst-case graph topologies."""

import random
from itertools import pairwise, permutations

import numpy as np
import pytest

from quadmart.operators import graphs
from quadmart.plans.insights.networks import user_trust_rank
from quadmart.runtime.scratch import Scratch
from tests.support import create_df, row, values

EDGE_SCHEMA = "src long, dst long"


def random_edges(seed: int, nodes: range, count: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {tuple(rng.sample(nodes, 2)) for _ in range(count)}


def reference_strongly_connected_components(edges) -> list[tuple[int, int, int]]:
    successors = {node: set() for edge in edges for node in edge}
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for node in successors:
        reachable[node], frontier = {node}, {node}
        while (
            frontier := set().union(*(successors[n] for n in frontier))
            - reachable[node]
        ):
            reachable[node] |= frontier
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return sorted(
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    )


@pytest.fixture
def steps(monkeypatch) -> list:
    """Return a list that records one entry per table written to scratch storage."""
    writes, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch, "keep", lambda *args: writes.append(1) or original_keep(*args)
    )
    return writes


def test_connected_components_with_long_chain_hub_and_random_edges(spark, steps):
    edges = {
        *pairwise(range(1000, 1800)),
        *[(2000, n) for n in range(2001, 2300)],
        (5000, 5000),
    }
    edges |= random_edges(1, range(-100, 100), 90)

    components_df = graphs.connected_components(create_df(spark, edges, EDGE_SCHEMA))

    assert values(components_df) == reference_strongly_connected_components(
        edges | {edge[::-1] for edge in edges}
    )
    assert len(steps) < 30


def test_strongly_connected_components_with_long_and_chained_cycles(spark, steps):
    long_cycle = pairwise([*range(1150, 1000, -1), 1150])
    chained_cycles = [
        edge
        for n in range(2000, 2012, 2)
        for edge in ((n, n + 1), (n + 1, n), (n, n + 2))
    ]
    edges = {*long_cycle, *chained_cycles, (1001, 3000), (3000, 2000)} | random_edges(
        2, range(40), 55
    )

    components_df = graphs.strongly_connected_components(
        create_df(spark, edges, EDGE_SCHEMA)
    )

    assert values(components_df) == reference_strongly_connected_components(edges)
    assert len(steps) < 75


def test_finds_short_cycles_with_hub_node(wary_spark):
    edges = (
        random_edges(3, range(25), 110)
        | {(12, n) for n in range(12)}
        | {(n, 12) for n in range(6, 12)}
    )
    expected = [
        list(nodes)
        for length in (2, 3)
        for nodes in permutations(range(25), length)
        if nodes[0] == min(nodes) and edges.issuperset(pairwise([*nodes, nodes[0]]))
    ]

    assert values(
        graphs.find_short_cycles(create_df(wary_spark, edges, EDGE_SCHEMA))
    ) == sorted(expected)


def test_trust_rank_matches_exact_page_rank_solution(spark, market_of):
    user_count = 30
    rng = random.Random(4)
    buyer_seller_pairs = [
        (rng.randrange(22), rng.choice([0, 0, rng.randrange(28)])) for _ in range(200)
    ]
    purchases = [
        row(n, buyer_id=buyer, listing_id=seller)
        for n, (buyer, seller) in enumerate(buyer_seller_pairs)
    ]
    unmatched_purchases = [
        row(500, buyer_id=None),
        row(501, buyer_id=99),
        row(502, listing_id=99),
        row(503, listing_id=77),
    ]
    source = market_of(
        accounts=map(row, range(user_count)),
        listings=[row(n, seller_id=n) for n in [*range(user_count), 99]],
        purchases=purchases + purchases[:50] + unmatched_purchases,
    )
    weights = np.zeros((user_count, user_count))
    for buyer, seller in buyer_seller_pairs:
        weights[seller, buyer] += buyer != seller
    weights[:, weights.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(user_count) - 0.85 * weights / weights.sum(axis=0),
        [0.15 / user_count] * user_count,
    )

    assert values(user_trust_rank(spark, source), "trust") == pytest.approx(
        expected, rel=0.001
    )


def test_page_rank_never_broadcasts_ranks(spark, monkeypatch, capsys):
    original_keep_measured = Scratch.keep_measured

    def explain_and_materialize(scratch, df, **metrics):
        df.explain()
        return original_keep_measured(scratch, df, **metrics)

    monkeypatch.setattr(Scratch, "keep_measured", explain_and_materialize)
    nodes_df = create_df(spark, [(1,), (2,), (3,)], "node long")
    edges_df = create_df(spark, [(1, 2, 1), (2, 3, 1)], f"{EDGE_SCHEMA}, weight long")
    ranks_df = graphs.page_rank(nodes_df, edges_df, tolerance=0.1)

    joins = [
        line for line in capsys.readouterr().out.splitlines() if "], Inner" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
    assert sum(values(ranks_df, "rank")) == pytest.approx(1)

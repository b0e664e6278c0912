"""Connected components over long chains, stars and tangles."""

from __future__ import annotations

from wakeline.operators.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(0, 500)] + [(1000, 1001), (1002, 1001), (2000, 2000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {i: 0 for i in range(501)} | {1000: 1000, 1001: 1000, 1002: 1000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []

"""Connected components: chains, repeated and looped links."""

from chargelens.operators import components
from chargelens.operators.components import connected_components


def test_long_chain_is_joined_in_few_rounds(spark, monkeypatch):
    rounds = []
    stored = components._stored
    monkeypatch.setattr(components, "_stored", lambda df, what: rounds.append(what) or stored(df, what))
    edges = spark.range(1, 1000).selectExpr("id as a", "id - 1 as b")
    found = connected_components(edges).collect()
    assert len(found) == 1000 and {r.component for r in found} == {0}
    assert rounds.count("lowest_neighbours") / 2 <= 20


def test_odd_links(spark):
    edges = spark.createDataFrame([(3, 2), (2, 3), (3, 2), (5, 5), (None, 7), (9, 8), (8, 2)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(2, 2), (3, 2), (8, 2), (9, 2)}
    assert connected_components(edges.limit(0)).count() == 0

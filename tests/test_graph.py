"""Components of long chains, whatever the order of their ids."""

from lakeload.operators.graph import component_labels, connected_components


def test_a_long_chain_with_falling_ids_is_one_component(spark):
    chain = [0, *range(150, 0, -1)]
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (900, 901), (7, 7), (None, 3)], "a long, b long")
    labels = {r.node: r.component for r in component_labels(edges).collect()}
    assert labels == {**{n: 0 for n in range(1, 151)}, 901: 900}


def test_nodes_meet_through_shared_attributes(spark):
    links = spark.createDataFrame([("b", "x"), ("c", "x"), ("c", "y"), ("a", "y"), ("d", "z")], "node string, attr string")
    found = connected_components(links.select("node"), links).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")]

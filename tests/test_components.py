"""Connected components: long chains, stars, odd links."""

import random

from reviewscope.operators.components import connected_components


def components(spark, links):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}


def test_chains_and_stars(spark):
    names = [f"n{i:04}" for i in range(300)]
    shuffled = random.Random(1).sample(names, 300)
    links = [*zip(names[:100], names[1:100]), *[(names[100], n) for n in names[101:200]], *zip(shuffled, shuffled[1:])][:198]
    found = components(spark, links)
    assert {found[n] for n in names[:100]} == {names[0]} and {found[n] for n in names[100:200]} == {names[100]}
    assert set(components(spark, [*zip(shuffled, shuffled[1:])]).values()) == {"n0000"}


def test_odd_links(spark):
    assert components(spark, []) == {}
    assert components(spark, [("b", "b"), ("c", None), (None, None), ("y", "x"), ("x", "y"), ("y", "x")]) == {"b": "b", "x": "x", "y": "x"}

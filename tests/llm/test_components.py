import random

import pytest

from clickrank.llm.components import connected_components


def least_connected(links):
    """Component of each node by walking the graph."""
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        if node not in found:
            found[node], walk = node, [node]
            while walk:
                for other in near[walk.pop()] - found.keys():
                    found[other] = node
                    walk.append(other)
    return found


random.seed(3)
GRAPHS = {
    "empty": [],
    "loop": [(4, 4)],
    "rising chain": [(i, i + 1) for i in range(60)],
    "star around a high node": [(1000, i) for i in range(50)] + [(i, 1000) for i in range(50)],
    "random": [(random.randrange(300), random.randrange(300)) for _ in range(180)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_are_those_of_a_walk(spark, name):
    links = spark.createDataFrame(GRAPHS[name], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == least_connected(GRAPHS[name])

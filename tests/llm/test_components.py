"""Connected components against a plain search."""

import random

import pytest

from quarry.llm.components import component_roots


def least_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in roots:
                roots[node] = start
                todo += near[node]
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("links", [
    [],
    [(1, 1)],
    [(5, 1), (5, 2), (5, 3), (1, 5), (1, 5)],
    [(i, i + 1) for i in range(40)],
    [tuple(random.Random(i).sample(range(120), 2)) for i in range(70)],
])
def test_every_node_gets_the_smallest_node_it_reaches(spark, links):
    table = spark.createDataFrame([*links, (None, 3), (3, None)], "a long, b long")
    got = component_roots(table, "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == least_reachable(links)

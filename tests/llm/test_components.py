"""Connected components against a search in plain Python."""

import random

import pytest

from ledgerline.llm.components import components


def reached(links):
    """Each linked node's smallest reachable node, if that is another one."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return {node: root for node, root in found.items() if node != root}


@pytest.mark.parametrize("links", [
    [],
    [(1, 1)],
    [(5, 2), (5, 2), (2, 5), (9, 2)],
    [(i, i + 1) for i in range(12)],
    [(0, 7), (3, 7), (3, 5), (8, 9)],
    [(random.Random(i).randrange(60), random.Random(-i - 1).randrange(60)) for i in range(45)],
], ids=["none", "itself", "star", "chain", "two roots", "random"])
def test_components(spark, links):
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted((r["node"], r["component"]) for r in found) == sorted(reached(links).items())

"""Connected components on graphs of odd shapes, against a plain search."""

import random

import pytest

from fragledger.operators import components


def searched(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [start] if start not in roots else []
        while todo:
            node = todo.pop()
            if node not in roots:
                roots[node] = start
                todo += near[node]
    return roots


rng = random.Random(4)
SHAPES = {
    "chain": [(i, i + 1) for i in range(500)],
    "mixed chain": (lambda ids: list(zip(ids, ids[1:])))(rng.sample(range(10_000), 500)),
    "star": [(777, i) for i in range(2000)],
    "stars in a star": [(i, i * 100 + k) for i in range(1, 40) for k in range(50)] + [(0, i) for i in range(1, 40)],
    "random": [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1800)],
    "odd": [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (5, 4)],
    "empty": [],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_components_equal_a_search(spark, shape):
    found = components.connected_components(spark.createDataFrame(SHAPES[shape], "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == searched(SHAPES[shape])


def test_accounts_are_linked_through_urls_held_at_any_time(spark):
    rows = [("[U:1:5]", "x"), ("STEAM_0:1:3", "x"), ("[U:1:7]", "y"), ("[U:1:9]", "y"), ("[U:1:9]", "y"),
            ("[U:1:8]", "Y"), ("[U:1:2]", None), ("[U:1:3]", None), (None, "x"), (None, "Y")]
    vanity = spark.createDataFrame(rows, "steam_id string, url string")
    found = {r["steam_id"]: (r["group_id"], r["accounts"]) for r in components.linked_accounts(vanity).collect()}
    assert found == {"[U:1:5]": ("[U:1:5]", 3), "[U:1:7]": ("[U:1:5]", 3), "[U:1:9]": ("[U:1:5]", 3),
                     "[U:1:8]": ("[U:1:8]", 1), "[U:1:2]": ("[U:1:2]", 1), "[U:1:3]": ("[U:1:3]", 1)}

import random

import pytest

from boxoffice.operators.components import connected_components, forest_roots


def brute(links):
    group = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        ga, gb = group.setdefault(a, {a}), group.setdefault(b, {b})
        if ga is not gb:
            ga |= gb
            for x in gb:
                group[x] = ga
    return {x: min(g) for x, g in group.items()}


def found(spark, links, kind):
    rows = connected_components(spark.createDataFrame(links, f"a {kind}, b {kind}"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_chain_of_a_thousand_nodes_is_one_component(spark):
    nodes = list(range(1000))
    random.Random(5).shuffle(nodes)
    assert set(found(spark, list(zip(nodes, nodes[1:])), "bigint").values()) == {0}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_links_match_union_of_groups(spark, seed):
    r = random.Random(seed)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(170)]
    links += [(7, None), (None, None), (301, 301), links[0], (links[1][1], links[1][0])]
    assert found(spark, links, "bigint") == brute(links)


def test_text_nodes_and_no_links(spark):
    assert found(spark, [("b", "a"), ("c", "b"), ("x", "y")], "string") == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert found(spark, [], "string") == {}


def test_forest_roots_match_walking_up(spark):
    r = random.Random(3)
    parent = {i: (i - 1 if i < 700 else r.randrange(i)) for i in range(1, 1500) if i % 7 or i < 700}
    rows = forest_roots(spark.createDataFrame(list(parent.items()), "child int, up int"), "child", "up").collect()
    want = {}
    for i in sorted(parent):
        want[i] = want.get(parent[i], parent[i])
    assert {x.node: x.root for x in rows} == want and len(rows) == len(want)
    assert forest_roots(spark.createDataFrame([], "child int, up int"), "child", "up").collect() == []

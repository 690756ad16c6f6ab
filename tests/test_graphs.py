"""Compare hierarchy traversal and connected components with plain Python reference results."""

import random

import pytest

from bookwright.operators.components import connected_components
from bookwright.operators.hierarchy import find_roots, roll_up
from tests.support import make_df


@pytest.fixture(scope="module")
def parents():
    """Build a parent map with a long chain, a long cycle with a tail, a self-loop, an orphan and random edges."""
    rng = random.Random(5)
    parent_map = {f"c{n}": f"c{n - 1}" if n else None for n in range(70)}
    parent_map |= {f"r{n}": f"r{(n + 1) % 37}" for n in range(37)}
    parent_map |= {f"t{n}": f"t{n - 1}" if n else "r20" for n in range(9)}
    parent_map |= {"self": "self", "orphan": "nobody"}
    return parent_map | {f"x{n}": f"x{rng.randrange(65)}" for n in range(60)}


def get_ancestor_path(parents, node):
    """Return the node and its ancestors in order, and whether the path ends at a root rather than in a cycle."""
    path = [node]
    while (node := parents[node]) in parents and node not in path:
        path.append(node)
    return path, node not in parents


def make_nodes_df(spark, parents):
    rows = [("a", node, parent, len(node)) for node, parent in parents.items()]
    return make_df(
        spark, rows, "source_relation string, node string, parent string, amount long"
    )


def test_find_roots(spark, parents):
    actual = {
        row.node: (row.root, row.depth)
        for row in find_roots(make_nodes_df(spark, parents)).collect()
    }
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    assert actual == {
        node: (path[-1], len(path) - 1) if has_root else (None, None)
        for node, (path, has_root) in paths.items()
    }


@pytest.mark.parametrize("prefixes", ["crtsox", "r"])
def test_roll_up(spark, parents, prefixes):
    parents = {node: parent for node, parent in parents.items() if node[0] in prefixes}
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    expected = {}
    for node, (path, has_root) in paths.items():
        subtree = [
            other for other, (other_path, _) in paths.items() if node in other_path
        ]
        expected[node] = (
            path[-1] if has_root else None,
            len(path) - 1,
            len(subtree),
            sum(map(len, subtree)),
        )
    rows = roll_up(make_nodes_df(spark, parents)).collect()
    assert {
        row.node: (row.root, row.depth, row.tree_size, row.tree_amount) for row in rows
    } == expected


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_connected_components(request, session):
    path = [("a", f"p{n}", f"p{n + 1}") for n in range(120)]
    star = [("a", "hub", f"s{n}") for n in range(80)]
    pairs = [("b", f"p{n}", f"p{n + 1}") for n in range(0, 20, 2)]
    schema = "source_relation string, node string, neighbour string"
    edges = make_df(request.getfixturevalue(session), path + star + pairs, schema)

    components = {}
    for row in connected_components(edges, ["source_relation"]).collect():
        components.setdefault((row.source_relation, row.component), []).append(row.node)
    expected = [
        {node for _, *nodes in graph for node in nodes}
        for graph in (path, star, *([pair] for pair in pairs))
    ]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))

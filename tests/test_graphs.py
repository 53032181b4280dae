import random

import pytest

from ebbwatch.operators import graphs
from tests.building import make_df
from tests.comparing import sort_rows, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def find_root_and_depth(parents, node):
    visited = set()
    while node in parents:
        if node in visited:
            return None, None
        visited.add(node)
        node = parents[node]
    return node, len(visited)


@pytest.mark.parametrize("seed, chain", [(1, 1), (2, 8), (3, 9), (4, 700)])
def test_find_roots_matches_reference_traversal(seed, chain):
    rng = random.Random(seed)
    parents = {node: rng.randrange(65) for node in range(60)}
    parents |= {1000 + n: 1001 + n for n in range(chain)}
    parents |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -4}
    roots_df = graphs.find_roots(
        make_df("node bigint, parent bigint", list(parents.items()))
    )
    expected = [
        (node, parent, *find_root_and_depth(parents, node))
        for node, parent in parents.items()
    ]
    assert collect_rows(roots_df) == sort_rows(expected)


def reference_connected_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]


def make_shuffled_path_edges(num_nodes):
    nodes = random.Random(6).sample(range(num_nodes), num_nodes)
    return list(zip(nodes, nodes[1:]))


def make_sparse_edges(num_nodes):
    rng = random.Random(7)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes))
        for _ in range(num_nodes // 2)
    ]


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([(1, 1)], id="self-link"),
        pytest.param([(1, 3), (2, 3), (3, 2)], id="two-smaller-neighbours"),
        pytest.param([(n, n + 1) for n in range(100)], id="sorted-path"),
        pytest.param(make_shuffled_path_edges(300), id="shuffled-path"),
        pytest.param([(500, n) for n in range(1000)], id="hub"),
        pytest.param(make_sparse_edges(400), id="sparse"),
    ],
)
def test_connected_components_match_reference_implementation(links):
    components_df = graphs.connected_components(make_df("a bigint, b bigint", links))
    assert collect_rows(components_df) == sort_rows(
        reference_connected_components(links)
    )

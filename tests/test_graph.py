import random

import pytest

from daybook.operators.frames import create_local_dataframe
from daybook.operators.graph import connected_components, resolve_roots
from tests.support import rows


def reference_find_root(links, node):
    visited = []
    while node in links and node not in visited:
        if links[node] is None:
            return node, len(visited), "ROOT"
        visited.append(node)
        node = links[node]
    return (None, None, "CYCLE") if node in links else (node, len(visited), "DANGLING")


def generate_random_edges():
    rng = random.Random(4)
    random_links = {node: rng.choice([None, *range(-5, 200)]) for node in range(200)}
    long_chain = {1000: None} | {node: node - 1 for node in range(1001, 1300)}
    dangling_chain = {node: node - 1 for node in range(2001, 2070)}
    cycle = {node: 3000 + (node + 1) % 10 for node in range(3000, 3010)}
    return random_links | long_chain | dangling_chain | cycle | {4000: 4000, 4001: 4000}


@pytest.mark.parametrize(
    "links",
    [generate_random_edges(), {1: 2, 2: 1}, {}],
    ids=["mixed", "only a cycle", "empty"],
)
def test_resolve_roots_matches_sequential_traversal(spark, links):
    roots_df = resolve_roots(
        create_local_dataframe(spark, links.items(), "node int, link int")
    )
    assert rows(roots_df) == [
        (node, *reference_find_root(links, node)) for node in sorted(links)
    ]


def test_connected_components_match_set_union_reference(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(9)
    path = rng.sample(range(1000, 1150), 150)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(4900, 5100)),
        (7, 7),
    ]
    edges += [(rng.randrange(-100, 200), rng.randrange(-100, 200)) for _ in range(160)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
    )
    assert rows(components_df) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )

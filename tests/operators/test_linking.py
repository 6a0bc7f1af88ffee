"""Test chain resolution, connected components and fuzzy matching against brute-force results."""

import random
from itertools import combinations

from martkit.operators import similarity
from martkit.operators.graphs import connected_components, resolve_chains
from tests.comparing import assert_rows, rows_of, table


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = {n: n + 1 for n in range(70)}
    cycles = {100: 100, 101: 102, 102: 103, 103: 101} | {
        n: n - 1 for n in range(104, 140)
    }
    star = dict.fromkeys(range(200, 260), 64)
    links = chain | cycles | star | {300: 301, 301: 302, 302: 303, 303: None}

    def traverse(node):
        for hops in range(len(links) + 1):
            if links.get(node) is None:
                return node, hops, node in links
            node = links[node]
        return None, None, None

    actual = resolve_chains(table(spark, "node bigint, target bigint", links.items()))
    assert_rows(actual, [(node, *traverse(node)) for node in links])


def test_connected_components_handles_long_paths_hubs_and_random_edges(spark):
    randrange = random.Random(3).randrange
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1000, 1200)]
    edges += [(randrange(2000, 2200), randrange(2000, 2200)) for _ in range(110)] + [
        (-5, -5)
    ]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = {}
    for node, label in rows_of(
        connected_components(table(spark, "node int, neighbour int", edges))
    ):
        actual.setdefault(label, []).append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair) for pair in suffix_pairs)


def test_each_pair_within_one_edit_is_returned_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ROWS", 3)
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aя\N{GRINNING FACE}", k=rng.randrange(5)))
        for _ in range(150)
    ]
    rows = [(n, rng.choice([1, 1, 2, None]), text) for n, text in enumerate(texts)]
    expected = [
        (left[0], right[0], distance)
        for left, right in combinations(rows, 2)
        if left[1]
        and left[1] == right[1]
        and (distance := edit_distance(left[2], right[2])) <= 1
    ]
    df = table(spark, "n int, born int, name string", rows)
    assert_rows(similarity.pairs_within_one_edit(df, "n", "born", "name"), expected)

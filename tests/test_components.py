from collections import defaultdict

from foliomill.operators.components import add_edges, connected_components
from tests.support.frames import make_df

EDGES_SCHEMA = "a long, b long"


def get_component_members(components_df) -> list[list[int]]:
    groups = defaultdict(list)
    for node, component in components_df.collect():
        groups[component].append(node)
    return sorted(map(sorted, groups.values()))


def test_add_edges_merges_components_and_adds_new_nodes(tight_limits):
    components_df = connected_components(
        make_df([(1, 2), (2, 3), (4, 5), (6, 7), (8, 9)], EDGES_SCHEMA)
    )
    new_edges_df = make_df([(3, 10), (10, 4), (10, 4), (7, 6), (11, 12)], EDGES_SCHEMA)
    assert get_component_members(add_edges(components_df, new_edges_df)) == [
        [1, 2, 3, 4, 5, 10],
        [6, 7],
        [8, 9],
        [11, 12],
    ]
    assert get_component_members(
        add_edges(components_df, make_df([], EDGES_SCHEMA))
    ) == get_component_members(components_df)

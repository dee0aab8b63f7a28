"""Connected components, checked against a reference that merges sets one link at a time."""

from collections import defaultdict
from random import Random

import pytest

from retailmart.operators.graph import group_linked_members
from tests.support import assert_rows, configured, create_df


def brute_force(edges):
    components = {member: {member} for member, _ in edges if member is not None}
    members_by_link = defaultdict(set)
    for member, link in edges:
        if member is not None and link is not None:
            members_by_link[link].add(member)
    for members in members_by_link.values():
        merged = set().union(*(components[member] for member in members))
        components.update(dict.fromkeys(merged, merged))
    return [
        (member, min(component), len(component))
        for member, component in components.items()
    ]


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_finds_components_for_chains_hubs_and_isolated_nodes(spark, in_one_task):
    rng = Random(0)
    nodes = [f"m{n}" for n in rng.sample(range(10_000), 600)]
    chain_edges = [
        (node, f"c{n + step}") for n, node in enumerate(nodes[:200]) for step in (0, 1)
    ]
    hub_edges = [(node, "hub") for node in nodes[200:400]]
    random_edges = [
        (rng.choice(nodes[400:]), f"s{rng.randrange(200)}") for _ in range(250)
    ]
    special_cases = [
        ("é", None),
        ("Z", None),
        (None, "hub"),
        ("", "hub"),
        ("alone", "own"),
        *hub_edges[:5],
    ]
    edges = chain_edges + hub_edges + random_edges + special_cases
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": in_one_task}
    ):
        components_df = group_linked_members(
            create_df(spark, "member string, link string", edges), "member", "link"
        )
    assert_rows(components_df, brute_force(edges))

"""Tests for connected components against a reference implementation."""

import random

import numpy as np

from loanloom.llm import components
from loanloom.runtime import create_small_table
from tests.llm.corpus import reference_connected_components


def test_finds_path_and_star_components_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    path = rng.sample(range(-50, 50), 30)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    rng.shuffle(edges)
    result = components.find_connected_components(
        create_small_table(spark, edges, components.EDGE_SCHEMA).repartition(4),
        bytes_per_task=1,
    )
    expected_components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(result.collect()) == {
        node: min(members)
        for node, members in expected_components.items()
        if node != min(members)
    }


def test_spanning_edges_preserve_components_when_buffer_is_flushed_early(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 40)
    batches = [
        tuple(batch) for batch in np.random.default_rng(2).integers(0, 300, (12, 2, 20))
    ]
    spanning_edges = [
        edge for batch in components.spanning_edges(batches) for edge in zip(*batch)
    ]
    assert reference_connected_components(
        range(300), spanning_edges
    ) == reference_connected_components(
        range(300), (edge for batch in batches for edge in zip(*batch))
    )

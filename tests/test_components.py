"""Tests for connected components against a set-union reference implementation."""

import random

import pytest

from clicksieve.operators.components import component_roots
from clicksieve.session import session_settings
from tests.checks import collect_sorted
from tests.tables import make_dataframe


def reference_component_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def graphs() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(5)
    path = rng.sample(range(-150, 150), 300)
    return {
        "no links": [],
        "long chain": rng.sample(list(zip(path, path[1:])), 299),
        "hub that is not the smallest": [(2**62, node) for node in range(200)]
        + [(5, 5), (0, -1)],
        "sparse": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] * 2,
    }


@pytest.mark.parametrize("links", graphs().values(), ids=graphs())
def test_root_is_smallest_node_in_component(spark, links):
    # Use tiny Arrow batches to exercise the distributed passes, as a large graph would.
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64"}):
        roots_df = component_roots(
            make_dataframe(spark, links, "one bigint, other bigint")
        )
    assert collect_sorted(roots_df) == reference_component_roots(links)

import random

import pytest

from tastemill.llm import union_find
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("task_links", [60, union_find.TASK_LINKS])
def test_components_of_path_star_and_random_graphs(spark, monkeypatch, task_links):
    monkeypatch.setattr(union_find, "TASK_LINKS", task_links)
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (5, 5),
        (399, 200),
    ]
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(140)]
    shifted_df = spark.createDataFrame(
        [(a - 300, b - 300) for a, b in edges], "src long, dst long"
    )

    roots = find_connected_components(700, edges)
    expected = {node - 300: roots[node] - 300 for edge in edges for node in edge}
    assert dict(union_find.components(shifted_df).collect()) == expected


def test_empty_edge_list_returns_no_nodes(spark):
    assert union_find.components(
        spark.createDataFrame([], "src long, dst long")
    ).isEmpty()

"""Links between vectors against all cosines."""

import numpy as np
import pytest

from keytrail.llm import vector_duplicates
from keytrail.llm.vector_duplicates import near_duplicate_vectors


def expected(vectors: np.ndarray) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable id of every row."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        component = np.where(linked, component, len(vectors)).min(axis=1)
    return {k: (int(linked[k].sum()) - 1, int(component[k])) for k in range(len(vectors))}


@pytest.mark.parametrize("block", [2048, 50])
def test_groups_of_all_sizes(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    source = np.random.default_rng(6)
    centres = np.repeat(source.normal(size=(60, 16)), [300, *[5] * 59], axis=0)
    vectors = np.concatenate([centres + 0.2 * source.normal(size=centres.shape), source.normal(size=(200, 16))])
    vectors = vectors[source.permutation(len(vectors))]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    right = expected(vectors)
    assert all(found[k][0] <= right[k][0] for k in right)
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in right.values())
    assert sum(found[k] == right[k] for k in right) >= 0.95 * len(right)


def test_unusual_vectors(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [1e300, 1e299]), (3, [0.0, 0.0]), (4, None), (5, []), (6, [1.0, None]), (7, [float("nan"), 1.0]),
        (8, [float("inf"), 1.0]), (9, [-1.0, 0.0]), (10, [1.0, 0.0, 0.0]), (11, [1.0, 0.0]), (None, [1.0, 0.0]), (12, [-1e-300, 0.0]),
        (13, [0.5, 0.5, 0.5]), (13, [0.5, 0.5, 0.5]),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "0 AS id", "'x' AS pivots", "1 AS copies")
    found = [tuple(r) for r in near_duplicate_vectors(table).collect()]
    links = {1: (2, 1), 2: (2, 1), 11: (2, 1), 9: (1, 9), 12: (1, 9), 13: (1, 13)}
    assert sorted(found, key=str) == sorted(
        [(name, *links.get(name, (0, name)), links.get(name, (0, name))[1] == name or name is None) for name, _ in rows], key=str)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_duplicate_vectors(table).collect()] == [(1, 0, 1, True)]
    assert near_duplicate_vectors(table.limit(0)).collect() == []

"""Links of small invented vectors against all pairs."""

import numpy as np
import pytest

from clicklens.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, x int, copies string"


def invented_vectors(rng, dims):
    """Random directions, groups of near copies, chains, exact copies and scaled copies."""
    vectors = [v for v in rng.normal(size=(120, dims))]
    for centre in vectors[:6]:
        vectors += [centre + rng.normal(size=dims) * np.linalg.norm(centre) * 0.1 / dims ** 0.5 for _ in range(12)]
    step = rng.normal(size=dims)
    vectors += [vectors[7] + k * 0.15 * step / np.linalg.norm(step) * np.linalg.norm(vectors[7]) for k in range(10)]
    return vectors + [vectors[3]] * 5 + [vectors[4] * 7]


def all_pairs(rows, min_cosine):
    """The links and component of every row, one pair at a time."""
    links, component = [0] * len(rows), [r[0] for r in rows]
    units = [r[1] is not None and np.array(r[1], dtype=np.float32).astype(float) for r in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if rows[i][2] is not None and rows[i][2] == rows[j][2]
            and units[i] @ units[j] >= min_cosine * np.linalg.norm(units[i]) * np.linalg.norm(units[j])]
    for i, j in near:
        links[i] += 1
        links[j] += 1
    for _ in rows:
        before = list(component)
        for i, j in near:
            component[i] = component[j] = min(component[i], component[j])
        if component == before:
            break
    return sorted((r[0], n, c) for r, n, c in zip(rows, links, component))


@pytest.mark.parametrize("dims, cell_rows", [(16, 8192), (3, 20), (16, 25)])
def test_links_equal_all_pairs(spark, dims, cell_rows):
    rng = np.random.default_rng(dims)
    rows = [(1000 - i, v.tolist(), (1, 1, 1, 2, None)[i % 5], 0, "c") for i, v in enumerate(invented_vectors(rng, dims))]
    odd = [(2000, None, 1), (2001, [0.0] * dims, 1), (2002, [float("nan")] * dims, 1), (2003, [None] * dims, 1),
           (2004, [], 1), (2005, [float("inf")] * dims, 1)]
    table = spark.createDataFrame(rows + [(*r, 0, "c") for r in odd], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in vector_links.vector_links(table, cell_rows=cell_rows).collect())
    assert found == all_pairs(rows, vector_links.MIN_COSINE) + [(r[0], 0, r[0]) for r in odd]


def test_every_neighbour_visits_the_home_cell():
    rng = np.random.default_rng(3)
    for dims in (2, 3, 8):
        vectors = vector_links.unit(rng.normal(size=(600, dims)))
        pivots = vector_links.choose_pivots(vectors[:12], 0.2)
        cells = [set(c) for c in vector_links.cells_of(vectors, pivots, 0.2)]
        home = [c[0] for c in vector_links.cells_of(vectors, pivots, 0.2)]
        near = np.argwhere(vectors @ vectors.T >= 0.98)
        assert len(pivots) > 1 and all(home[i] in cells[j] for i, j in near)


def test_an_empty_table_and_vectors_of_other_lengths(spark):
    assert vector_links.vector_links(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [1.0, 0.0], 1, 0, ""), (2, [1.0, 0.0, 0.0], 1, 0, ""), (3, [2.0, 0.0], 1, 0, ""), (3, [2.0, 0.0], 1, 0, "")]
    for cell_rows in (1, 100):
        found = sorted(tuple(r) for r in vector_links.vector_links(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows).collect())
        assert found == [(1, 2, 1), (2, 0, 2), (3, 2, 1), (3, 2, 1)]

"""Codebooks and codes of small invented vectors against a plain Lloyd iteration."""

import hashlib

import numpy as np
import pytest

from clicklens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int, row string"


def rows(vectors, labels=(1, 2, None)):
    return [(i, v, labels[i % len(labels)], 5, "r") for i, v in vectors]


def plain_codes(vectors, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    parts = np.array([[np.floor(256 * np.float32(x).astype(float)) for x in v] for v in vectors]).astype(int)
    parts = parts.reshape(len(parts), 16, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for final in range(rounds + 1):
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        if final < rounds:
            for p in range(16):
                for e in set(nearest[:, p]):
                    members = parts[nearest[:, p] == e, p]
                    books[p, e] = members.sum(axis=0) // len(members)
    return ["".join(f"{e:02x}" for e in row) for row in nearest], distance.min(axis=2).sum(axis=1).tolist(), books


@pytest.mark.parametrize("n, dims", [(700, 32), (40, 16), (1, 64)])
def test_codes_equal_a_plain_iteration(spark, tmp_path, n, dims):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, dims)).round(2)
    # Equal vectors and equal parts make ties.
    vectors[n // 2:n // 2 + n // 4] = vectors[0]
    vectors = vectors.tolist()
    odd = [(n, None), (n + 1, [None] * dims), (n + 2, [float("nan")] * dims), (n + 3, [float("inf")] * dims), (n + 4, [])]
    table = spark.createDataFrame(rows(list(enumerate(vectors)) + odd), SCHEMA).repartition(3)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain_codes(vectors)
    by_label = {k: sum(e for i, e in enumerate(errors) if i % 3 == k) for k in range(3)}
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    found = sorted(tuple(r) for r in vector_codes.vector_codes(spark, str(tmp_path)).collect())
    assert found == [(i, codes[i], errors[i], by_label[i % 3], digest) for i in range(n)]


def test_other_columns_stay_and_an_empty_table_gives_no_codes(spark):
    empty = vector_codes.usable_vectors(spark.createDataFrame([], SCHEMA))
    books = vector_codes.train_codebooks(empty)
    assert vector_codes.compress_vectors(empty, books).collect() == []
    one = spark.createDataFrame(rows([(4, [0.5] * 16)]), SCHEMA)
    coded = vector_codes.compress_vectors(one, vector_codes.train_codebooks(one))
    assert coded.columns == ["vec_id", "embedding", "label", "row", "code", "code_error"]
    assert (coded.first().code, coded.first().code_error) == ("00" * 16, 0)


def test_trees_find_the_nearest_entry_of_any_parts():
    rng = np.random.default_rng(2)
    for _ in range(60):
        spread = int(rng.choice([1, 3, 50, 2**28]))
        parts = rng.integers(-spread, spread + 1, (int(rng.integers(1, 900)), int(rng.integers(1, 6))))
        codebook = rng.integers(-spread, spread + 1, (int(rng.integers(1, 65)), parts.shape[1]))
        tree = vector_codes.Tree(parts, vector_codes.LEAF)
        chosen, sums = vector_codes.nearest_entries(tree, codebook)
        nearest = ((parts[:, None] - codebook[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert (chosen == nearest[tree.order]).all()
        assert all((sums[e] == [*parts[nearest == e].sum(axis=0), (nearest == e).sum()]).all() for e in range(len(codebook)))

"""Periodic runs of small invented texts against a word-by-word search."""

import random

import numpy as np

from clicklens.llm import periodic


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        x = 0
        while x < len(words) - period:
            start = x
            while x < len(words) - period and words[x] == words[x + period]:
                x += 1
            stretch = words[start:x + period]
            if x > start and len(stretch) >= max(6, 4 * period) and not any(
                    all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period)):
                found.append((start, len(stretch), period))
            x += x == start
    return sorted(found)


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(3000):
        n, letters = rng.randrange(70), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(letters) for _ in range(n)]
        if n > 5 and rng.random() < 0.7:
            start, period = rng.randrange(n), rng.randrange(1, 15)
            words = [words[i if i < start else min(n - 1, start + (i - start) % period)] for i in range(n)]
        assert periodic.word_runs(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_long_stretches_are_extended_once():
    assert periodic.word_runs(np.zeros(200_000, dtype=np.int64)) == [(0, 200_000, 1)]
    block = np.random.default_rng(1).integers(0, 9000, 10_000)
    assert periodic.word_runs(np.tile(block, 4)) == [(0, 40_000, 10_000)]


def test_texts_keep_the_first_period_of_every_run(spark):
    texts = [(1, "start " + "a b\n" * 4 + "end"), (2, None), (3, ""), (4, "x " * 5), (5, "x\u00a0y " * 6), (5, "x " * 6),
             (None, "no  run\there")]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in texts], "doc_id long, text string, periodic int, row string")
    found = periodic.periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "row", "periodic"]
    got = {(r.doc_id, r.text): ([tuple(x) for x in r.periodic.runs], r.periodic.collapsed) for r in found.collect()}
    assert [got[t] for t in texts] == [([(1, 8, 2)], "start a b end"), ([], ""), ([], ""), ([], "x x x x x"),
                                       ([(0, 6, 1)], "x\u00a0y"), ([(0, 6, 1)], "x"), ([], "no run here")]
    assert periodic.periodic_runs(docs.limit(0)).collect() == []

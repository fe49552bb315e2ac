"""Stores kept by streams: stopped writes, repeated epochs and merged parts. All rows are made up for the test."""

import os
import random

import pytest

from clicklens.streaming.store import MERGED_PARTS, Store


def rows(spark, *values, schema="k string, v long"):
    return spark.createDataFrame(list(values), schema)


def kept(store, spark, before=None):
    return sorted(tuple(r)[:-1] for r in store.read(spark, before).collect())


def stop_half_way(part):
    """Leaves a part as a writer does that is stopped before it has finished."""
    os.remove(f"{part.path}/_SUCCESS")


def test_newest_values_and_those_before_an_epoch(spark, tmp_path):
    store = Store(str(tmp_path / "s"), "k string, v long", ["k"])
    assert kept(store, spark) == []
    store.add(rows(spark, ("a", 1), (None, 2)), 0)
    store.add(rows(spark, ("a", 5), ("c", 3)), 3)
    assert {tuple(r)[:2] for r in store.read(spark, 3).collect()} == {("a", 1), (None, 2)}
    assert {tuple(r)[:2] for r in store.read(spark).collect()} == {("a", 5), (None, 2), ("c", 3)}


def test_a_stopped_write_changes_nothing_and_is_repeated(spark, tmp_path):
    store = Store(str(tmp_path / "s"), "k string, v long", ["k"])
    store.add(rows(spark, ("a", 1), ("b", 1)), 0)
    store.add(rows(spark, ("a", 2)), 1)
    stop_half_way(next(p for p in store.parts(spark) if p.first == 1))
    assert kept(store, spark) == [("a", 1), ("b", 1)]
    for _ in range(2):
        store.add(rows(spark, ("a", 2)), 1)
        assert kept(store, spark) == [("a", 2), ("b", 1)]


def test_a_stopped_seeding_is_repeated(spark, tmp_path):
    store = Store(str(tmp_path / "s"), "k string, v long", ["k"])
    store.seed(rows(spark, ("a", 1), ("b", 1)))
    stop_half_way(store.parts(spark)[0])
    store.seed(rows(spark, ("a", 1), ("b", 1)))
    store.add(rows(spark, ("b", 4)), 0)
    store.seed(rows(spark, ("a", 1), ("b", 1)))
    assert kept(store, spark) == [("a", 1), ("b", 4)] and len(store.parts(spark)) == 2


@pytest.mark.parametrize("keys", [["k"], []])
def test_merged_parts_hold_the_same_values(spark, tmp_path, keys):
    rng, store = random.Random(1), Store(str(tmp_path / "s"), "k string, v long", keys)
    expected, added = {}, []
    for epoch in range(2 * MERGED_PARTS + 2):
        changes = {rng.choice("abcdefgh"): epoch for _ in range(3)}
        store.add(rows(spark, *changes.items()), epoch)
        expected |= changes
        added += changes.items()
        assert kept(store, spark) == sorted(expected.items() if keys else added)
    levels = [p.level for p in store.parts(spark)]
    assert levels.count(1) == 2 and len(levels) < MERGED_PARTS
    assert len(store.replaced_parts(spark)) == 2 * MERGED_PARTS
    # A merge that was stopped leaves its parts in use.
    stop_half_way(store.parts(spark)[0])
    assert kept(store, spark) == sorted(expected.items() if keys else added)


def test_rows_that_share_a_key_are_replaced_together(spark, tmp_path):
    store = Store(str(tmp_path / "s"), "day string, rank int", ["day"])
    schema = "day string, rank int"
    store.add(rows(spark, ("x", 1), ("x", 2), ("y", 1), schema=schema), 0)
    store.add(rows(spark, ("x", 3), schema=schema), 1)
    assert kept(store, spark) == [("x", 3), ("y", 1)]

"""Exact search for similar sets by their rarest members.

Members are ordered from rare to frequent. Two sets with a Jaccard similarity of
at least ``threshold`` share one of their first few members, have similar sizes
and enough members left after the first shared one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RARITY_BUCKETS = 65_536
LEVEL_SHIFT = 53
LEVELS_PER_DOUBLING = 64


def rarity_levels(members: DataFrame) -> Column:
    """How frequent the ``member`` hashes of each bucket are, as one array of small numbers.

    Counts all rows. One number per bucket reaches the driver, so the array does
    not grow; a member that many sets hold shows up in its bucket, and telling
    rarer ones apart is not needed. The array becomes part of query plans, of
    which Spark keeps the text, hence numbers of few digits.
    """
    counts = members.groupBy(F.pmod("member", F.lit(RARITY_BUCKETS)).cast("int").alias("bucket")).count().collect()
    average = max(1.0, sum(n for _, n in counts) / RARITY_BUCKETS)
    levels = [0] * RARITY_BUCKETS
    for bucket, n in counts:
        # From half the average up; steps of one percent still tell a member held by few sets from the rest.
        levels[bucket] = min(1023, max(0, round(LEVELS_PER_DOUBLING * (1 + math.log2(n / average)))))
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def rare_first(hashes: Column, levels: Column) -> Column:
    """The distinct hashes as numbers that sort from rare to frequent."""
    return F.sort_array(F.array_distinct(F.transform(
        hashes, lambda h: F.shiftleft(F.get(levels, h.bitwiseAND(F.lit(RARITY_BUCKETS - 1))), LEVEL_SHIFT)
        .bitwiseOR(F.shiftrightunsigned(h, 64 - LEVEL_SHIFT)))))


def rarest(members: Column, threshold: float) -> Column:
    """The first members of a set in order of rarity, of which a similar set holds at least one."""
    size = F.size(members)
    return F.slice(members, F.lit(1), (size - F.ceil(size * threshold) + 1).cast("int"))


def may_be_similar(n: Column, i: Column, other_n: Column, other_i: Column, threshold: float) -> Column:
    """Whether sets of ``n`` and ``other_n`` members can be similar if places ``i`` and ``other_i`` are their first shared ones."""
    long_enough = F.least(n, other_n) >= threshold * F.greatest(n, other_n)
    # Nothing before the first shared member is shared, so the rest must hold the overlap.
    return long_enough & ((1 + threshold) * F.least(n - i, other_n - other_i) >= threshold * (n + other_n) - 1e-6)

"""Column expressions over whole texts: words, lines and hashed word windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that a lambda refers to would otherwise be computed again for
    every array element.
    """
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lines(text: Column) -> Column:
    """The parts of the text between line feeds."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shingles(tokens: Column, size: int = 5) -> Column:
    """A 64-bit hash for every run of ``size`` consecutive tokens, in text order.

    Every token is hashed once, and the hashes of a run are hashed together.
    Fewer than ``size`` tokens give an empty array.
    """
    def runs(h: Column) -> Column:
        first = F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0)))
        return F.transform(first, lambda token, i: F.xxhash64(token, *[F.get(h, i + k) for k in range(1, size)]))

    hashes = F.transform(tokens, lambda t: F.xxhash64(t))
    return hashes if size == 1 else let(hashes, runs)

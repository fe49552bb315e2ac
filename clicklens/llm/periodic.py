"""Stretches of a text that keep repeating the same few words.

A run is a stretch of consecutive words in which every word equals the one
``period`` places later, for the smallest such period, and which no neighbouring
word prolongs. Runs of at least four periods and ``MIN_LENGTH`` words count.

Such a run overlaps itself, moved on by one period, in at least three periods.
So the word k-grams of that guaranteed length are indexed, for periods from
``p`` to ``2 * p`` at a time. Two successive places of a k-gram seed a diagonal,
which is extended to both sides as long as the words agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

MIN_LENGTH, MIN_PERIODS = 6, 4


def agreeing(words: np.ndarray, start: int, lag: int, step: int) -> int:
    """How many words from ``start`` on, or back for a ``step`` of -1, equal those ``lag`` places later."""
    found, chunk = 0, 16
    while True:
        at = start + step * np.arange(found, found + chunk)
        at = at[(at >= 0) & (at < len(words) - lag)]
        differs = np.flatnonzero(words[at] != words[at + lag])
        if len(differs):
            return found + int(differs[0])
        found += len(at)
        if len(at) < chunk:
            return found
        chunk *= 2


def repeat_places(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names for pairs of numbers, and the successive places ``i``, ``j`` of every pair that repeats."""
    pairs = left * (int(right.max()) + 1) + right
    order = np.argsort(pairs, kind="stable")
    same = pairs[order[1:]] == pairs[order[:-1]]
    names = np.empty(len(pairs), dtype=np.int64)
    names[order] = np.cumsum(np.append(0, ~same))
    return names, order[:-1][same], order[1:][same]


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in an array of word numbers, in that order.

    A k-gram at least as long as the period repeats one period later and no
    sooner, so successive places are all the pairs a run needs.
    """
    found, names, size, shortest = [], words, 1, 1
    while MIN_PERIODS * shortest <= len(words):
        # What runs with a period of ``shortest`` or more share with themselves; covers twice that period, too.
        seed = max(MIN_LENGTH, MIN_PERIODS * shortest) - shortest
        while size < seed:
            step = min(size, seed - size)
            if len(names) <= step:
                return sorted(found)
            names, i, j = repeat_places(names[:-step], names[step:])
            size += step
            if not len(i):
                return sorted(found)
        longest = max(1, 2 * (shortest - 1))
        lag = j - i
        wanted = (lag >= shortest) & (lag <= longest)
        order = np.argsort(i[wanted])
        covered: dict[int, int] = {}
        for at, period in zip(i[wanted][order].tolist(), lag[wanted][order].tolist()):
            if at < covered.get(period, 0):
                continue
            start = at - agreeing(words, at - 1, period, -1)
            covered[period] = at + agreeing(words, at, period, 1)
            length = covered[period] + period - start
            if length >= max(MIN_LENGTH, MIN_PERIODS * period):
                found.append((start, length, period))
        shortest = longest + 1
    return sorted(found)


def first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those behind the first period of a run."""
    if runs:
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [word for word, depth in zip(words, np.cumsum(edges)) if not depth]
    return b" ".join(words)


PLACES = ArrayType(LongType())
TEXT_RUNS = (StructType().add("starts", PLACES).add("lengths", PLACES).add("periods", PLACES)
             .add("collapsed", StringType()))


@F.pandas_udf(TEXT_RUNS)
def _text_runs(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        # Splitting bytes goes by ASCII white space only.
        words = text.encode().split()
        numbers = {word: i for i, word in enumerate(set(words))}
        runs = word_runs(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
        rows.append((*np.array(runs, dtype=np.int64).reshape(-1, 3).T, first_periods(words, runs).decode()))
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``periodic`` about ``text``.

    ``periodic.runs`` lists the runs with ``start`` (the number of the first word,
    from 0), ``length`` and ``period``, in order of start and period.
    ``periodic.collapsed`` is the text with only the first period of every run,
    its words joined by single spaces. Null and empty texts have no runs and
    collapse to an empty text. Every row stands for itself, repeated ones too.
    A column named ``periodic`` is replaced.
    """
    found = docs.select(F.struct("*").alias("row"), _text_runs(F.coalesce("text", F.lit(""))).alias("found"))
    runs = F.transform(F.arrays_zip("found.starts", "found.lengths", "found.periods"),
                       lambda r: F.struct(r.starts.alias("start"), r.lengths.alias("length"), r.periods.alias("period")))
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "periodic"],
                        F.struct(runs.alias("runs"), F.col("found.collapsed").alias("collapsed")).alias("periodic"))

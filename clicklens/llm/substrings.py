"""Removing every byte that lies in a long string found elsewhere in the corpus.

A string of ``LENGTH`` bytes is named by a 64-bit fingerprint. Naming and
sorting all of them would move many times the corpus, so a difference cover
picks the places to look at first: of every ``CYCLE`` neighbouring places it
samples a few, such that any two equal long strings have a sampled place at
the same distance from their starts. Where no short string from a sampled
place repeats, no long one can. Only the places around repeated samples are
then named in full. Both times the names are dealt into blocks by Spark's
shuffle, so no task holds more than its block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from clicklens.llm.stored import stored

LENGTH = 200
# A difference cover: every distance modulo CYCLE is the difference of two of its places.
CYCLE = 133
COVER = np.array([0, 1, 3, 15, 46, 71, 75, 84, 94, 101, 112, 128])
# Long strings are compared in this many rounds, one share of their names at a time, to bound the disk they take.
SHARES = 4

_BASE = 0x9E3779B97F4A7C15
_BYTE_NAMES = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)


def window_names(data: bytes, length: int) -> np.ndarray:
    """A fingerprint of the string of ``length`` bytes at every place where one fits.

    Bytes are weighed with powers of an odd base modulo 2**64, so the names
    come from two running sums and one multiplication, whatever the length.
    """
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(data) - 1, _BASE, dtype=np.uint64)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(data) - length, pow(_BASE, -1, 1 << 64), dtype=np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_NAMES[np.frombuffer(data, dtype=np.uint8)] * powers))
    names = (sums[length:] - sums[:-length]) * inverse
    return names ^ (names >> np.uint64(29))


def sampled_places(size: int) -> np.ndarray:
    """The places of the difference cover at which a sample string fits into ``size`` bytes."""
    places = (np.arange(0, size, CYCLE)[:, None] + COVER).ravel()
    return places[places + LENGTH - CYCLE + 1 <= size]


def near_samples(places: np.ndarray, size: int) -> np.ndarray:
    """The starts of long strings that hold one of the sampled ``places`` early enough to have been found by it."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, np.maximum(places - CYCLE + 1, 0), 1)
    np.add.at(change, places + 1, -1)
    return np.flatnonzero(np.cumsum(change[:max(size - LENGTH + 1, 0)]) > 0)


def removed_runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs of bytes, as (first, end), that long strings at ``starts`` cover."""
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > LENGTH)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(),
                    (starts[np.append(breaks, len(starts) - 1)] + LENGTH).tolist()))


def _named(data: pd.Series, places: list[np.ndarray], keys: pd.Series, length: int) -> pd.DataFrame:
    names = [window_names(d, length)[p] for d, p in zip(data, places)]
    return pd.DataFrame({"key": np.repeat(keys.to_numpy(), [len(p) for p in places]),
                         "place": np.concatenate(places).astype(np.int32), "name": np.concatenate(names).view(np.int64)})


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from (batch.iloc[i:i + 200] for i in range(0, len(batch), 200))


def _name_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _in_parts(batches):
        yield _named(part["data"], [sampled_places(len(d)) for d in part["data"]], part["key"], LENGTH - CYCLE + 1)


def _name_long_strings(share: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Names the long strings near samples; only one of ``SHARES`` equal shares of all names is given."""
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _in_parts(batches):
            places = [near_samples(np.asarray(p), len(d)) for d, p in zip(part["data"], part["places"])]
            named = _named(part["data"], places, part["key"], LENGTH)
            yield named[named["name"] % SHARES == share]

    return name


def _repeated_places(named: DataFrame) -> DataFrame:
    """``key`` and the ``places`` whose name occurs more than once.

    Names are counted where they meet, so every one is computed and moved once.
    """
    found = named.withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("name"))).filter("found > 1")
    return found.groupBy("key").agg(F.collect_list("place").alias("places"))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``key`` (hash of a text) and ``places``: starts of long strings that cover all repeated bytes.

    Of equal texts one is searched; all of its bytes are repeated. Texts without
    repeated long strings, null, empty and short ones have no row.
    """
    texts = docs.filter(F.octet_length("text") >= LENGTH).groupBy(F.xxhash64("text").alias("key")).agg(
        F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = stored(texts.select("key", "copies", F.encode("text", "UTF-8").alias("data")))
    named = "key long, place int, name long"
    sampled = stored(_repeated_places(texts.select("key", "data").mapInPandas(_name_samples, named)))
    near = texts.select("key", "data").join(sampled, "key")
    shares = [stored(_repeated_places(near.mapInPandas(_name_long_strings(i), named))) for i in range(SHARES)]
    found = reduce(DataFrame.union, shares).groupBy("key").agg(F.flatten(F.collect_list("places")).alias("places"))
    last = F.octet_length("data") - LENGTH
    copied = texts.filter("copies > 1").select(
        "key", F.array_append(F.sequence(F.lit(0), last, F.lit(LENGTH)), last).alias("places"))
    return found.join(copied, "key", "left_anti").union(copied)


@F.pandas_udf(StructType().add("kept", BinaryType()).add("n_removed", LongType()).add("n_spans", LongType()))
def cut(text: pd.Series, places: pd.Series) -> pd.DataFrame:
    """The bytes of each text outside the long strings at ``places``."""
    rows = []
    for data, starts in zip(text.str.encode("utf-8"), places):
        runs = removed_runs(np.asarray(starts)) if starts is not None and len(starts) else []
        edges = [0, *(x for run in runs for x in run), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append((kept, len(data) - len(kept), len(runs)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with a struct column ``cut``: ``kept`` bytes, ``n_removed`` and ``n_spans``.

    A byte goes if any string of ``LENGTH`` bytes over it also starts anywhere
    else, in the same text or another; no occurrence stays. Null texts count
    as empty. A cut may fall inside a character, so the rest is given as bytes.
    """
    rows = docs.select(F.struct("*").alias("row")).join(
        repeated_strings(docs), F.xxhash64("row.text") == F.col("key"), "left")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "cut"],
                       cut(F.coalesce("row.text", F.lit("")), "places").alias("cut"))


def document_substring_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes removed from every document as repeated, and a digest of what is left."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))

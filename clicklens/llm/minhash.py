"""Near-duplicate documents by one-permutation MinHash with exact confirmation.

A document is the set of its five-word shingles. Documents are linked when the
Jaccard similarity of their sets is at least 75 percent, and linked documents
form components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clicklens.llm.graph import connected_components
from clicklens.llm.rarity import may_be_similar, rare_first, rarest, rarity_levels
from clicklens.llm.stored import stored
from clicklens.llm.text import ascii_lower, let, shingles, words

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# 51 bands of 5 bins: a pair at 75 percent shares no band once in a million.
BINS, BAND_BINS = 255, 5
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def one_permutation_minima(values: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """The smallest hash in each of ``BINS`` bins for every set, empty bins densified.

    Each element is hashed once; the hash names its bin. An empty bin copies a
    filled one, found by a probe sequence that depends on the bin alone, so
    equal sets fill alike and similar sets agree in proportion.
    """
    hashed = _mix(values.astype(np.uint64))
    minima = np.full(n_sets * BINS, EMPTY)
    np.minimum.at(minima, owner * BINS + (hashed % np.uint64(BINS)).astype(np.int64), hashed)
    minima = minima.reshape(n_sets, BINS)
    filled = minima != EMPTY
    todo_set, todo_bin = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while todo_set.size:
        attempt += 1
        donor = (_mix(todo_bin.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt))
                 % np.uint64(BINS)).astype(np.int64)
        found = filled[todo_set, donor]
        minima[todo_set[found], todo_bin[found]] = minima[todo_set[found], donor[found]]
        todo_set, todo_bin = todo_set[~found], todo_bin[~found]
    return minima


@F.pandas_udf(ArrayType(LongType()))
def band_keys(sets: pd.Series) -> pd.Series:
    """One key per band for every shingle set; none for an empty set."""
    sizes = sets.map(len).to_numpy()
    out = []
    for start in range(0, len(sets), 512):
        part, n = sets.iloc[start:start + 512], sizes[start:start + 512]
        values = np.concatenate([np.asarray(s, dtype=np.int64) for s in part])
        minima = one_permutation_minima(values, np.repeat(np.arange(len(n)), n), len(n))
        keys = np.repeat(np.arange(BINS // BAND_BINS, dtype=np.uint64)[None, :], len(n), axis=0)
        for i in range(BAND_BINS):
            keys = _mix(keys * np.uint64(31) + minima[:, i::BAND_BINS])
        out += [k if m else k[:0] for k, m in zip(keys.view(np.int64), n)]
    return pd.Series(out)


def shingle_set(text: Column) -> Column:
    """Hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    return let(words(ascii_lower(text)), lambda w: F.when(F.size(w) >= SHINGLE_WORDS,
                                                          F.array_distinct(shingles(w, SHINGLE_WORDS)))
               .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
               .otherwise(F.array().cast("array<bigint>")))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * shared >= MIN_PERCENT * (F.size("left") + F.size("right") - shared)).select("a", "b"))


def _across_components(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets in different components that may be similar, given ``id`` and ``component``.

    Exact: similar sets share one of their rarest shingles. Only shingles that
    several components hold are paired, so a group of near copies adds no pairs
    among its own members.
    """
    threshold = MIN_PERCENT / 100
    members = stored(sets.join(placed, "id"))
    levels = rarity_levels(members.select(F.explode("members").alias("member")))
    index = stored(members.select("id", "component", rare_first(F.col("members"), levels).alias("members")).select(
        "id", "component", F.size("members").alias("n"),
        F.posexplode(rarest(F.col("members"), threshold)).alias("i", "shingle")))
    shared = (index.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .filter("low < high").select("shingle"))
    left = index.join(shared, "shingle", "left_semi")
    right = left.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "i")])
    similar = may_be_similar(F.col("n"), F.col("i"), F.col("other_n"), F.col("other_i"), threshold)
    return (left.join(right, "shingle").filter((F.col("component") < F.col("other_component")) & similar)
            .select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links. Documents with
    equal sets count as one in the search. In each band bucket every document
    is compared with the bucket's smallest id. Where that leaves several
    components in a bucket, their documents are compared across components by
    their rarest shingles, which keeps every link and avoids all pairs among copies.

    Null and empty texts are linked with nothing. A null id is its own
    component, null. Rows that share an id are one document.
    """
    known = docs.select("doc_id", shingle_set(F.col("text")).alias("members"))
    sketched = stored(known.select(
        "doc_id", F.size("members").alias("n_shingles"),
        F.struct(F.xxhash64(F.array_sort("members")).alias("x"), F.hash(F.array_sort("members")).alias("y"))
        .alias("same"), band_keys("members").alias("bands")))
    filled = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("same").agg(F.min("doc_id").alias("id"))
    firsts = filled.withColumnRenamed("doc_id", "id").join(classes.select("id"), "id", "left_semi")
    slots = firsts.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    centres = slots.groupBy("band").agg(F.min("id").alias("centre"), F.min_by("n", "id").alias("centre_n"),
                                        F.count("*").alias("n_slots")).filter("n_slots > 1")
    buckets = stored(slots.join(centres, "band"))

    wanted = buckets.select("id").distinct()
    sets = stored(known.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi"))
    star = buckets.filter((F.col("id") != F.col("centre"))
                          & (100 * F.least("n", "centre_n") >= MIN_PERCENT * F.greatest("n", "centre_n"))).select(
        F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(_confirmed(star, sets))

    found = connected_components(links)
    grouped = stored(buckets.filter("n_slots > 2").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")))
    mixed = (grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("band"))
    placed = grouped.join(mixed, "band", "left_semi").select("id", "component").distinct()
    found = connected_components(links.union(_confirmed(_across_components(placed, sets), sets)))

    named = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "same", F.coalesce("component", "id").alias("component_id"))
    empty = sketched.filter("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(named, "same").select("doc_id", "n_shingles", "component_id").union(empty)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have an earlier near-duplicate."""
    later = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))

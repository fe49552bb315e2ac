"""Finding benchmark items inside documents, also in changed or reordered copies.

A document holds an item if a window as long as the item, which may hang over an
edge of the document, has similar five-word shingles, repeated ones counted as
often as they occur; the order of the item's parts does not matter. Only
shingles of items are kept from the documents. An item is compared with the
documents that hold at least one of its rarest shingles: a window without any of
them lacks too many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.stored import stored
from clicklens.llm.text import ascii_lower, let, shingles, words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
# Distinct benchmark shingles that are sent to every executor; more are joined by shuffling.
BROADCAST_SHINGLES = 2_000_000


def document_key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart by id and text; never null."""
    return F.xxhash64(doc_id, text)


def shared_count(left: Column, right: Column) -> Column:
    """Number of elements that two arrays share, each counted as often as both have it."""
    def count(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == value))

    common = F.array_intersect(left, right)
    repeated = F.aggregate(common, F.lit(0), lambda s, v: s + F.least(count(left, v), count(right, v)))
    return F.when(F.size(F.array_distinct(right)) == F.size(right), F.size(common)).otherwise(repeated)


def rare_shingles(items: DataFrame) -> DataFrame:
    """``item_key`` and ``shingle``: so many of each item's rarest shingles that every similar window has one."""
    found = items.select("item_key", "item").distinct().select("item_key", F.explode("item").alias("shingle"))
    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    ordered = found.join(counts, "shingle").groupBy("item_key").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle")))["shingle"].alias("rare"))
    enough = F.size("rare") - F.ceil(F.size("rare") * MIN_SIMILARITY) + 1
    return ordered.select("item_key", F.explode(F.array_distinct(F.slice("rare", F.lit(1), enough.cast("int"))))
                          .alias("shingle"))


def windows(hits: Column, item: Column) -> Column:
    """``start`` and the ``held`` hits of every window that can be the best one.

    Moving a window until a hit lies at its first or last place loses no hit.
    Windows in which a hit lies where the item has it are there to settle ties.
    """
    n = F.size(item)

    def aligned(hit: Column) -> Column:
        return hit["position"] - F.array_position(item, hit["shingle"]).cast("int") + 1

    def around(found: Column, hit: Column, i: Column) -> Column:
        near = F.slice(found, F.greatest(i - n + 2, F.lit(1)), 2 * n)
        # Neighbouring hits of one copy give the same window.
        starts = F.array_union(F.array_except(F.array(aligned(hit)), F.array(aligned(F.get(found, i - 1)))),
                               F.array(hit["position"] - n + 1, hit["position"]))
        return F.transform(starts, lambda start: F.struct(start.alias("start"), F.filter(
            near, lambda h: (h["position"] >= start) & (h["position"] < start + n)).alias("held")))

    return let(hits, lambda found: F.flatten(F.transform(found, lambda hit, i: around(found, hit, i))))


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The best window of every item in every document, with the document's ``key``."""
    items = (benchmark.select("item_id", shingles(words(ascii_lower(F.col("text"))), SHINGLE_WORDS).alias("item"))
             .filter(F.size("item") > 0).distinct().withColumn("item_key", F.xxhash64("item")))
    sought = items.select(F.explode("item").alias("shingle")).distinct()
    if sought.count() <= BROADCAST_SHINGLES:
        sought = F.broadcast(sought)

    found = (docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"),
                         shingles(words(ascii_lower(F.col("text"))), SHINGLE_WORDS).alias("all"))
             .select("doc_id", "key", F.size("all").alias("length"), F.posexplode("all").alias("position", "shingle")))
    hits = stored(found.join(sought, "shingle").groupBy("key", "doc_id", "length").agg(
        F.array_sort(F.collect_set(F.struct("position", "shingle"))).alias("hits")))
    pairs = (hits.select("key", F.explode("hits.shingle").alias("shingle")).join(rare_shingles(items), "shingle")
             .select("key", "item_key").distinct())
    n = F.size("item")
    placed = (pairs.join(hits, "key").join(items, "item_key")
              .withColumn("hits", F.filter("hits", lambda h: F.array_contains("item", h["shingle"])))
              .filter(F.size("hits") >= n * MIN_SIMILARITY)
              .select("key", "doc_id", "item_id", "item", "length", F.explode(windows(F.col("hits"), F.col("item"))).alias("w"))
              .select("*", "w.*"))
    inside = F.least(F.col("start") + n, F.col("length")) - F.greatest("start", F.lit(0))
    placed = placed.filter(F.size("held") >= MIN_SIMILARITY * (n + inside - F.size("held")))
    in_place = F.size(F.filter("held", lambda h: F.get("item", h["position"] - F.col("start")) == h["shingle"]))
    return (placed.withColumn("shared", shared_count(F.col("held.shingle"), F.col("item")))
            .withColumn("similarity", F.col("shared") / (n + inside - F.col("shared")))
            .filter(F.col("similarity") >= MIN_SIMILARITY)
            .groupBy("key", "doc_id", "item_id").agg(F.max(F.struct(
                F.round("similarity", 6).alias("similarity"), in_place.alias("in_place"),
                (-F.greatest("start", F.lit(0))).alias("back"), (inside + SHINGLE_WORDS - 1).alias("n_words"))).alias("m")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` (word, from 0), ``n_words`` and ``similarity``: the best window of every leak.

    Words are compared without ASCII case. Items of fewer than five words, null
    or empty items and null or empty documents match nothing. Rows that
    share an id are one document or item, and so are all documents with a null id.
    """
    best = _leaks(docs, benchmark).groupBy("doc_id", "item_id").agg(F.max("m").alias("m"))
    return best.select("doc_id", "item_id", (-F.col("m.back")).alias("start"), "m.n_words", "m.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Every row goes by its own text, also where its id is null or repeated.
    """
    found = _leaks(docs, benchmark).select(F.col("key").alias("found")).distinct()
    return docs.join(found, document_key(docs["doc_id"], docs["text"]) == found["found"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))

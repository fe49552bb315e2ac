"""Removing lines that resemble an earlier line of the corpus.

A line is the set of its lower-cased five-word shingles. An exact set-similarity
join finds every pair of lines with a Jaccard similarity of at least
``MIN_SIMILARITY``: shingles are ordered from rare to frequent, and two similar
lines must share one of their first few, have similar lengths and enough
shingles left after the shared one. What passes these filters is compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.rarity import may_be_similar, rare_first, rarest, rarity_levels
from clicklens.llm.stored import possibly_among, stored
from clicklens.llm.text import WORD, let, lines

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75


def plain(text: Column) -> Column:
    """The text in lower case with spaces and line feeds as its only white space."""
    text = F.lower(text)
    for other in "\t\x0B\f\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return text


def _words(line: Column) -> Column:
    """The words of a plain line; splitting at single spaces takes half the time of a pattern."""
    return F.array_remove(F.split(line, " "), "")


def _shingle(first: Column, tokens: Column, i: Column) -> Column:
    """A hash of the word ``first`` at place ``i`` and the four after it, nulls past the end of the line."""
    return F.xxhash64(first, *[F.get(tokens, i + k) for k in range(1, SHINGLE_WORDS)])


def _shingle_starts(tokens: Column) -> Column:
    """The number of shingles; a line of fewer than five words is one shingle."""
    return F.greatest(F.size(tokens) - (SHINGLE_WORDS - 1), F.least(F.size(tokens), F.lit(1)))


def line_shingles(line: Column) -> Column:
    """Hashes of a plain line's word shingles; a shorter line is one shingle."""
    return let(_words(line), lambda w: F.transform(
        F.slice(w, F.lit(1), _shingle_starts(w)), lambda token, i: _shingle(token, w, i)))


def _all_shingles(contents: DataFrame) -> DataFrame:
    """The shingles of all lines as rows ``member``, hashed as in ``line_shingles``."""
    # The outer form keeps Spark from splitting every line once more to filter out empty ones.
    starts = contents.select(_words(F.col("content")).alias("tokens")).select(
        "tokens", F.posexplode_outer("tokens").alias("i", "token"))
    return starts.filter(F.col("i") < _shingle_starts(F.col("tokens"))).select(
        _shingle(F.col("token"), F.col("tokens"), F.col("i")).alias("member"))


def _candidates(pairs: DataFrame, earlier: str, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of lines, named by ``first``, that may be similar; ``a`` is the earlier one.

    Each row has one line's place in the index and, in the struct ``earlier``, another's under the same shingle.
    """
    similar = may_be_similar(F.col("n"), F.col("i"), F.col(f"{earlier}.n"), F.col(f"{earlier}.i"), threshold)
    return pairs.filter((F.col(f"{earlier}.first") < F.col("first")) & similar).select(
        F.col(f"{earlier}.first").alias("a"), F.col("first").alias("b")).distinct()


def _confirmed(pairs: DataFrame, contents: DataFrame, threshold: float) -> DataFrame:
    """The ``first`` of every ``b`` whose full set is similar enough to that of an ``a``."""
    pairs = stored(pairs)
    named = stored(pairs.select("a").union(pairs.select("b")).toDF("first").distinct())
    # Spark would move a semi join, and with it the shuffle of all texts, before the step that leaves most of them out.
    sets = stored(possibly_among(contents, named, "first").join(named, "first").select(
        "first", F.array_distinct(line_shingles(F.col("content"))).alias("members")))
    shared = F.size(F.array_intersect("left", "right"))
    return stored(pairs.join(sets.select(F.col("first").alias("a"), F.col("members").alias("left")), "a")
                  .join(sets.select(F.col("first").alias("b"), F.col("members").alias("right")), "b")
                  .filter(shared >= threshold * (F.size("left") + F.size("right") - shared))
                  .select(F.col("b").alias("first")).distinct())


def later_matches(contents: DataFrame, threshold: float) -> DataFrame:
    """The ``first`` of every line that is similar to one with a smaller ``first``.

    Expects distinct plain lines as ``content``, each with its earliest place ``first``,
    which also names it. One earlier match is enough to settle a line. So each
    line is compared with the earliest line under each of its rare shingles, and
    only lines that this leaves open are compared with all others there: a large
    group of near copies is settled by its first line instead of by all of its
    pairs.
    """
    levels = rarity_levels(_all_shingles(contents))
    rare = stored(contents.select("first", rare_first(line_shingles(F.col("content")), levels).alias("members")).select(
        "first", F.size("members").alias("n"), rarest(F.col("members"), threshold).alias("shingles")))
    # Most rare shingles occur once. Bare hashes tell which do not, and only those get rows with their lines.
    shared = stored(rare.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
                    .filter("count > 1").select("shingle"))
    places = stored(possibly_among(rare.select("first", "n", F.posexplode("shingles").alias("i", "shingle")),
                                   shared, "shingle"))
    earliest = places.groupBy("shingle").agg(
        F.min(F.struct("first", "n", "i")).alias("earliest"), F.count("*").alias("n_lines")).filter("n_lines > 1")
    index = stored(places.join(earliest.drop("n_lines"), "shingle"))
    settled = _confirmed(_candidates(index, "earliest", threshold), contents, threshold)
    still_open = index.join(settled, "first", "left_anti").filter("earliest.first <> first")
    others = index.select("shingle", F.struct("first", "n", "i").alias("other"))
    return settled.union(_confirmed(_candidates(still_open.join(others, "shingle"), "other", threshold), contents,
                                    threshold))


def repeated_lines(docs: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``repeated`` for every line with a word.

    ``repeated`` marks lines similar to an earlier one, in order of ``doc_id``
    and line number, whether or not that one is itself marked. Equal lines
    count as one with its earliest place, so copies are never paired.
    Lines without words, null texts and empty texts have no rows. Lines with a
    null ``doc_id`` come first.
    """
    found = (docs.select("doc_id", F.posexplode(lines(plain(F.col("text")))).alias("line", "content"))
             .filter(F.col("content").rlike(WORD)))
    placed = found.select(F.xxhash64("content").alias("id"), F.struct("doc_id", "line").alias("place"),
                          "content")
    distinct = placed.groupBy("id").agg(F.min("place").alias("first"), F.first("content").alias("content"))
    firsts = stored(distinct)
    matched = later_matches(firsts, threshold).withColumn("matched", F.lit(True))
    known = firsts.select("id", "first").join(matched, "first", "left")
    return placed.select("id", "place").join(known, "id").select("place.doc_id", "place.line", (
        F.coalesce("matched", F.lit(False)) | (F.col("place") > F.col("first"))).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` without repeated lines; documents that lose every worded line go.

    Documents that had no words to begin with stay as they are. Different texts
    are different documents, also where their ids are null or equal; rows with
    the same id and text count as one.
    """
    named = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    marked = repeated_lines(named, threshold).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set(F.when(F.col("repeated"), F.col("line"))).alias("gone"),
        F.every("repeated").alias("all_gone"))
    kept = let(F.col("gone"), lambda gone: F.array_join(F.filter(
        lines(F.col("row.text")), lambda line, i: ~F.array_contains(gone, i)), "\n"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id.doc_id")) & (F.xxhash64("row.text") == F.col("id.text_hash"))
    changed = (docs.select(F.struct("*").alias("row")).join(marked.filter(F.size("gone") > 0), same, "left")
        .filter(~F.coalesce("all_gone", F.lit(False))))
    return changed.select(*[F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept).alias(c) if c == "text"
                            else F.col("row")[c].alias(c) for c in docs.columns])


def document_line_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document with words: its lines, how many resemble earlier ones, and their numbers."""
    marked = repeated_lines(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return marked.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.count_if("repeated").alias("n_repeated"),
        F.array_sort(F.collect_set(F.when(F.col("repeated"), F.col("line")))).alias("repeated_lines"))

"""Token counts of whole texts under a byte-pair vocabulary.

The distinct words of a batch lie end to end in one array of symbols. Each
step joins, in every word at once, the neighbouring symbols whose merge comes
first in the vocabulary, until no word has a merge left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

MAX_TOKENS = 2048
# Characters of text whose words are held at once; a longer text is held alone.
BATCH_CHARS = 2_000_000
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others take the code points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PairVocabulary:
    """A byte-level BPE vocabulary with a split pattern, in the JSON format of ``tokenizers``."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
        ids = model["vocab"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.normalizer = Tokenizer.from_str(text).normalizer
        self.inner = np.array([ids[c] for c in byte_letters()])
        self.final = np.array([ids[c + suffix] for c in byte_letters()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max(ids.values()) + 1
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.joined = np.array([ids[a + b] for a, b in merges])

    def words(self, text: str) -> tuple[list[str], int]:
        """The text's words, and how many special tokens it spells out."""
        parts = self.special.split(text)
        return [w for p in parts if p for w in self.word.findall(self.normalizer.normalize_str(p))], len(parts) - 1

    def symbol_counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of every word."""
        encoded = [w.encode() for w in words]
        counts = np.array([len(w) for w in encoded], dtype=np.int64)
        data, ends = np.frombuffer(b"".join(encoded), dtype=np.uint8), np.cumsum(counts) - 1
        symbol, owner = self.inner[data], np.repeat(np.arange(len(words)), counts)
        symbol[ends] = self.final[data[ends]]
        while len(symbol):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            pair = symbol[:-1] * self.size + symbol[1:]
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = (self.pairs[place] == pair) & (owner[1:] == owner[:-1])
            rank = np.append(np.where(known, self.rank[place], NONE), NONE)
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(rank))))
            merge = (rank == lowest) & (rank < NONE)
            # In a run of one repeated symbol, every second pair overlaps the one before.
            at = np.arange(len(merge))
            run = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1]), at, 0))
            merge &= (at - run) % 2 == 0
            symbol[merge] = self.joined[rank[merge]]
            counts -= np.bincount(owner[merge], minlength=len(words))
            keep = lowest < NONE
            keep[np.flatnonzero(merge) + 1] = False
            symbol, owner = symbol[keep], owner[keep]
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of every text."""
        known: dict[str, int] = {}
        totals, owners, used = np.zeros(len(texts), dtype=np.int64), [], []
        for i, text in enumerate(texts):
            found, totals[i] = self.words(text)
            used.append(np.fromiter((known.setdefault(w, len(known)) for w in found), dtype=np.int64, count=len(found)))
            owners.append(np.full(len(found), i))
        if known:
            counts = self.symbol_counts(list(known))[np.concatenate(used)]
            totals += np.bincount(np.concatenate(owners), counts, len(texts)).astype(np.int64)
        return totals


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """All rows and columns of ``docs`` with ``n_tokens`` of ``text``; null and empty texts have 0.

    ``vocabulary`` is the path of the vocabulary file. It is read once, on the
    driver, and sent to the executors. Special tokens spelled out in a text
    count one each; none are added.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(LongType())
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = PairVocabulary(shared.value)
        for texts in batches:
            part = np.cumsum(texts.str.len()) // BATCH_CHARS
            yield pd.concat([pd.Series(pairs.count(t.tolist())) for _, t in texts.groupby(part)])

    return docs.withColumn("n_tokens", n_tokens(F.coalesce(F.col("text"), F.lit(""))))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``MAX_TOKENS``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))

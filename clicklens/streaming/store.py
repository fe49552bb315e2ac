"""Tables that streams keep up to date.

A ``Store`` is a folder of Parquet parts. Every micro-batch adds one part with the
new absolute values of the keys it changed, and readers take the newest value of
each key. No part is ever replaced, and a part counts only once Spark has marked
it as complete. So a stop at any point leaves the values of the last finished
write, and the repeated micro-batch adds them again.

Once ``MERGED_PARTS`` parts of one level have come together, a larger part takes
their place. Readers thus open few parts, and each value is rewritten once per
level. The merged parts stay on disk for readers that still use them, until the
storage's own clean-up removes what ``Store.replaced_parts`` lists.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from clicklens.session import checkpoint_root

MERGED_PARTS = 8
# The epoch of values that were there before the stream; a stream's own epochs start at 0.
SEED_EPOCH = -1


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Part(NamedTuple):
    """A folder with the values written in the epochs ``first`` to ``last``; merging raises the level."""
    level: int
    first: int
    last: int
    path: str

    def covers(self, other: Part) -> bool:
        return self.first <= other.first and other.last <= self.last


@dataclass(frozen=True)
class Store:
    """The newest rows per ``keys``, or all rows ever added when there are no keys.

    ``schema`` is a DDL string. With keys that several rows of one epoch share,
    such as a day, these rows replace all earlier ones of the key together. A
    store belongs to one stream checkpoint, whose epochs number its parts.
    """
    path: str
    schema: str
    keys: Sequence[str] = ()
    order: Sequence[str] = ()

    def _all_parts(self, spark: SparkSession) -> list[Part]:
        fs, folder = _file_system(spark, self.path)
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        found = [re.fullmatch(r"part_(\d+)_(-?\d+)_(-?\d+)_\w+", name) for name in names]
        return sorted((Part(*map(int, m.groups()), f"{self.path}/{m[0]}") for m in found if m),
                      key=lambda p: (-p.level, p.first, p.path))

    def parts(self, spark: SparkSession, before: int | None = None) -> list[Part]:
        """The complete parts of the epochs before ``before``, without those merged into another."""
        chosen: list[Part] = []
        for part in self._all_parts(spark):
            if (before is None or part.last < before) and not any(c.covers(part) for c in chosen) and exists(
                    spark, f"{part.path}/_SUCCESS"):
                chosen.append(part)
        return chosen

    def replaced_parts(self, spark: SparkSession) -> list[Part]:
        """Parts that a later one covers, which new readers no longer open."""
        used = self.parts(spark)
        return [p for p in self._all_parts(spark) if p not in used and any(u.covers(p) for u in used)]

    def _newest(self, spark: SparkSession, parts: list[Part]) -> DataFrame:
        schema = f"{self.schema}, epoch long"
        if not parts:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(*[p.path for p in parts])
        if not self.keys:
            return rows
        newest = F.max("epoch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(F.col("epoch") == F.col("_newest")).drop("_newest")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The stored rows with the ``epoch`` that wrote them; with ``before``, as they were when that epoch began."""
        return self._newest(spark, self.parts(spark, before))

    def _write(self, rows: DataFrame, level: int, first: int, last: int) -> None:
        # Adaptive execution sizes the files, whatever the number of state partitions.
        columns = DataType.fromDDL(f"{self.schema}, epoch long")
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in columns]).hint("rebalance")
        order = self.order or self.keys
        (rows.sortWithinPartitions(*order) if order else rows).write.parquet(
            f"{self.path}/part_{level}_{first}_{last}_{uuid.uuid4().hex}")

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Set the values of ``rows`` as of ``epoch``, then merge parts of earlier epochs that are due."""
        spark = rows.sparkSession
        self._write(rows.withColumn("epoch", F.lit(epoch)), 0, epoch, epoch)
        for level in count():
            due = [p for p in self.parts(spark, epoch) if p.level == level]
            if len(due) < MERGED_PARTS:
                return
            self._write(self._newest(spark, due), level + 1, min(p.first for p in due), max(p.last for p in due))

    def seed(self, rows: DataFrame) -> None:
        """Set values from before the stream, unless that has been finished before."""
        if not any(p.first == SEED_EPOCH for p in self.parts(rows.sparkSession)):
            self._write(rows.withColumn("epoch", F.lit(SEED_EPOCH)), 0, SEED_EPOCH, SEED_EPOCH)


def within_days(rows: DataFrame, changes: DataFrame, day: str = "date") -> DataFrame:
    """The ``rows`` from the first to the last day in ``changes``; the bounds reach the Parquet scan."""
    first, last = changes.agg(F.min(day), F.max(day)).first()
    return rows.where(F.col(day).between(F.lit(first), F.lit(last)))


def read_blacklist(spark: SparkSession, path: str) -> DataFrame:
    """The stored blacklist (column ``user_id``), read afresh so outside edits count."""
    if not exists(spark, path):
        return spark.createDataFrame([], "user_id string")
    return spark.read.parquet(path).select("user_id")


def add_to_blacklist(users: DataFrame, path: str) -> None:
    """Append users (column ``user_id``) not yet on the stored blacklist, each once.

    The new users are anti-joined against the stored list and materialized
    before the append, so a retried micro-batch adds nobody twice.
    """
    spark = users.sparkSession
    new = users.select("user_id").distinct()
    if exists(spark, path):
        new = materialize(new.join(read_blacklist(spark, path), "user_id", "left_anti"))
    new.write.mode("append").parquet(path)

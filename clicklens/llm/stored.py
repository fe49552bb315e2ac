"""Intermediate results kept as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import new_work_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
KEY_BITS = 1 << 26
BITMAP_BYTES = 4096


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once as Parquet and read from there.

    Lost executors cost no recomputation, rows take a fraction of the space of
    a checkpoint, and later joins are planned with the true size. The shuffles
    that made the rows are removed after the write, so that a chain of stored
    steps takes the disk of its largest step.
    """
    folder, conf = new_work_dir(df.sparkSession, "stored"), df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def possibly_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``; no other row is lost.

    Goes before a join that keeps few of many wide rows, so that the others are
    not shuffled. The keys are broadcast as a bitmap of their hashes, which takes
    8 MB at most however many there are.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    bitmaps = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))

    def half(at: Column) -> Column:
        return F.conv(F.hex(F.substring("bitmap", at, F.lit(4))), 16, 10).cast("bigint")

    # Reading single bytes of a binary value is slow, so each bitmap becomes numbers of eight bytes, the first one highest.
    numbers = F.transform(F.sequence(F.lit(1), F.lit(BITMAP_BYTES), F.lit(8)),
                          lambda at: F.shiftleft(half(at), 32).bitwiseOR(half(at + 4)))
    at = F.bitmap_bit_position(bit).cast("int")
    place = F.lit(56) - at.bitwiseAND(F.lit(56)) + at.bitwiseAND(F.lit(7))
    return rows.join(F.broadcast(bitmaps.select("bucket", numbers.alias("numbers"))),
                     F.bitmap_bucket_number(bit) == F.col("bucket")).filter(
        F.getbit(F.get("numbers", F.shiftright(at, 6)), place) == 1).select(rows.columns)

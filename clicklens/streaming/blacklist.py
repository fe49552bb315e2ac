"""The blacklist feedback loop as a stream.

A streaming plan cannot feed its output back into its input, so the loop
keeps its state in stores under one folder and runs in ``foreachBatch``:

* ``bans``     user_id, banned_batch; the newest ban of every user
* ``unbans``   user_id, after_epoch; manual removals by an operator
* ``counts``   admitted clicks per (date, ad_id, user_id)
* ``admitted`` the admitted records
* ``totals``   admitted clicks per (date, area, city, ad_id), if asked for

Micro-batch ``e`` reads the stores as they were before epoch ``e`` and adds its
own values, so a repeated micro-batch writes the same result. The initial
blacklist table is re-read for every micro-batch, so edits to it take effect.

Inside a micro-batch the records may span many 5-second arrival batches
(``batch_id``); they are processed exactly as if each arrival batch were a
micro-batch of its own. Until a user is banned every click of that user is
admitted, so the user's counts are the stored counts plus running sums over
arrival batches, and the user's ban batch is the first arrival batch in which
an updated count reaches the threshold. Only keys touched by a click are
tested, so a user an operator unbanned is banned again only by a later
over-limit click.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.operators.ads import with_event_day
from clicklens.streaming import store
from clicklens.streaming.jobs import _persisted, _start
from clicklens.streaming.source import DEFAULT_DEDUPE_DELAY, record_stream
from clicklens.streaming.store import Store

ADMITTED_COLUMNS = ["kafka_partition", "kafka_offset", "batch_id", "event_time", "area", "city",
                    "user_id", "ad_id"]
USER_KEY = ["date", "ad_id", "user_id"]
GEO_KEY = ["date", "area", "city", "ad_id"]


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def ban_store(root: str) -> Store:
    return Store(_path(root, "bans"), "user_id string, banned_batch long", ["user_id"])


def count_store(root: str) -> Store:
    return Store(_path(root, "counts"), "date date, ad_id string, user_id string, clicks long", USER_KEY)


def total_store(root: str) -> Store:
    return Store(_path(root, "totals"), "date date, area string, city string, ad_id string, clicks long", GEO_KEY)


def admitted_store(root: str) -> Store:
    return Store(_path(root, "admitted"), "kafka_partition int, kafka_offset long, batch_id long, event_time timestamp, "
                                          "area string, city string, user_id string, ad_id string")


def current_bans(spark: SparkSession, root: str, initial: DataFrame | None,
                 before_epoch: int | None = None) -> DataFrame:
    """``user_id, banned_batch`` of users banned as of epoch ``before_epoch`` (all epochs if None).

    Initial bans have a null ``banned_batch``. A user is banned when the
    latest ban is newer than the latest manual unban.
    """
    bans = ban_store(root).read(spark, before_epoch)
    if initial is not None:
        bans = bans.unionByName(initial.select("user_id", F.lit(None).cast("long").alias("banned_batch"),
                                               F.lit(-1).cast("long").alias("epoch")))
    last = bans.groupBy("user_id").agg(F.max_by(F.struct("epoch", "banned_batch"), "epoch").alias("b"))
    if store.exists(spark, _path(root, "unbans")):
        unbans = spark.read.schema("user_id string, after_epoch long").parquet(_path(root, "unbans"))
        if before_epoch is not None:
            unbans = unbans.where(F.col("after_epoch") < before_epoch)
        lifted = unbans.groupBy("user_id").agg(F.max("after_epoch").alias("u"))
        last = last.join(lifted, "user_id", "left").where(F.col("u").isNull() | (F.col("b.epoch") > F.col("u")))
    return last.select("user_id", F.col("b.banned_batch").alias("banned_batch"))


def last_epoch(spark: SparkSession, root: str) -> int:
    """The newest epoch that wrote admitted records or bans, -1 before any."""
    return max((part.last for s in (ban_store(root), admitted_store(root)) for part in s.parts(spark)), default=-1)


def unban_users(spark: SparkSession, root: str, user_ids: DataFrame) -> None:
    """Remove users (column ``user_id``) from the blacklist from the next micro-batch on."""
    after = last_epoch(spark, root)
    rows = user_ids.select("user_id").distinct().withColumn("after_epoch", F.lit(after).cast("long"))
    rows.write.mode("append").parquet(_path(root, "unbans"))


def _raised(changes: DataFrame, kept: Store, epoch: int) -> DataFrame:
    """The clicks in ``changes`` on top of the totals that ``kept`` had before ``epoch``."""
    before = store.within_days(kept.read(changes.sparkSession, epoch), changes).select(*kept.keys, F.col("clicks").alias("base"))
    return (changes.join(before, list(kept.keys), "left")
            .withColumn("clicks", F.coalesce("base", F.lit(0)) + F.col("clicks")).drop("base"))


def process_batch(records: DataFrame, epoch: int, root: str, initial: DataFrame | None,
                  threshold: int = 100, inclusive: bool = True, totals: bool = False) -> None:
    """Apply one micro-batch of parsed records to the loop's stores."""
    spark = records.sparkSession
    bans = current_bans(spark, root, initial, epoch).withColumn("_banned", F.lit(True))
    recs = with_event_day(records)
    eligible = (recs.join(bans, "user_id", "left")
                .where(F.col("_banned").isNull()
                       | (F.col("banned_batch").isNotNull() & (F.col("batch_id") <= F.col("banned_batch"))))
                .withColumn("_straggler", F.col("_banned").isNotNull())
                .drop("_banned", "banned_batch"))
    eligible = store.materialize(eligible)

    counts = count_store(root)
    base = (store.within_days(counts.read(spark, epoch), eligible)
            .join(eligible.select(*USER_KEY).distinct(), USER_KEY, "left_semi").select(*USER_KEY, F.col("clicks").alias("base")))
    over = (lambda c: c >= threshold) if inclusive else (lambda c: c > threshold)
    per_batch = (eligible.where(~F.col("_straggler"))
                 .groupBy(*USER_KEY, "batch_id").agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy(*USER_KEY).orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (per_batch.join(base, USER_KEY, "left")
               .withColumn("total", F.coalesce("base", F.lit(0)) + F.sum("n").over(w)))
    new_bans = store.materialize(
        running.where(over(F.col("total"))).groupBy("user_id").agg(F.min("batch_id").alias("banned_batch")))

    # Both inputs are already cut from the stores, so a lost executor recomputes
    # these rows from reliable checkpoints; persisting only avoids doing it twice.
    admitted = (eligible.join(new_bans, "user_id", "left")
                .where(F.col("banned_batch").isNull() | (F.col("batch_id") <= F.col("banned_batch")))
                .drop("banned_batch")
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        for kept in [counts] + ([total_store(root)] if totals else []):
            kept.add(_raised(admitted.groupBy(*kept.keys).agg(F.count(F.lit(1)).alias("clicks")), kept, epoch), epoch)
        ban_store(root).add(new_bans, epoch)
        admitted_store(root).add(admitted, epoch)
    finally:
        admitted.unpersist()


def run_blacklist_loop(raw: DataFrame, root: str, checkpoint: str, initial_path: str | None = None,
                       threshold: int = 100, inclusive: bool = True, trigger: dict | None = None,
                       dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY, totals: bool = False) -> StreamingQuery:
    """Start the feedback loop: drop clicks of banned users, count the rest, ban offenders.

    ``initial_path`` is the blacklist table (one ``user_id`` column) read again
    for every micro-batch. With ``totals`` the loop also keeps the admitted clicks
    per day, area, city and ad (``admitted_totals``).
    """
    recs = record_stream(raw, dedupe_delay)

    def apply(batch_df, epoch_id):
        spark = batch_df.sparkSession
        initial = spark.read.parquet(initial_path).select("user_id") if initial_path else None
        process_batch(batch_df, epoch_id, root, initial, threshold, inclusive, totals)

    return _start(recs, checkpoint, trigger, "append", batch_fn=_persisted(apply))


def blacklist(spark: SparkSession, root: str, initial_path: str | None = None) -> DataFrame:
    """The current blacklist: ``user_id, banned_batch`` (null for initial bans)."""
    initial = spark.read.parquet(initial_path).select("user_id") if initial_path else None
    return current_bans(spark, root, initial)


def admitted_records(spark: SparkSession, root: str) -> DataFrame:
    return admitted_store(root).read(spark).select(*ADMITTED_COLUMNS)


def admitted_counts(spark: SparkSession, root: str) -> DataFrame:
    return count_store(root).read(spark).drop("epoch")


def admitted_totals(spark: SparkSession, root: str) -> DataFrame:
    """Admitted clicks per (date, area, city, ad_id), as far as a loop with ``totals`` has come."""
    return total_store(root).read(spark).drop("epoch")

"""The ad blacklist feedback loop, replayed in batch.

Micro-batch ``b`` holds the records that arrived in the 5-second interval
``b``. A record is admitted when its user is not banned as its batch starts;
admitted records add to a count per (event day, ad, user); after batch ``b``
every user with a count at the threshold is banned for good.

No loop over batches is needed. Until a user is banned every record of that
user is admitted, so the user's admitted counts are simply running counts over
batches, and the ban batch is the first batch in which any of them reaches the
threshold. Records are admitted up to and including that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.times import epoch_ms_date
from clicklens.operators.ads import RECORD_COLUMNS, detect_blacklist, exclude_users, with_event_day
from clicklens.operators.ranking import top_n_per_group
from clicklens.operators.sessions import next_actions


def _over(col, threshold: int, inclusive: bool):
    return col >= threshold if inclusive else col > threshold


def running_counts(records: DataFrame) -> DataFrame:
    """Per (user, day, ad, batch): that batch's clicks and the running total through it.

    Records are first counted per batch, so the window sorts at most one row
    per batch for a key; a bot's hot (user, day, ad) key stays bounded by the
    number of 5-second batches in a day.
    """
    per_batch = (with_event_day(records).groupBy("user_id", "date", "ad_id", "batch_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy("user_id", "date", "ad_id").orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch.withColumn("total", F.sum("n").over(w))


def ban_triggers(records: DataFrame, initial: DataFrame | None = None, threshold: int = 100,
                 inclusive: bool = True) -> DataFrame:
    """The (user, day, ad, batch) rows where a running count first meets the threshold.

    There is at most one such row per (user, day, ad). The ban batch of a user
    is the earliest of them, and every key at the threshold in that batch
    crossed it in that very batch, so these rows are all the later steps need.
    """
    eligible = exclude_users(records, initial) if initial is not None else records
    counts = running_counts(eligible)
    return counts.where(_over(F.col("total"), threshold, inclusive)
                        & ~_over(F.col("total") - F.col("n"), threshold, inclusive))


def ban_batches(records: DataFrame, initial: DataFrame | None = None, threshold: int = 100,
                inclusive: bool = True) -> DataFrame:
    """``user_id, banned_batch``: the batch after which each user not banned initially is banned."""
    return (ban_triggers(records, initial, threshold, inclusive)
            .groupBy("user_id").agg(F.min("batch_id").alias("banned_batch")))


def enforce_blacklist(records: DataFrame, initial: DataFrame | None = None, threshold: int = 100,
                      inclusive: bool = True) -> DataFrame:
    """The admitted records of the replayed feedback loop, one row per record."""
    eligible = exclude_users(records, initial) if initial is not None else records
    # One row per banned user. Adaptive execution broadcasts a short list and
    # splits the click bot's records if the join has to shuffle them.
    bans = ban_batches(eligible, None, threshold, inclusive)
    admitted = (eligible.join(bans, "user_id", "left")
                .where(F.col("banned_batch").isNull() | (F.col("batch_id") <= F.col("banned_batch"))))
    return admitted.select(*[c for c in RECORD_COLUMNS if c != "arrival_time"])


def ban_events(records: DataFrame, initial: DataFrame | None = None, threshold: int = 100,
               inclusive: bool = True) -> DataFrame:
    """Each user banned by the replay: the ban batch and the (day, ad) that triggered it.

    Through the ban batch all of the user's records are admitted, so the
    triggering keys are the running counts at the threshold in that batch; the
    highest count wins, then the earliest day, then the smallest ad id as text.
    """
    hits = ban_triggers(records, initial, threshold, inclusive)
    first = hits.withColumn("_first", F.min("batch_id").over(Window.partitionBy("user_id")))
    at_ban = first.where(F.col("batch_id") == F.col("_first"))
    best = top_n_per_group(at_ban, ["user_id"],
                           [F.col("total").desc(), F.col("date").asc(), F.col("ad_id").asc()], 1)
    return best.select("user_id", F.col("batch_id").alias("banned_batch"), "date", "ad_id",
                       F.col("total").alias("count_at_ban"))


def blacklist_merge(records: DataFrame, stored: DataFrame, threshold: int = 100,
                    inclusive: bool = True) -> DataFrame:
    """The stored blacklist plus newly detected heavy clickers, each user once."""
    initial = stored.select("user_id").distinct().withColumn("source", F.lit("initial"))
    detected = (detect_blacklist(records, threshold, inclusive)
                .join(initial, "user_id", "left_anti").withColumn("source", F.lit("detected")))
    return initial.unionByName(detected)


def ad_billing(records: DataFrame, initial: DataFrame | None = None, threshold: int = 100,
               repeat_ms: int = 60_000) -> DataFrame:
    """Per (date, ad_id): all clicks, those of banned users, quick repeats, and the billable rest.

    A repeat follows an admitted click of the same user on the same ad within
    ``repeat_ms``. It is counted from the click before it, so that the clicks of
    one bot on one ad can be ordered in time buckets by many tasks.
    """
    admitted = enforce_blacklist(records, initial, threshold)
    followed = next_actions(admitted.select("user_id", "ad_id", F.lit(0).cast("long").alias("page_id"),
                                            F.col("event_time").alias("action_time")), ["user_id", "ad_id"])
    repeats = followed.where(F.col("next_ms") - F.col("action_ms") <= repeat_ms).select(
        epoch_ms_date("next_ms").alias("date"), "ad_id")

    def counted(df, name):
        return df.select("date", "ad_id", F.lit(name).alias("kind"))

    kinds = (counted(with_event_day(records), "click").unionByName(counted(with_event_day(admitted), "admitted"))
             .unionByName(counted(repeats, "repeated")))
    counts = kinds.groupBy("date", "ad_id").agg(*[F.count_if(F.col("kind") == k).alias(k)
                                                  for k in ("click", "admitted", "repeated")])
    return counts.select("date", "ad_id", F.col("click").alias("clicks"), (F.col("click") - F.col("admitted")).alias("banned"),
                         "repeated", (F.col("admitted") - F.col("repeated")).alias("billable"))

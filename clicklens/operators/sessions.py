"""Session-ordered operators: the next action of a session, session summaries.

A session is every row with one session id, ordered by action time, then
page id. Rows that tie on both are interchangeable for every result here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.times import utc_wall_ms

# Sessions are cut into buckets of this many seconds for the window that pairs
# each action with the next one. A bucket bounds the rows one task must sort,
# so a crawler session holding a large share of all rows is spread over many
# tasks instead of landing in one.
DEFAULT_BUCKET_SECONDS = 600


# Session order (action time, then page id) packed into one DECIMAL(38,0):
# ms * 2^64 + (page_id + 2^63). min and max of it run in hash aggregation,
# unlike min and max of a struct, which need a sort-based aggregate.
def _order_key(ms: str = "_ms", page: str = "page_id"):
    shift = F.expr("CAST(18446744073709551616 AS DECIMAL(38,0))")
    offset = F.expr("CAST(9223372036854775808 AS DECIMAL(38,0))")
    return F.col(ms).cast("decimal(38,0)") * shift + (F.col(page).cast("decimal(38,0)") + offset)


def _key_ms(key: str):
    return F.expr(f"CAST(floor({key} / CAST(18446744073709551616 AS DECIMAL(38,0))) AS BIGINT)")


def _key_page(key: str):
    return F.expr(f"CAST(pmod({key}, CAST(18446744073709551616 AS DECIMAL(38,0))) "
                  f"- CAST(9223372036854775808 AS DECIMAL(38,0)) AS BIGINT)")


def _action_ms(actions: DataFrame) -> DataFrame:
    t = F.col("action_time")
    is_text = dict(actions.dtypes).get("action_time") == "string"
    return actions.withColumn("_ms", utc_wall_ms(t) if is_text else F.unix_millis(t))


def next_actions(actions: DataFrame, keys: Sequence[str] = ("session_id",),
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, carry: str | None = None) -> DataFrame:
    """Every action with the time and page of the next action of its session.

    Output: ``*keys, page_id, action_ms, next_ms, next_page``; the next columns
    are null on a session's last action. With ``carry``, that column and its
    value on the next action (``next_<carry>``) come along too.

    The window runs per (session, time bucket). To pair the last action of a
    bucket with the first action of the session's next non-empty bucket, that
    first action is added once more as a marker row at the end of the previous
    bucket; the markers come from a small per-bucket aggregate, so no join of
    the full action set is needed and one sort serves the whole session.
    """
    keys = list(keys)
    extra = [carry] if carry else []
    step = bucket_seconds * 1000
    base = (_action_ms(actions)
            .select(*keys, "page_id", "_ms", *extra, F.floor(F.col("_ms") / F.lit(step)).alias("_bucket")))
    first_aggs = [F.min(_order_key()).alias("_first")]
    if carry:
        first_aggs.append(F.min_by(carry, _order_key()).alias("_first_carry"))
    firsts = base.groupBy(*keys, "_bucket").agg(*first_aggs)
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    markers = (firsts.withColumn("_prev", F.lag("_bucket").over(by_bucket))
               .where(F.col("_prev").isNotNull())
               .select(*keys, _key_page("_first").alias("page_id"), _key_ms("_first").alias("_ms"),
                       *([F.col("_first_carry").alias(carry)] if carry else []),
                       F.col("_prev").alias("_bucket"), F.lit(True).alias("_marker")))
    rows = base.withColumn("_marker", F.lit(False)).unionByName(markers)
    w = Window.partitionBy(*keys, "_bucket").orderBy("_ms", "page_id", "_marker")
    nexts = [F.lead("_ms").over(w).alias("next_ms"), F.lead("page_id").over(w).alias("next_page")]
    if carry:
        nexts.append(F.lead(carry).over(w).alias(f"next_{carry}"))
    return (rows.select(*keys, "page_id", "_ms", *extra, "_marker", *nexts)
            .where(~F.col("_marker"))
            .select(*keys, "page_id", F.col("_ms").alias("action_ms"), "next_ms", "next_page",
                    *(extra + [f"next_{carry}"] if carry else [])))


def transitions(actions: DataFrame, keys: Sequence[str] = ("session_id",),
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each action paired with the next one: ``*keys, from_page, to_page``."""
    nxt = next_actions(actions, keys, bucket_seconds)
    return (nxt.where(F.col("next_page").isNotNull())
            .select(*keys, F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page")))


def dwell_times(actions: DataFrame, keys: Sequence[str] = ("session_id",),
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Time to the next action of the session: ``*keys, page_id, action_time, dwell_ms``."""
    nxt = next_actions(actions, keys, bucket_seconds)
    return (nxt.where(F.col("next_ms").isNotNull())
            .select(*keys, "page_id", F.timestamp_millis("action_ms").alias("action_time"),
                    (F.col("next_ms") - F.col("action_ms")).alias("dwell_ms")))


def session_bounds(actions: DataFrame) -> DataFrame:
    """Per session: first and last page in session order."""
    acts = _action_ms(actions)
    ends = acts.groupBy("session_id").agg(F.min(_order_key()).alias("f"), F.max(_order_key()).alias("l"))
    return ends.select("session_id", _key_page("f").alias("first_page"), _key_page("l").alias("last_page"))


def page_entry_exit_counts(actions: DataFrame) -> DataFrame:
    """Sessions entering and leaving on each page, 0 when none."""
    ends = session_bounds(actions).select(F.explode(F.array(
        F.struct(F.col("first_page").alias("page_id"), F.lit(1).alias("e"), F.lit(0).alias("x")),
        F.struct(F.col("last_page").alias("page_id"), F.lit(0).alias("e"), F.lit(1).alias("x")),
    )).alias("s"))
    return ends.groupBy(F.col("s.page_id").alias("page_id")).agg(
        F.sum("s.e").cast("long").alias("entries"), F.sum("s.x").cast("long").alias("exits"))


def session_summary(actions: DataFrame) -> DataFrame:
    """User, first and last action time, duration, action and distinct-page counts per session.

    Counting per (session, page) first keeps the distinct-page count exact
    while every step stays a partial-then-final aggregate, so a huge session
    never has to be gathered into one task.
    """
    per_page = (_action_ms(actions).groupBy("session_id", "page_id")
                .agg(F.min("user_id").alias("user_id"), F.min("_ms").alias("lo"),
                     F.max("_ms").alias("hi"), F.count(F.lit(1)).alias("n")))
    s = per_page.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.sum("n").cast("long").alias("actions"), F.count(F.lit(1)).alias("pages"))
    return s.select("session_id", "user_id",
                    F.timestamp_millis("lo").alias("first_time"),
                    F.timestamp_millis("hi").alias("last_time"),
                    F.floor((F.col("hi") - F.col("lo")) / F.lit(1000)).cast("long").alias("duration_s"),
                    "actions", "pages")


def session_page_sequences(actions: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The pages of each session in session order, one entry per action.

    Lists are built per (session, time bucket) and then concatenated in bucket
    order. The output row of a session still holds all of its pages.
    """
    step = bucket_seconds * 1000
    acts = _action_ms(actions).withColumn("_bucket", F.floor(F.col("_ms") / F.lit(step)))
    parts = (acts.groupBy("session_id", "_bucket")
             .agg(F.array_sort(F.collect_list(F.struct("_ms", "page_id"))).alias("part")))
    whole = (parts.groupBy("session_id")
             .agg(F.array_sort(F.collect_list(F.struct("_bucket", "part"))).alias("parts")))
    return whole.select("session_id", F.transform(
        F.flatten(F.transform("parts", lambda p: p["part"])), lambda x: x["page_id"]).alias("pages"))


# Session-length buckets: (label, lower bound inclusive); each runs up to the next bound.
DURATION_BUCKETS = [("0s", 0), ("1-9s", 1), ("10-59s", 10), ("1-4m", 60), ("5-29m", 300), ("30m+", 1800)]
ACTION_BUCKETS = [("1", 1), ("2-3", 2), ("4-9", 4), ("10-29", 10), ("30+", 30)]


def _bucket_label(col, buckets):
    expr = None
    for label, lower in reversed(buckets):
        expr = F.when(col >= lower, F.lit(label)) if expr is None else expr.when(col >= lower, F.lit(label))
    return expr


def session_length_distribution(actions: DataFrame) -> DataFrame:
    """How many sessions (and what share) fall in each duration and each action-count bucket."""
    summary = session_summary(actions)
    long = summary.select(F.explode(F.array(
        F.struct(F.lit("duration").alias("measure"), _bucket_label(F.col("duration_s"), DURATION_BUCKETS).alias("bucket")),
        F.struct(F.lit("actions").alias("measure"), _bucket_label(F.col("actions"), ACTION_BUCKETS).alias("bucket")),
    )).alias("m")).select("m.measure", "m.bucket")
    counts = long.groupBy("measure", "bucket").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy("measure"))
    return counts.withColumn("share", F.col("sessions") / total)


def crawler_sessions(actions: DataFrame, least: int = 30, within_seconds: int = 60, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions with at least ``least`` actions in less than ``within_seconds``, with the largest such number.

    Actions are counted per second first. A session is cut into time buckets,
    and the last seconds of each are also put into the next one, so that every
    stretch of time lies in one bucket and a long session is spread over tasks.
    """
    acts = _action_ms(actions)
    seconds = (acts.groupBy("session_id", F.floor(F.col("_ms") / 1000).alias("second"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("user_id")))
    bucket = F.floor(F.col("second") / bucket_seconds)
    later = F.floor((F.col("second") + within_seconds - 1) / bucket_seconds)
    stretch = (Window.partitionBy("session_id", "bucket").orderBy("second")
               .rangeBetween(1 - within_seconds, Window.currentRow))
    counted = (seconds.select("*", F.explode(F.array_distinct(F.array(bucket, later))).alias("bucket"))
               .withColumn("peak", F.sum("n").over(stretch))
               .withColumn("own", F.col("bucket") == bucket))
    return (counted.groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"), F.sum(F.when(F.col("own"), F.col("n"))).alias("actions"),
                 F.max("peak").alias("peak_actions")).where(F.col("peak_actions") >= least))

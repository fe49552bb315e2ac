"""Streaming jobs over the ad-click topic.

Each ``run_*`` function starts one Structured Streaming query on a raw-topic
stream (see ``source.read_ad_stream``), with its checkpoint in
``checkpoint``; ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
example ``{"processingTime": "5 seconds"}`` for a long-running job, or
``{"availableNow": True}`` to drain what is there and stop). The functions
return the started query.

A stateful stream keeps as many state partitions as
``spark.sql.shuffle.partitions`` said when its checkpoint was created, for
the life of that checkpoint. Start new jobs inside ``state_partitions`` to
size that number for the cluster rather than for the session's batch work.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.times import bucket_time, epoch_ms_date
from clicklens.operators import ads
from clicklens.streaming import store
from clicklens.streaming.store import Store
from clicklens.streaming.source import DEFAULT_DEDUPE_DELAY, parsed_stream, record_stream

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


# --- the stores that the jobs keep ---------------------------------------------

def user_click_store(path: str) -> Store:
    return Store(path, "date date, ad_id string, user_id string, clicks long", ("date", "ad_id", "user_id"))


def geo_counter_store(path: str) -> Store:
    return Store(path, "counter_field string, counter_value long", ("counter_field",))


def late_click_store(path: str) -> Store:
    return Store(path, "date date, clicks long, late_clicks long, max_delay_ms long", ("date",))


def area_click_store(path: str) -> Store:
    return Store(path, "date date, area string, ad_id string, clicks long", ("date", "area", "ad_id"))


def ranking_store(path: str) -> Store:
    """The ranked ads of a day, replaced together."""
    return Store(path, "date date, area string, ad_id string, clicks long, rank int", ("date",), ("date", "area", "rank"))


def ranking_json_store(path: str) -> Store:
    return Store(path, "date date, area string, ads_json string", ("date",), ("date", "area"))


def bucket_store(path: str) -> Store:
    return Store(path, "bucket timestamp, clicks long", ("bucket",))


def trend_store(path: str) -> Store:
    return Store(path, "window_start timestamp, window_end timestamp, bucket timestamp, clicks long", ("window_start", "bucket"))


@contextmanager
def state_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Streams started inside this block keep ``n`` state partitions.

    Spark copies the session's settings when a query starts and records the
    partition count in the checkpoint at the first micro-batch; restarts
    reuse the recorded count. The session's own setting is restored on exit.
    """
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str = "update",
           batch_fn=None, fmt: str | None = None, path: str | None = None,
           partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        w = w.queryName(name)
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format(fmt).start(path)


def _persisted(fn):
    """Run ``fn(batch_df, epoch_id)`` on a persisted micro-batch, so it is computed once.

    Micro-batches without rows (such as those that only advance a watermark)
    change nothing and are skipped.
    """
    def run(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df.persist()
        try:
            if not batch_df.isEmpty():
                fn(batch_df, epoch_id)
        finally:
            batch_df.unpersist()
    return run


# --- ingest -----------------------------------------------------------------

def run_ad_log_ingest(raw: DataFrame, records_path: str, quarantine_path: str, checkpoint: str,
                      trigger: dict | None = None,
                      dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY) -> list[StreamingQuery]:
    """Parse the topic into typed records, partitioned by event date, and set bad lines aside.

    Two queries share the source: parsed records go to ``records_path`` and
    unparsable lines with their reason to ``quarantine_path``. Both use the
    Parquet file sink, whose commit log makes each micro-batch land exactly
    once across restarts.
    """
    parsed = parsed_stream(raw, dedupe_delay)
    recs = (ads.records_from_parsed(parsed)
            .withColumn("date", epoch_ms_date(F.unix_millis("event_time"))))
    bad = (parsed.where(F.col("reason").isNotNull())
           .select("kafka_partition", "kafka_offset", "arrival_time", "line", "reason"))
    return [
        _start(recs, f"{checkpoint}/records", trigger, "append", fmt="parquet", path=records_path,
               partition_by=["date"]),
        _start(bad, f"{checkpoint}/quarantine", trigger, "append", fmt="parquet", path=quarantine_path),
    ]


# --- running counters ---------------------------------------------------------

def run_ad_user_daily_clicks(raw: DataFrame, store_path: str, checkpoint: str,
                             trigger: dict | None = None,
                             dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY) -> StreamingQuery:
    """Running clicks per (date, ad_id, user_id), kept as absolute totals in ``user_click_store``.

    No watermark on event time: a late click updates its own day and no key
    is ever evicted, as the totals must stay exact.
    """
    counts = ads.ad_user_daily_clicks(record_stream(raw, dedupe_delay))

    return _start(counts, checkpoint, trigger, batch_fn=_persisted(user_click_store(store_path).add))


def run_detect_blacklist(raw: DataFrame, blacklist_path: str, checkpoint: str, threshold: int = 100,
                         inclusive: bool = True, trigger: dict | None = None,
                         dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY) -> StreamingQuery:
    """Flag users whose running count per (date, ad) reaches the threshold; append each once.

    Only keys updated in a micro-batch are tested. New users are anti-joined
    against the stored list before the append, so a retried batch adds nobody
    twice.
    """
    counts = ads.ad_user_daily_clicks(record_stream(raw, dedupe_delay))

    def write(batch_df, _epoch):
        over = F.col("clicks") >= threshold if inclusive else F.col("clicks") > threshold
        store.add_to_blacklist(batch_df.where(over), blacklist_path)

    return _start(counts, checkpoint, trigger, batch_fn=_persisted(write))


def run_area_city_ad_counters(raw: DataFrame, prior: DataFrame, store_path: str, checkpoint: str,
                              trigger: dict | None = None,
                              dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY) -> StreamingQuery:
    """Keep ``<date>_<area>_<city>_<ad>`` -> total in ``geo_counter_store``, on top of prior totals.

    Spark's state holds the new clicks per key; each micro-batch writes
    ``prior + new`` for the keys it updated. The prior totals are put into the
    store first; a start that was stopped while doing so does it again.
    """
    prior_totals = prior.select("counter_field",
                                F.col("counter_value").try_cast("long").alias("prior_value"))
    totals_store = geo_counter_store(store_path)
    totals_store.seed(prior_totals.withColumnRenamed("prior_value", "counter_value"))
    counts = ads.geo_counter_fields(ads.ad_geo_daily_clicks(record_stream(raw, dedupe_delay)))

    def write(batch_df, epoch):
        total = F.col("counter_value") + F.coalesce("prior_value", F.lit(0))
        totals_store.add(batch_df.join(prior_totals, "counter_field", "left").withColumn("counter_value", total), epoch)

    return _start(counts, checkpoint, trigger, batch_fn=_persisted(write))


def run_late_click_report(raw: DataFrame, store_path: str, checkpoint: str, trigger: dict | None = None,
                          dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY) -> StreamingQuery:
    """Per event day: clicks, clicks that arrived after their UTC day ended, and the largest delay.

    Lets operators watch lateness while the topic is consumed. Spark's state
    keeps one row per event day; each micro-batch adds the absolute values of the
    days it touched to ``late_click_store``. No watermark on event time: a click
    however late still counts for its day.
    """
    report = ads.late_click_report(record_stream(raw, dedupe_delay))
    return _start(report, checkpoint, trigger, batch_fn=_persisted(late_click_store(store_path).add))


# --- rankings -----------------------------------------------------------------

def run_top_ads_per_area(raw: DataFrame, totals_path: str, ranking_path: str, checkpoint: str,
                         n: int = 3, shape: str | None = None, trigger: dict | None = None,
                         dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY) -> StreamingQuery:
    """Refresh the top ads of every touched day after each micro-batch.

    Running totals per (date, area, ad) are stored first; the ranking of each
    touched day is then recomputed from all of that day's totals (not from the
    batch alone) and replaces the day in ``ranking_store``. With ``shape``
    (``object`` or ``array``) the published value is one JSON snapshot per (date,
    area) in ``ranking_json_store`` instead of ranked rows.
    """
    counts = ads.ad_area_daily_clicks(record_stream(raw, dedupe_delay))

    totals_store = area_click_store(totals_path)
    published = ranking_store(ranking_path) if shape is None else ranking_json_store(ranking_path)

    def write(batch_df, epoch):
        totals_store.add(batch_df, epoch)
        totals = store.within_days(totals_store.read(batch_df.sparkSession), batch_df)
        ranked = ads.rank_area_ads(totals.join(batch_df.select("date").distinct(), "date", "left_semi"), n)
        published.add(ranked if shape is None else ads.ads_json(ranked, shape), epoch)

    return _start(counts, checkpoint, trigger, batch_fn=_persisted(write))


# --- click trend ----------------------------------------------------------------

def run_click_buckets(raw: DataFrame, store_path: str, checkpoint: str, bucket_seconds: int = 10,
                      trigger: dict | None = None,
                      dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY) -> StreamingQuery:
    """Clicks per event-time bucket, kept as absolute totals in ``bucket_store``; nothing is dropped for lateness."""
    counts = ads.click_buckets(record_stream(raw, dedupe_delay), bucket_seconds)
    return _start(counts, checkpoint, trigger, batch_fn=_persisted(bucket_store(store_path).add))


def run_arrival_click_trend(raw: DataFrame, store_path: str, checkpoint: str,
                            window: str = "60 seconds", slide: str = "10 seconds",
                            bucket_seconds: int = 10, trigger: dict | None = None,
                            dedupe_delay: str | None = DEFAULT_DEDUPE_DELAY,
                            preview: bool = False) -> StreamingQuery:
    """Per sliding window of arrival time, clicks per event-time bucket.

    The arrival-time watermark that bounds de-duplication also lets Spark drop
    the state of windows that can no longer change. Each micro-batch adds
    the updated (window, bucket) totals to ``trend_store``, in time order within each file;
    ``preview`` also prints them in that order.
    """
    recs = record_stream(raw, dedupe_delay)
    counts = (recs.groupBy(F.window("arrival_time", window, slide).alias("w"),
                           bucket_time(F.unix_millis("event_time"), bucket_seconds).alias("bucket"))
              .agg(F.count(F.lit(1)).alias("clicks"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "bucket", "clicks"))

    def write(batch_df, epoch):
        trend_store(store_path).add(batch_df, epoch)
        if preview:
            batch_df.orderBy("window_start", "bucket").show(10, truncate=False)

    return _start(counts, checkpoint, trigger, batch_fn=_persisted(write))


def run_watermarked_click_trend(raw: DataFrame, out_path: str, checkpoint: str,
                                lateness: str = "10 minutes", window: str = "60 seconds",
                                slide: str = "10 seconds", bucket_seconds: int = 10,
                                trigger: dict | None = None) -> StreamingQuery:
    """The event-time click trend as a long-lived stream with bounded state.

    Clicks that arrive more than ``lateness`` after their event time are left
    out, the first micro-batch included, which has no watermark yet. The
    watermark on event time lets Spark free window state; a window is appended
    to the Parquet sink once the watermark has passed its end, so each row is
    final. Redelivered records are removed within the same watermark.
    """
    parsed = ads.parse_ad_lines(raw)
    recs = (ads.records_from_parsed(parsed)
            .where(F.col("arrival_time") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}"))
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"]))
    counts = (recs.groupBy(F.window("event_time", window, slide).alias("w"),
                           bucket_time(F.unix_millis("event_time"), bucket_seconds).alias("bucket"))
              .agg(F.count(F.lit(1)).alias("clicks"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "bucket", "clicks"))
    return _start(counts, checkpoint, trigger, "append", fmt="parquet", path=out_path)

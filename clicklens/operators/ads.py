"""Ad-click analyses over the raw ad topic.

``ad_records`` turns raw topic rows into click records: one per distinct
(kafka_partition, kafka_offset), parsed from the line. Every other function
takes those records, so batch jobs and stream jobs share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.ad_lines import epoch_ms_field, line_fields, parse_failure
from clicklens.functions.times import bucket_time, epoch_ms_date, floor_ms
from clicklens.operators.ranking import top_n_per_group

BATCH_MS = 5000
RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_time", "batch_id",
                  "event_time", "area", "city", "user_id", "ad_id"]


def distinct_records(ads_log: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset); redelivered copies are equal in every column."""
    return ads_log.dropDuplicates(["kafka_partition", "kafka_offset"])


def parse_ad_lines(ads_log: DataFrame) -> DataFrame:
    """Raw rows with ``_fields`` (the split line), ``_ms`` and ``reason`` (null when parsable)."""
    fields = line_fields("line")
    return (ads_log.withColumn("_fields", fields)
            .withColumn("_ms", epoch_ms_field(F.col("_fields")))
            .withColumn("reason", parse_failure(F.col("_fields"))))


def records_from_parsed(parsed: DataFrame) -> DataFrame:
    f = F.col("_fields")
    return (parsed.where(F.col("reason").isNull())
            .select("kafka_partition", "kafka_offset", "arrival_time",
                    F.floor(F.unix_millis("arrival_time") / F.lit(BATCH_MS)).cast("long").alias("batch_id"),
                    F.timestamp_millis("_ms").alias("event_time"),
                    f[1].alias("area"), f[2].alias("city"), f[3].alias("user_id"), f[4].alias("ad_id")))


def ad_records(ads_log: DataFrame, dedupe: bool = True, on_error: str = "drop",
               columns: list[str] | None = None) -> DataFrame:
    """Parsed click records, once each.

    ``batch_id`` is the 5-second arrival interval (``floor(arrival ms / 5000)``).
    With ``on_error="drop"`` unparsable lines are left out (``ad_line_quarantine``
    lists them); with ``on_error="fail"`` the first one fails the job.

    Lines are parsed before redelivered copies are dropped (copies parse
    alike), so the de-duplicating shuffle carries only the parsed fields a
    query goes on to use: Catalyst prunes the others from the aggregate.
    A caller that names the ``columns`` it needs gets ``kafka_partition,
    kafka_offset`` plus those, made distinct over all of them: records equal in
    (partition, offset) are equal in every column, so this is the same
    de-duplication, done by a hash aggregate instead of a sort-based one.
    """
    parsed = parse_ad_lines(ads_log)
    if on_error == "fail":
        parsed = parsed.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("unparsable ad line ("), F.col("reason"), F.lit("): "), F.col("line")))))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    records = records_from_parsed(parsed)
    if columns is not None:
        records = records.select("kafka_partition", "kafka_offset", *columns)
        return records.distinct() if dedupe else records
    return distinct_records(records) if dedupe else records


def ad_line_quarantine(ads_log: DataFrame) -> DataFrame:
    """Records whose line cannot be parsed, with ``too_few_fields`` or ``bad_time``."""
    return (parse_ad_lines(distinct_records(ads_log)).where(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "arrival_time", "line", "reason"))


def with_event_day(records: DataFrame) -> DataFrame:
    """Add ``date``, the UTC calendar date of ``event_time``."""
    return records.withColumn("date", epoch_ms_date(F.unix_millis("event_time")))


def _count(df: DataFrame, *keys: str, name: str = "clicks") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ad_user_daily_clicks(records: DataFrame) -> DataFrame:
    """Clicks per (date, ad_id, user_id)."""
    return _count(with_event_day(records), "date", "ad_id", "user_id")


def detect_blacklist(records: DataFrame, threshold: int = 100, inclusive: bool = True) -> DataFrame:
    """Users with a daily count on one ad at (or, with ``inclusive=False``, above) the threshold."""
    counts = ad_user_daily_clicks(records)
    over = F.col("clicks") >= threshold if inclusive else F.col("clicks") > threshold
    return counts.where(over).select("user_id").distinct()


def ad_geo_daily_clicks(records: DataFrame) -> DataFrame:
    """Clicks per (date, area, city, ad_id)."""
    return _count(with_event_day(records), "date", "area", "city", "ad_id")


def ad_area_daily_clicks(records: DataFrame) -> DataFrame:
    """Clicks per (date, area, ad_id)."""
    return _count(with_event_day(records), "date", "area", "ad_id")


def ad_order() -> list:
    """Clicks descending, then ad id ascending as text."""
    return [F.col("clicks").desc(), F.col("ad_id").asc()]


def rank_area_ads(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` ads per (date, area) of per-ad totals: clicks descending, then ad_id as text."""
    ranked = top_n_per_group(area_counts, ["date", "area"], ad_order(), n)
    return ranked.select("date", "area", "ad_id", "clicks", "rank")


def top_ads_per_area(records: DataFrame, n: int = 3) -> DataFrame:
    return rank_area_ads(ad_area_daily_clicks(records), n)


def ads_json(ranked: DataFrame, shape: str = "object") -> DataFrame:
    """One JSON value per (date, area) of ranked ads, in rank order.

    ``object`` gives ``{"17":523,"4":40}``; ``array`` gives ``[{"17":523},{"4":40}]``.
    Each group holds at most the ranked few rows, so collecting them is bounded.
    """
    grouped = ranked.groupBy("date", "area").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ad_id", "clicks"))).alias("ads"))
    if shape == "object":
        js = F.to_json(F.map_from_entries(F.transform("ads", lambda a: F.struct(a["ad_id"], a["clicks"]))))
    elif shape == "array":
        js = F.to_json(F.transform("ads", lambda a: F.create_map(a["ad_id"], a["clicks"])))
    else:
        raise ValueError(f"shape must be 'object' or 'array', not {shape!r}")
    return grouped.select("date", "area", js.alias("ads_json"))


def top_ads_json(records: DataFrame, n: int = 3, shape: str = "object") -> DataFrame:
    return ads_json(top_ads_per_area(records, n), shape)


def exclude_users(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Records whose user_id is not on the blacklist (exact text).

    An anti join; Spark broadcasts the blacklist while its measured size is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    return records.join(blacklist.select("user_id"), "user_id", "left_anti").select(*records.columns)


def daily_ad_reach(records: DataFrame) -> DataFrame:
    """Clicks and exact distinct users per (date, area, ad_id).

    Counting per (date, area, ad, user) first keeps both steps partial-then-final
    aggregates, so the distinct count never gathers a hot ad's rows in one task.
    """
    per_user = _count(with_event_day(records), "date", "area", "ad_id", "user_id", name="n")
    return per_user.groupBy("date", "area", "ad_id").agg(
        F.sum("n").cast("long").alias("clicks"), F.count(F.lit(1)).alias("users"))


def approx_daily_unique_clickers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per (date, area) from HyperLogLog++ sketches."""
    return (with_event_day(records).groupBy("date", "area")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")))


def heavy_hitter_ads(records: DataFrame, share: float = 0.05) -> DataFrame:
    """Ads holding at least ``share`` of their (date, area) clicks, with the group total.

    The per-ad counts are exact: with partial aggregation the shuffle carries
    one row per (task, date, area, ad), which is small for any ad id space,
    so no sketch error is needed to bound memory.
    """
    counts = ad_area_daily_clicks(records)
    total = F.sum("clicks").over(Window.partitionBy("date", "area")).cast("long")
    return (counts.withColumn("total", total)
            .where(F.col("clicks") >= F.col("total") * F.lit(share))
            .select("date", "area", "ad_id", F.col("clicks").alias("clicks_est"), "total"))


def click_buckets(records: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Clicks per event-time bucket of ``bucket_seconds`` since the epoch."""
    return _count(records.select(bucket_time(F.unix_millis("event_time"), bucket_seconds).alias("bucket")),
                  "bucket")


def click_trend(records: DataFrame, window_seconds: int = 60, slide_seconds: int = 10,
                bucket_seconds: int = 10, window_col: str = "event_time") -> DataFrame:
    """Clicks per event-time bucket inside each sliding window of ``window_col``.

    With event-time windows whose length and slide are multiples of the
    bucket, every record of a bucket lies in the same windows, so buckets are
    counted first and each bucket row is then copied into its
    ``window / slide`` windows. Otherwise (or with ``window_col="arrival_time"``)
    the records are assigned to windows with ``window()`` directly.
    """
    if window_col != "event_time" or window_seconds % bucket_seconds or slide_seconds % bucket_seconds:
        w = F.window(window_col, f"{window_seconds} seconds", f"{slide_seconds} seconds")
        b = bucket_time(F.unix_millis("event_time"), bucket_seconds).alias("bucket")
        return (records.groupBy(w.alias("w"), b).agg(F.count(F.lit(1)).alias("clicks"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "bucket", "clicks"))
    per_bucket = click_buckets(records, bucket_seconds)
    n = -(-window_seconds // slide_seconds)
    slide_ms, win_ms = slide_seconds * 1000, window_seconds * 1000
    b_ms = F.unix_millis("bucket")
    start = floor_ms(b_ms, slide_ms) - F.col("k") * F.lit(slide_ms)
    return (per_bucket.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
            .withColumn("_start", start)
            .where(F.col("_start") + F.lit(win_ms) > b_ms)
            .select(F.timestamp_millis("_start").alias("window_start"),
                    F.timestamp_millis(F.col("_start") + F.lit(win_ms)).alias("window_end"),
                    "bucket", "clicks"))


def late_click_report(records: DataFrame) -> DataFrame:
    """Per event day: clicks, clicks arriving after that UTC day ended, and the largest delay."""
    arrival_ms = F.unix_millis("arrival_time")
    event_ms = F.unix_millis("event_time")
    return (with_event_day(records)
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_if(epoch_ms_date(arrival_ms) > F.col("date")).alias("late_clicks"),
                 F.max(arrival_ms - event_ms).alias("max_delay_ms")))


def geo_counter_fields(geo_counts: DataFrame) -> DataFrame:
    """Counter-store layout: ``<yyyy-MM-dd>_<area>_<city>_<ad id>`` -> clicks."""
    field = F.concat_ws("_", F.date_format("date", "yyyy-MM-dd"), "area", "city", "ad_id")
    return geo_counts.select(field.alias("counter_field"), F.col("clicks").alias("counter_value"))


def ad_user_counter_fields(user_counts: DataFrame) -> DataFrame:
    """Counter-store layout: ``<yyyy-MM-dd>_<ad id>_<user id>`` -> clicks."""
    field = F.concat_ws("_", F.date_format("date", "yyyy-MM-dd"), "ad_id", "user_id")
    return user_counts.select(field.alias("counter_field"), F.col("clicks").alias("counter_value"))


def read_geo_counter(counters: DataFrame) -> DataFrame:
    """Stored geo counter fields back as typed (date, area, city, ad_id, clicks)."""
    parts = F.split("counter_field", "_", -1)
    return counters.select(F.get(parts, 0).try_cast("date").alias("date"),
                           F.get(parts, 1).alias("area"), F.get(parts, 2).alias("city"),
                           F.get(parts, 3).alias("ad_id"),
                           F.col("counter_value").try_cast("long").alias("clicks"))

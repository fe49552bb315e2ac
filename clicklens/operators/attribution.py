"""Crediting payments to the ad that its user clicked last before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.ids import is_click
from clicklens.functions.times import action_ms

# A user's time is cut into buckets of this length for the search, so that an account with a large share of all
# clicks is spread over many tasks.
BUCKET_MS = 600_000
WITHIN_MS = 24 * 3_600_000


def payments(actions: DataFrame) -> DataFrame:
    """``user_id`` (as text) and ``ms`` of every action that is a payment and neither a click nor an order."""
    paid = ~is_click("click_category_id") & F.col("order_category_ids").isNull() & F.col("pay_category_ids").isNotNull()
    return actions.where(paid).select(F.col("user_id").cast("string").alias("user_id"), action_ms(actions).alias("ms"))


def with_latest_click(events: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``events`` with ``last_ms`` and ``last_ad``, the user's latest click up to each event; null when there is none.

    Events are rows of ``user_id, ms, ad_id``; those without an ad are no clicks.
    Of several clicks at the same time the smallest ``ad_id`` counts.

    Each (user, bucket) is searched on its own. It starts with a marker row for
    the latest click of all earlier buckets, which a window over one row per
    bucket supplies, so no task has to sort all events of a user.
    """
    rows = events.withColumn("bucket", F.floor(F.col("ms") / bucket_ms))
    # The greatest time first, then the smallest ad.
    latest = F.min(F.when(F.col("ad_id").isNotNull(), F.struct((-F.col("ms")).alias("before"), "ad_id")))
    earlier = (Window.partitionBy("user_id").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    markers = (rows.groupBy("user_id", "bucket").agg(latest.alias("click"))
               .withColumn("click", F.last("click", ignorenulls=True).over(earlier)).where(F.col("click").isNotNull())
               .select("user_id", (-F.col("click.before")).alias("ms"), "click.ad_id", "bucket", F.lit(True).alias("marker")))
    so_far = (Window.partitionBy("user_id", "bucket")
              .orderBy("ms", F.col("ad_id").isNull(), F.col("ad_id").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last(F.when(F.col("ad_id").isNotNull(), F.struct("ms", "ad_id")), ignorenulls=True).over(so_far)
    return (rows.withColumn("marker", F.lit(False)).unionByName(markers).withColumn("last", last)
            .where(~F.col("marker"))
            .select(*events.columns, F.col("last.ms").alias("last_ms"), F.col("last.ad_id").alias("last_ad")))


def ad_payment_attribution(records: DataFrame, actions: DataFrame, within_ms: int = WITHIN_MS,
                           bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per ad: its clicks, the payments credited to it and the users who made them.

    A payment is credited to the ad its user clicked last, at most ``within_ms``
    before; without such a click it counts nowhere.
    """
    clicks = records.select("user_id", F.unix_millis("event_time").alias("ms"), "ad_id")
    found = with_latest_click(clicks.unionByName(payments(actions).withColumn("ad_id", F.lit(None).cast("string"))),
                              bucket_ms)
    clicked = F.col("ad_id").isNotNull()
    credited = ~clicked & (F.col("ms") - F.col("last_ms") <= within_ms)
    per_user = (found.select("user_id", F.when(clicked, F.col("ad_id")).when(credited, F.col("last_ad")).alias("ad_id"),
                             clicked.alias("clicked"))
                .where(F.col("ad_id").isNotNull()).groupBy("ad_id", "user_id")
                .agg(F.count_if("clicked").alias("clicks"), F.count_if(~F.col("clicked")).alias("payments")))
    return per_user.groupBy("ad_id").agg(F.sum("clicks").alias("clicks"), F.sum("payments").alias("payments"),
                                         F.count_if(F.col("payments") > 0).alias("payers"))

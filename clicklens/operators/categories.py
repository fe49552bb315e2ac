"""Category rankings over the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.ids import is_click
from clicklens.operators.actions import category_events
from clicklens.operators.ranking import top_n, top_n_per_group

def category_order() -> list:
    """Clicks, orders, payments descending, then category id ascending as text."""
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def _kind_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Clicks, orders and payments per key in one aggregate (partial, then final)."""
    return events.groupBy(*keys).agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"),
    )


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category id (text); a missing metric is 0."""
    return _kind_counts(category_events(actions, keep=()), "category_id")


def daily_category_counts(actions: DataFrame) -> DataFrame:
    """As ``category_action_counts``, per filing day (the ``date`` column) too."""
    counts = _kind_counts(category_events(actions, keep=("date",)), "date", "category_id")
    return counts.select(F.col("date").try_cast("date").alias("date"), "category_id",
                         "click_count", "order_count", "pay_count")


def rank_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` categories by clicks, orders, payments descending, then id as text."""
    return top_n(counts, category_order(), n)


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories with their counts and rank 1..n."""
    ranked = rank_categories(category_action_counts(actions), n)
    return ranked.select("category_id", "click_count", "order_count", "pay_count", "rank")


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Click rows per (category id as text, session id); orders and payments do not count."""
    return (actions.where(is_click("click_category_id"))
            .groupBy(F.col("click_category_id").cast("string").alias("category_id"), "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_sessions_per_category(actions: DataFrame, n_categories: int = 10,
                              n_sessions: int = 10) -> DataFrame:
    """In each of the leading categories, the sessions with most clicks on it.

    The leading categories are at most ``n_categories`` rows, so they are
    broadcast for the semi join that drops every other category's clicks
    before the per-session count is shuffled.
    """
    top = top_categories(actions, n_categories).select("category_id")
    clicks = category_session_clicks(actions).join(F.broadcast(top), "category_id", "left_semi")
    ranked = top_n_per_group(clicks, ["category_id"],
                             [F.col("click_count").desc(), F.col("session_id").asc()], n_sessions)
    return ranked.select("category_id", "session_id", "click_count", "rank")


def with_area(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach each row's sales area; rows of unknown cities or a null area are dropped.

    The city dimension is small; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    areas = cities.where(F.col("area").isNotNull()).select("city_id", "area").dropDuplicates(["city_id"])
    return actions.join(areas, "city_id", "inner")


def top_categories_per_area(actions: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of each sales area, by clicks, orders, payments."""
    events = category_events(with_area(actions, cities), keep=("area",))
    ranked = top_n_per_group(_kind_counts(events, "area", "category_id"), ["area"], category_order(), n)
    return ranked.select("area", "category_id", "click_count", "order_count", "pay_count", "rank")


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame,
                      n: int = 3) -> DataFrame:
    """The ``n`` most-clicked products of each sales area, with their names."""
    clicks = (with_area(actions.where(is_click("click_category_id")), cities)
              .groupBy("area", F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_n_per_group(clicks, ["area"], [F.col("clicks").desc(), F.col("product_id").asc()], n)
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    return (ranked.join(names, "product_id", "left")
            .select("area", "product_id", "product_name", "clicks", "rank"))


def approx_category_session_reach(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact clicks and an estimated distinct-session count per clicked category.

    The estimate is a HyperLogLog++ sketch merged across tasks, so its state is
    a fixed few kilobytes per category however many sessions click it.
    """
    return (actions.where(is_click("click_category_id"))
            .groupBy(F.col("click_category_id").alias("category_id"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_est")))


def category_product_top(actions: DataFrame, products: DataFrame, n_categories: int = 10,
                         n_products: int = 3) -> DataFrame:
    """Within each leading category, the most-clicked products with their names.

    Click rows are counted per (category, product) after a broadcast semi join
    to the at most ``n_categories`` leading categories.
    """
    top = top_categories(actions, n_categories).select("category_id")
    clicks = (actions.where(is_click("click_category_id"))
              .select(F.col("click_category_id").cast("string").alias("category_id"),
                      F.col("click_product_id").alias("product_id"))
              .join(F.broadcast(top), "category_id", "left_semi")
              .groupBy("category_id", "product_id").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_n_per_group(clicks, ["category_id"], [F.col("clicks").desc(), F.col("product_id").asc()],
                             n_products)
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    return (ranked.join(names, "product_id", "left")
            .select("category_id", "product_id", "product_name", "clicks", "rank"))

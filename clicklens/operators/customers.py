"""Who the customers are and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.ids import is_click
from clicklens.functions.times import action_ms, epoch_ms_date

UNKNOWN = "unknown"


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first day of a user and later day: how many users began then, and how many of them were active again."""
    days = actions.select("user_id", epoch_ms_date(action_ms(actions)).alias("day")).distinct()
    # A user has at most one row per day here, and a first day one row per later day below.
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    active = (first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("first_day"))
    return active.select("first_day", "days_after", cohort.alias("cohort"), "active", (F.col("active") / cohort).alias("rate"))


def user_groups(users: DataFrame) -> DataFrame:
    """``user_id, gender, age_band``: the one known value that a user's rows agree on, else ``unknown``."""
    text = F.lower(F.trim("gender"))
    gender = F.when(text.isin("female", "f"), 0).when(text.isin("male", "m"), 1)
    decade = F.when(F.col("age") > 0, F.floor(F.col("age") / 10) * 10)
    known = users.select("user_id", gender.alias("gender"), decade.alias("decade")).groupBy("user_id").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("gender", "decade")])

    def agreed(column):
        return F.when(F.col(f"min_{column}") == F.col(f"max_{column}"), F.col(f"min_{column}"))

    band = F.concat(agreed("decade").cast("string"), F.lit("-"), (agreed("decade") + 9).cast("string"))
    return known.select("user_id", F.when(agreed("gender") == 0, "female").when(agreed("gender") == 1, "male")
                        .otherwise(UNKNOWN).alias("gender"), F.coalesce(band, F.lit(UNKNOWN)).alias("age_band"))


def customer_group_report(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Users, actions, clicks, orders and payments per gender and age band.

    Actions are counted per user before they meet the users, so an account with
    a large share of all actions costs one row there.
    """
    clicked = is_click("click_category_id")
    ordered = ~clicked & F.col("order_category_ids").isNotNull()
    paid = ~clicked & F.col("order_category_ids").isNull() & F.col("pay_category_ids").isNotNull()
    per_user = actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"), F.count_if(clicked).alias("clicks"),
                                              F.count_if(ordered).alias("orders"), F.count_if(paid).alias("payments"))
    group = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("gender", "age_band")]
    return (per_user.join(user_groups(users), "user_id", "left").groupBy(*group)
            .agg(F.count(F.lit(1)).alias("users"), *[F.sum(c).alias(c) for c in ("actions", "clicks", "orders", "payments")]))

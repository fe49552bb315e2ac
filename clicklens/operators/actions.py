"""Typing, filtering and classification of action-log rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.ids import id_tokens, is_click
from clicklens.functions.times import text_date, utc_wall_time

ID_LISTS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def _bound(value) -> str | None:
    """A date bound as ``yyyy-MM-dd`` text; None, '' and missing mean open."""
    if value is None or value == "":
        return None
    if isinstance(value, (dt.date, dt.datetime)):
        return value.strftime("%Y-%m-%d")
    return str(value)


def filter_dates(actions: DataFrame, start=None, end=None, col: str = "date") -> DataFrame:
    """Keep rows whose filing day lies in ``[start, end]``; a null or empty bound is open.

    On the raw table the day is ``yyyy-MM-dd`` text, so the comparison runs on
    the stored column and is pushed into the Parquet scan. On a typed table
    it is a date, which prunes ``date`` partitions.
    """
    lo, hi = _bound(start), _bound(end)
    is_text = dict(actions.dtypes).get(col) == "string"
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= (F.lit(lo) if is_text else F.lit(lo).cast("date")))
    if hi is not None:
        cond = cond & (F.col(col) <= (F.lit(hi) if is_text else F.lit(hi).cast("date")))
    return actions.where(cond)


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Type the raw action log.

    ``date`` becomes a date and ``action_time`` a timestamp (UTC wall time);
    click category and product ids of -1 become null; each id list becomes the array of its
    non-empty tokens (null stays null). Rows whose date or time do not parse
    get nulls there; ``action_rejects`` selects them.
    """
    def no_minus_one(c):
        return F.when(is_click(c), F.col(c))

    return actions.select(
        text_date("date").alias("date"),
        "user_id", "session_id", "page_id",
        utc_wall_time("action_time").alias("action_time"),
        "search_keyword",
        no_minus_one("click_category_id").alias("click_category_id"),
        no_minus_one("click_product_id").alias("click_product_id"),
        *[id_tokens(c).alias(c) for c in ID_LISTS],
        "city_id",
    )


def action_rejects(actions: DataFrame) -> DataFrame:
    """Raw rows whose ``date`` or ``action_time`` does not parse, with the reason."""
    bad_date = text_date("date").isNull()
    bad_time = utc_wall_time("action_time").isNull()
    return (actions.where(bad_date | bad_time)
            .withColumn("reason", F.when(bad_date, F.lit("bad_date")).otherwise(F.lit("bad_time"))))


def category_events(actions: DataFrame, keep: tuple[str, ...] = ("session_id", "action_time")) -> DataFrame:
    """One row per category event of an action; first match wins per row.

    A click (click id neither null nor -1) gives one ``click`` of that id;
    else a non-null order list gives one ``order`` per non-empty token; else a
    non-null pay list gives one ``pay`` per token; else nothing. Ids are text.
    """
    click = F.col("click_category_id")
    clicked = is_click(click)
    order, pay = F.col("order_category_ids"), F.col("pay_category_ids")
    kind = (F.when(clicked, F.lit("click"))
            .when(order.isNotNull(), F.lit("order"))
            .when(pay.isNotNull(), F.lit("pay")))
    ids = (F.when(clicked, F.array(click.cast("string")))
           .when(order.isNotNull(), id_tokens(order))
           .when(pay.isNotNull(), id_tokens(pay)))
    return (actions.select(*keep, kind.alias("kind"), ids.alias("_ids"))
            .where(F.col("kind").isNotNull())
            .select(*keep, F.explode("_ids").alias("category_id"), "kind"))


def explode_listed_ids(actions: DataFrame) -> DataFrame:
    """One row per non-empty token of the order and of the pay list, each list on its own.

    ``pos`` is the 1-based position among the list's non-empty tokens.
    """
    lists = F.array(
        F.struct(F.lit("order").alias("list"), id_tokens("order_category_ids").alias("ids")),
        F.struct(F.lit("pay").alias("list"), id_tokens("pay_category_ids").alias("ids")),
    )
    return (actions.select("session_id", "action_time", F.explode(lists).alias("l"))
            .select("session_id", "action_time", "l.list",
                    F.posexplode("l.ids").alias("pos", "category_id"))
            .select("session_id", "action_time", "list",
                    (F.col("pos") + 1).cast("int").alias("pos"), "category_id"))

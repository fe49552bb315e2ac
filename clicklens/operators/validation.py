"""Load checks of the raw action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.ids import has_empty_token, is_click
from clicklens.operators.actions import ID_LISTS

CHECKS = ("rows", "repeated_rows", "date_mismatch", "null_click_id", "multi_kind",
          "empty_list_token", "unknown_city")


def _as_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """One (check, rows) row per column of a one-row aggregate."""
    args = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {args}) as (check, rows)")


def action_validation_report(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Row counts of each irregularity of the action log; every check appears.

    ``rows`` all rows; ``repeated_rows`` rows minus distinct rows;
    ``date_mismatch`` filing day differs from the day of ``action_time``;
    ``null_click_id`` null click category; ``multi_kind`` more than one of
    click, order list and pay list; ``empty_list_token`` an id list with an
    empty token; ``unknown_city`` a city id missing from the city table.
    """
    known = cities.select("city_id").distinct().withColumn("_known", F.lit(True))
    kinds = (is_click("click_category_id").cast("int")
             + F.col("order_category_ids").isNotNull().cast("int")
             + F.col("pay_category_ids").isNotNull().cast("int"))
    empty = F.lit(False)
    for c in ID_LISTS:
        empty = empty | F.coalesce(has_empty_token(c), F.lit(False))
    main = (actions.join(known, "city_id", "left")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("date") != F.substring("action_time", 1, 10)).alias("date_mismatch"),
                 F.count_if(F.col("click_category_id").isNull()).alias("null_click_id"),
                 F.count_if(kinds >= 2).alias("multi_kind"),
                 F.count_if(empty).alias("empty_list_token"),
                 F.count_if(F.col("_known").isNull()).alias("unknown_city")))
    # Hardly any row repeats, so counting before the shuffle would only fill memory with the rows of a whole file.
    repeated = (actions.repartition(*actions.columns).groupBy(*actions.columns).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_rows")))
    return (_as_rows(main, ["rows", "date_mismatch", "null_click_id", "multi_kind",
                            "empty_list_token", "unknown_city"])
            .unionByName(_as_rows(repeated, ["repeated_rows"])))
